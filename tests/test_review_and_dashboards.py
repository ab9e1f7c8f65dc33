"""Review auditing and dashboard rollups on small rows built here."""

from __future__ import annotations

import datetime as dt

from campaignkit.operators import exports, funnel

REVIEW = "sheet_row long, HYBRIS_ID string, Model string"


def test_review_changes_kinds(spark):
    export = spark.createDataFrame(
        [("1", "A"), ("2", "A"), ("3", None), ("4", ""), ("5", "A"), ("6", "A"), ("7", "A"), ("8", "A")],
        "HYBRIS_ID string, Model string")
    review = spark.createDataFrame([
        (1, "1", "B"),                    # changed
        (2, "2", ""),                     # a blank cell clears the model
        (3, "3", "C"),                    # set where there was none
        (4, "4", "D"),                    # '' before counts as none
        (5, "5", "A"),                    # unchanged: not listed
        (6, "6", " A"),                   # padding is kept, so it is a change
        (7, "7", "X"), (9, "7", "A"),     # pasted twice: the later row wins, unchanged
    ], REVIEW)                            # campaign 8 is not on the sheet
    got = sorted(tuple(r) for r in exports.review_changes(export, review).collect())
    assert got == [("1", "A", "B", "changed"), ("2", "A", None, "cleared"), ("3", None, "C", "set"),
                   ("4", "", "D", "set"), ("6", "A", " A", "changed")]


def test_engagement_rates_null_on_zero_base(spark):
    perf = spark.createDataFrame([("1", 10, 8, 4, 2, 6), ("2", 0, 0, 0, 0, 0), ("3", 5, None, 1, 1, 1)],
                                 "HYBRIS_ID string, Targeted_Sent long, Delivery_Success long, "
                                 "Opened_Displayed long, Clicked long, Clicked_Non_Unique long")
    got = {r["HYBRIS_ID"]: tuple(r)[1:] for r in funnel.engagement_rates(perf).collect()}
    assert got == {"1": (0.8, 0.5, 0.5, 3.0), "2": (None, None, None, None), "3": (None, None, 1.0, 1.0)}


def test_market_channel_rollup_groups_by_month(spark):
    d = dt.date
    hub = spark.createDataFrame([
        ("th", "EMAIL", d(2024, 12, 1), 10, 8, 4, 2, 1),
        ("th", "EMAIL", d(2024, 12, 31), 10, 2, 1, 0, 0),
        ("th", "EMAIL", d(2024, 11, 30), 5, 0, 0, 0, 0),
        (None, "PUSH", None, 3, 3, 0, 0, 0),              # NULL groups stay a group of their own
    ], "Market_Area string, Channel string, date date, Targeted_Sent long, Delivered long, "
       "Opened_Displayed long, Clicked long, Unsubscription long")
    rows = {(r["Market_Area"], r["month"]): r for r in funnel.market_channel_rollup(hub).collect()}
    dec = rows[("th", d(2024, 12, 1))]
    assert (dec["campaigns"], dec["Targeted_Sent"], dec["Delivered"]) == (2, 20, 10)
    assert (dec["delivery_rate"], dec["open_rate"], dec["unsubscribe_rate"]) == (0.5, 0.5, 0.1)
    assert rows[("th", d(2024, 11, 1))]["open_rate"] is None
    assert rows[(None, None)]["campaigns"] == 1


def test_late_interactions_window_edges(spark):
    d = dt.date
    campaigns = spark.createDataFrame([
        ("1", d(2024, 10, 31)), ("1", d(2024, 11, 5)),    # the earliest date is the campaign's date
        ("2", None),                                      # no date: not listed
        ("3", d(2024, 12, 1)),                            # no funnel rows: not listed
    ], "HYBRIS_ID string, date date")
    log = spark.createDataFrame([
        (7, "1", "EMAIL_OUTBOUND", d(2024, 10, 30)),      # before the campaign date
        (7, "1", "EMAIL_OPENED", d(2025, 2, 28)),         # Oct 31 + 4 months is Feb 28: still inside
        (7, "1", "EMAIL_OPENED", d(2025, 2, 28)),         # repeated rows all count
        (8, "1", "CLICK_THROUGH", d(2025, 3, 1)),         # after the window
        (8, "1", "email_opened", d(2025, 6, 1)),          # not a funnel type
        (None, "2", "EMAIL_OUTBOUND", d(2024, 10, 1)),
    ], "gcdm_customer_id long, campaign_id string, ia_type string, ia_date date")
    rows = funnel.late_interactions(campaigns, log).collect()
    assert [tuple(r) for r in rows] == [("1", d(2024, 10, 31), 4, 1, 121, 1, 0.25)]
