"""Hand-written cases for the tagging, cleaning, merge and funnel rules, on
small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from campaignkit.functions import columns as C
from campaignkit.operators import cleaning, exports, funnel, merge, reconcile, text_tagging
from campaignkit.session import new_run_dir
from campaignkit.sources import sheets, tables

from table_checks import data_root


def _rules(spark, rows):
    return spark.createDataFrame([(i, p, m) for i, (p, m) in enumerate(rows)], "rule_ord long, Pattern string, Model string")


def _tags(spark, rules, text):
    texts = spark.createDataFrame([("x/1.txt", text)], "creative_path string, text string")
    out = text_tagging.tag_texts(texts, _rules(spark, rules)).collect()
    return out[0]["All_Models"].split(",") if out else None


@pytest.mark.parametrize("rules,text,expected", [
    ([("aa", "A"), ("bb", "B")], "BB aa", ["B", "A"]),                   # position order, case ignored
    ([("aa", "A"), ("cc", "A"), ("bb", "B")], "cc bb aa", ["B", "A"]),   # the first rule sets the position
    ([("bb", "B"), ("aa[0-9]", "A")], "aa bb aa1", ["A", "B"]),          # prefix position, not match position
    ([("aa", "A"), ("[0-9]x", "N")], "aa 1x", ["A", "N"]),               # empty prefix ties at the start
    ([("aa", "A"), ("[0-9]x", "N")], "z aa 1x", ["N", "A"]),             # empty prefix sorts first
    ([("aab", "Z"), ("aa", "A")], "aab", ["Z", "A"]),                    # ties follow rule order
    ([("a\\s*b", "A"), ("cc", "C")], "cc a b", ["C", "A"]),             # prefix absent: first match position
    ([("aa", "A")], "zz", None),                                         # no match, no row
    ([("xx", "X"), ("b", "B")], "\U0001F600b xx", ["B", "X"]),           # positions count code points
    ([("a.b", "A")], "a\rb", ["A"]),                                     # '.' crosses CR, as in Python
])
def test_text_tag_order(spark, rules, text, expected):
    assert _tags(spark, rules, text) == expected


def test_rule_position_counts_code_points(spark):
    texts = spark.createDataFrame([("p", "\U0001F600\U0001F600 k a  b")], "creative_path string, text string")
    rows = text_tagging.match_text_rules(texts, _rules(spark, [("k", "K"), ("a\\s+b", "AB")])).collect()
    assert sorted((r["Model"], r["pos"]) for r in rows) == [("AB", 6), ("K", 4)]


RECONCILE_CASES = [
    # name model, PPC, text list, final model, final list
    (None, 0, None, None, None),                      # A
    (None, 1, ["X", "Y"], "X", "X,Y"),                # B
    ("N", 0, None, "N", "N"),                         # C
    ("N", 0, ["X", "N"], "N", "X,N"),                 # D
    ("N", 0, ["N Pro"], "N", "N Pro"),                # E: substring counts as present
    ("N", 0, ["X"], "N", "N,X"),                      # F
    ("N", 1, None, None, None),                       # G
    ("N", 1, ["N"], None, None),                      # H
    ("N", 1, ["N", "X", "Y"], "X", "X,Y"),            # I
    ("", 0, ["X"], "", "X"),                          # a blank model is a value
]


@pytest.mark.parametrize("name_model,ppc,text_models,model,models", RECONCILE_CASES)
def test_reconcile_cases(spark, name_model, ppc, text_models, model, models):
    df = spark.createDataFrame([("k", name_model, ppc, text_models)],
                               "HYBRIS_ID string, Model string, PPC int, text_models array<string>")
    row = reconcile.reconcile_tags(df).select("Model", C.join_models("All_Models").alias("m")).collect()[0]
    assert (row["Model"], row["m"]) == (model, models)


def test_cleaning_rules(spark):
    df = spark.createDataFrame(
        [("12.0", "12.00", "0012", "000", "1,234,567", None, "Hi |A| and |B|!", "[QC]  Sale", "QC] Sale", "[qc] Sale")],
        "a string, b string, c string, d string, n string, m string, t string, q1 string, q2 string, q3 string")
    row = df.select(
        C.strip_float_suffix("a").alias("a"), C.strip_float_suffix("b").alias("b"), C.strip_id("c").alias("c"),
        C.strip_id("d").alias("d"), C.parse_counter("n").alias("n"), C.parse_counter("m").alias("m"),
        C.mask_title_placeholder("t").alias("t"), C.strip_qc_marker("q1").alias("q1"),
        C.strip_qc_marker("q2").alias("q2"), C.strip_qc_marker("q3").alias("q3"),
    ).collect()[0]
    assert tuple(row) == ("12", "12.00", "12", "0", 1234567, 0, "Hi First Name!", "Sale", "Sale", "[qc] Sale")


@pytest.mark.parametrize("bad", ["abc", "1.5"])
def test_malformed_counter_fails(spark, bad):
    df = spark.createDataFrame([(bad,)], "n string")
    with pytest.raises(Exception, match="malformed"):
        df.select(C.parse_counter("n")).collect()


def test_malformed_date_fails_and_valid_date_parses(spark):
    ok = spark.createDataFrame([("20241216",), (None,)], "d string").select(C.parse_executed_date("d")).collect()
    assert [r[0] for r in ok] == [dt.date(2024, 12, 16), None]
    with pytest.raises(Exception, match="malformed"):
        spark.createDataFrame([("20240230",)], "d string").select(C.parse_executed_date("d")).collect()


def test_tests_dropped_before_keep_last(spark):
    rows = [("f", 1, "first"), ("f", 2, "second"), ("f", 3, "test copy"), ("f", 4, None)]
    df = spark.createDataFrame([(f, n, "7", c) for f, n, c in rows],
                               "report_file string, line_no long, Campaign_Id string, Campaign string")
    kept = cleaning.keep_last(cleaning.with_campaign_key(cleaning.drop_test_campaigns(df))).collect()
    assert [(r["HYBRIS_ID"], r["Campaign"]) for r in kept] == [("00007", "second")]


def test_post_purchase_flag(spark):
    df = spark.createDataFrame([("Yearly sale", None, None), ("Promo", "On Boarding", None), ("Promo", "on boarding", None),
                                (None, None, "OnBoarding"), ("Promo", None, None)],
                               "Campaign string, Marketing_event string, Marketing_type string")
    flags = [r[0] for r in df.select(cleaning.post_purchase_flag()).collect()]
    assert flags == [1, 1, 0, 1, 0]


def test_funnel_counts(spark):
    day1, day2 = dt.date(2024, 12, 1), dt.date(2024, 12, 2)
    log = [(1, "E", "EMAIL_OUTBOUND", day1), (2, "E", "EMAIL_OUTBOUND", day1), (3, "E", "EMAIL_BOUNCE_HARD", day1),
           (1, "E", "EMAIL_OPENED", day1), (1, "E", "CLICK_THROUGH", day1), (1, "E", "CLICK_THROUGH", day1),
           (1, "E", "CLICK_THROUGH", day2), (None, "E", "CLICK_THROUGH", day2),
           (1, "P", "PUSH_OUTBOUND", day1), (2, "P", "PUSH_OUTBOUND", day1), (1, "P", "PUSH_DELIVERED", day1),
           (1, "Q", "PUSH_OUTBOUND", day1), (2, "Q", "PUSH_DELIVERED", day1),
           (None, "Z", "PUSH_OUTBOUND", day1)]
    interactions = spark.createDataFrame(log, "gcdm_customer_id long, campaign_id string, ia_type string, ia_date date")
    campaigns = spark.createDataFrame([("E", "EMAIL", day1), ("P", "PUSH", day1), ("Q", "PUSH", day1),
                                       ("Z", None, day1), ("OLD", "EMAIL", dt.date(2024, 8, 31))],
                                      "HYBRIS_ID string, Channel string, date date")
    got = {r["HYBRIS_ID"]: tuple(r)[2:] for r in funnel.campaign_funnel(campaigns, interactions, "2025-01-01").collect()}
    assert got == {
        "E": (3, 2, 1, 1, 2, 1, None),
        "P": (2, 1, 0, 0, 0, 1, "PUSH_OUTBOUND"),
        "Q": (2, 1, 0, 0, 0, 1, "PUSH_OUTBOUND + PUSH_DELIVERED"),
        "Z": (0, 0, 0, 0, 0, 0, "PUSH_OUTBOUND"),
    }


def test_lookback_month_arithmetic():
    assert funnel.lookback_start("2025-01-01") == dt.date(2024, 9, 1)
    assert funnel.lookback_start("2024-06-30") == dt.date(2024, 2, 29)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_reach_within_five_percent(spark, folder):
    interactions = spark.read.parquet(os.path.join(data_root(), folder, "interactions.parquet"))
    approx = funnel.approx_campaign_reach(interactions)
    exact = (funnel.select_funnel_events(interactions).filter(F.col("gcdm_customer_id").isNotNull())
             .groupBy("campaign_id").agg(F.count_distinct("gcdm_customer_id").alias("exact")))
    joined = approx.join(exact, "campaign_id", "full").collect()
    assert joined and all(r["reach"] is not None and r["exact"] is not None for r in joined)
    assert all(abs(r["reach"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


DETAIL = "HYBRIS_ID string, Model string, Email_Title string, date date, source string"


def test_merge_detail_rules(spark):
    target = spark.createDataFrame([("1", "Old", "t1", None, "bo_report"), ("2", "Old", "t2", None, "temporary"),
                                    ("3", "Old", "t3", None, None), ("3", "Old2", "t3b", None, None)], DETAIL)
    batch = spark.createDataFrame([("1", "New", None, dt.date(2024, 1, 1), "bo_report"),
                                   ("1", "New", None, dt.date(2024, 1, 1), "bo_report"),
                                   ("2", "New", "n2", None, "bo_report"), ("3", "New", "n3", None, "bo_report")], DETAIL)
    out = sorted(tuple(r) for r in merge.upsert(merge.purge_temporary(target), batch.distinct(),
                                                {"Email_Title": "Email_Title", "date": "date"}).collect())
    assert out == [("1", "Old", None, dt.date(2024, 1, 1), "bo_report"), ("2", "New", "n2", None, "bo_report"),
                   ("3", "Old", "n3", None, None), ("3", "Old2", "n3", None, None)]


def test_merge_fails_on_two_rows_for_a_matched_key(spark):
    target = spark.createDataFrame([("1", "Old", "t", None, None)], DETAIL)
    batch = spark.createDataFrame([("1", "A", "x", None, None), ("1", "A", "y", None, None)], DETAIL)
    with pytest.raises(Exception, match="several batch rows"):
        merge.upsert(target, batch, {"Email_Title": "Email_Title"}).collect()


def performance_rows(spark, rows, columns=merge.PERFORMANCE_OUTPUTS):
    """(key, value): every counter of a campaign has the same value."""
    return spark.createDataFrame([(key, *[value] * len(columns)) for key, value in rows],
                                 "HYBRIS_ID string, " + ", ".join(f"{c} long" for c in columns))


def test_merge_performance_updates_inserts_and_keeps(spark):
    target = performance_rows(spark, [("1", 5), ("2", 5), ("3", 5), ("3", 6), (None, 7)])
    funnel = performance_rows(spark, [("2", None), ("3", 8), ("4", 9), (None, 1), (None, 2)])
    out = sorted(((r[0], r[1], r[-1]) for r in merge.merge_performance(target, funnel).collect()), key=str)
    assert out == sorted([("1", 5, 5), ("2", None, None), ("3", 8, 8), ("3", 8, 8), ("4", 9, 9), (None, 7, 7)], key=str)


def test_merge_performance_adds_a_counter_that_the_table_lacks(spark):
    target = performance_rows(spark, [("1", 5), ("2", 5)], merge.PERFORMANCE_OUTPUTS[:-1])
    merged = merge.merge_performance(target, performance_rows(spark, [("2", 8)]))
    assert merged.columns == [*target.columns, merge.PERFORMANCE_OUTPUTS[-1]]
    assert sorted((r[0], r[-1]) for r in merged.collect()) == [("1", None), ("2", 8)]


@pytest.mark.parametrize("known", ["1", "2"])
def test_merge_performance_fails_on_two_funnel_rows_for_a_key(spark, known):
    with pytest.raises(Exception, match="several batch rows"):
        merge.merge_performance(performance_rows(spark, [(known, 5)]), performance_rows(spark, [("1", 8), ("1", 8)])).collect()


def test_merge_bridge_only_adds_unseen_campaigns(spark):
    target = spark.createDataFrame([("1", "A")], "HYBRIS_ID string, Model string")
    batch = spark.createDataFrame([("1", "B"), ("2", "A"), ("2", "B"), ("2", "B")], "HYBRIS_ID string, Model string")
    assert sorted(tuple(r) for r in merge.merge_bridge(target, batch).collect()) == [
        ("1", "A"), ("2", "A"), ("2", "B"), ("2", "B")]


def test_merge_is_idempotent(spark):
    target = spark.createDataFrame([("1", "Old", "t", None, None)], DETAIL)
    batch = spark.createDataFrame([("1", "New", "u", None, None), ("2", "New", "v", None, None)], DETAIL)
    once = merge.upsert(target, batch, {"Email_Title": "Email_Title"})
    twice = merge.upsert(once, batch, {"Email_Title": "Email_Title"})
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_review_overlay_by_key_in_any_order(spark):
    export = spark.createDataFrame([("1", "A"), ("2", "B"), ("3", "C"), ("4", "D")], "HYBRIS_ID string, Model string")
    review = spark.createDataFrame([(9, "1", " Edited "), (2, "2", ""), (1, "1", "Older"), (5, "3", None)],
                                   "sheet_row long, HYBRIS_ID string, Model string")
    out = dict(exports.overlay_reviewed_model(export, review).collect())
    assert out == {"1": " Edited ", "2": None, "3": None, "4": "D"}


def test_review_sheet_round_trip_keeps_values(spark):
    # Made-up sheet rows with awkward values: spaces, quotes, commas, newlines.
    rows = [("00042", "", None, " padded ", 'say "hi", then\nleave', "a\r\nb")]
    df = spark.createDataFrame(rows, "HYBRIS_ID string, a string, b string, c string, d string, e string")
    path = f"{new_run_dir(spark, 'test_sheet')}/sheet"
    sheets.write_sheet(df, path)
    assert [tuple(r) for r in sheets.read_sheet(spark, path).collect()] == rows


def test_snapshot_replaces_only_its_date(spark):
    root = f"{new_run_dir(spark, 'test_snapshot')}/snapshots"
    one = spark.createDataFrame([("a",)], "HYBRIS_ID string")
    two = spark.createDataFrame([("b",), ("c",)], "HYBRIS_ID string")
    tables.write_snapshot(one, root, "20240101")
    tables.write_snapshot(two, root, "20240102")
    tables.write_snapshot(two, root, "20240101")
    got = sorted(tuple(r) for r in tables.read_snapshot(spark, root, one.schema).collect())
    assert got == [("b", "20240101"), ("b", "20240102"), ("c", "20240101"), ("c", "20240102")]


def test_refuses_to_overwrite_an_input(spark):
    root = new_run_dir(spark, f"test_refuse_{uuid.uuid4().hex[:6]}")
    df = spark.createDataFrame([("a",)], "x string")
    tables.write_table(df, f"{root}/t")
    with pytest.raises(ValueError, match="refusing"):
        tables.write_table(spark.read.parquet(f"{root}/t"), f"{root}/t", inputs=[f"{root}/t"])
