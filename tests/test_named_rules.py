"""The single-purpose rules behind reconciliation, the funnel outputs and the
bridge, each checked on small rows built here (NULLs and repeats included)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campaignkit import schema
from campaignkit.functions import columns as C
from campaignkit.operators import exports, funnel


def _one(spark, expr, row, ddl):
    return spark.createDataFrame([row], ddl).select(expr.alias("v")).collect()[0]["v"]


LISTS = "models array<string>, model string, ppc int"


@pytest.mark.parametrize("models,expected", [(["A", "B"], "A"), ([], None), (None, None)])
def test_pick_main_model(spark, models, expected):
    assert _one(spark, C.pick_main_model("models"), (models, None, 0), LISTS) == expected


@pytest.mark.parametrize("models,owned,expected", [
    (["A", "B", "A"], "A", ["B"]),     # every copy of the owned model goes
    (["A"], "A", None),                # an emptied list is NULL
    (["A", "B"], "C", ["A", "B"]),
    (None, "A", None),
])
def test_remove_owned_model(spark, models, owned, expected):
    assert _one(spark, C.remove_owned_model("models", "model"), (models, owned, 1), LISTS) == expected


@pytest.mark.parametrize("models,model,ppc,expected", [
    (["X", "Y"], None, 0, "X"),        # no name model: main text model
    (["X", "Y"], "N", 0, "N"),         # name model wins on a regular campaign
    (["N", "Y"], "N", 1, "Y"),         # post-purchase: first model not owned
    (["N"], "N", 1, None),
    (None, "N", 1, None),
    (None, "", 0, ""),                 # '' is a name model, not a missing one
])
def test_choose_model(spark, models, model, ppc, expected):
    got = _one(spark, C.choose_model("model", "models", F.col("ppc") == 1), (models, model, ppc), LISTS)
    assert got == expected


@pytest.mark.parametrize("models,model,expected", [
    (["X", "Y"], "N", ["N", "X", "Y"]),
    (["X", "N"], "N", ["X", "N"]),
    (["NX"], "N", ["NX"]),             # a text match inside a longer name counts as present
    (["X", "Y"], "X,Y", ["X", "Y"]),   # the test runs on the comma-joined text
    (None, "N", ["N"]),
])
def test_prepend_model(spark, models, model, expected):
    assert _one(spark, C.prepend_model("models", "model"), (models, model, 0), LISTS) == expected


FUNNEL = "Channel string, bounced long, Targeted_Sent long, Delivery_Success long, push_outbound long"


@pytest.mark.parametrize("row,failed,basis", [
    (("EMAIL", 3, 10, 7, 0), 3, None),
    (("PUSH", 0, 10, 7, 10), 3, schema.PUSH_BASIS_OUTBOUND),
    (("PUSH", 0, 10, 7, 4), 3, schema.PUSH_BASIS_OUTBOUND_DELIVERED),
    (("SMS", 0, 2, 5, 9), -3, None),   # more delivered than targeted stays negative
    ((None, 1, 4, 1, 4), 3, schema.PUSH_BASIS_OUTBOUND),
])
def test_failed_deliveries_and_push_basis(spark, row, failed, basis):
    df = spark.createDataFrame([row], FUNNEL).select(
        C.derive_delivery_failed("Channel", "bounced", "Targeted_Sent", "Delivery_Success").alias("f"),
        C.label_push_basis("Channel", "Targeted_Sent", "push_outbound").alias("b"))
    assert tuple(df.collect()[0]) == (failed, basis)


def test_drop_blank_models_keeps_white_space(spark):
    bridge = spark.createDataFrame([("1", "A"), ("1", ""), ("2", None), ("3", " ")], "HYBRIS_ID string, Model string")
    assert sorted(tuple(r) for r in exports.drop_blank_models(bridge).collect()) == [("1", "A"), ("3", " ")]


def test_sort_by_key_compares_text(spark):
    df = spark.createDataFrame([("00009",), ("000010",), ("00001",)], "HYBRIS_ID string")
    assert [r[0] for r in exports.sort_by_key(df).collect()] == ["00001", "000010", "00009"]   # text order, not numeric


def test_count_total_clicks_counts_distinct_click_rows(spark):
    d1, d2 = dt.date(2024, 12, 1), dt.date(2024, 12, 2)
    rows = [
        ("c1", "7", "CLICK_THROUGH", d1), ("c1", "7", "CLICK_THROUGH", d1),   # repeated row counts once
        ("c1", "7", "CLICK_THROUGH", d2), ("c1", "7", "PUSH_CLICK", d1),
        ("c1", None, "CLICK_THROUGH", d1),                                    # no customer: not counted
        ("c1", "8", "EMAIL_OPENED", d1),                                      # not a click
        ("c2", None, "PUSH_CLICK", d1),
    ]
    events = spark.createDataFrame(rows, "campaign_id string, gcdm_customer_id string, ia_type string, ia_date date")
    got = {r["campaign_id"]: r["clicks"] for r in funnel.count_total_clicks(events).collect()}
    assert got == {"c1": 3}
