"""Audience plans, the daily funnel, table history, report intake and rule
suggestions on small rows made up for these tests, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campaignkit import schema
from campaignkit.operators import daily_funnel, funnel, journeys, mending, name_tagging, ranking
from campaignkit.plans import pipeline
from campaignkit.sources import history
from campaignkit.sources.tables import staged

LOG = "gcdm_customer_id long, campaign_id string, ia_type string, ia_date date"
TYPES = [*schema.FUNNEL_TYPES, "EMAIL_UNSUBSCRIBE"]


def made_up_log(seed, rows, campaigns=40, customers=300):
    rng = random.Random(seed)
    names = [f"c{i}" for i in range(campaigns)]
    weights = [1 / (i + 1) for i in range(campaigns)]
    found = [(rng.choice([None, *range(customers)]), rng.choices(names, weights)[0], rng.choice(TYPES), dt.date(2024, 12, 1) + dt.timedelta(rng.randint(0, 20)))
             for _ in range(rows)]
    return found + found[:50]


def test_days_added_in_any_portions_give_the_same_funnel(spark, tmp_path):
    log = spark.createDataFrame(made_up_log(4, 3000, campaigns=6), LOG).cache()
    campaigns = spark.createDataFrame([(f"c{i}", ["EMAIL", "PUSH", None][i % 3], dt.date(2024, 12, 1)) for i in range(5)] + [("c1", "PUSH", dt.date(2024, 12, 2))],
                                      "HYBRIS_ID string, Channel string, date date")
    day = lambda n: F.lit(dt.date(2024, 12, 1) + dt.timedelta(n))

    def from_store(name, *portions):
        for first, last in portions:
            daily_funnel.add_log_days(log.where(F.col("ia_date").between(day(first), day(last))), str(tmp_path / name))
        return sorted(map(tuple, daily_funnel.funnel_by_day(spark, str(tmp_path / name), campaigns, "2025-01-01").collect()), key=str)

    at_once = from_store("once", (0, 20))
    assert from_store("steps", (0, 0), (1, 9), (1, 9), (10, 19), (20, 20), (20, 20)) == at_once
    latest = {row[:2]: (*row[:2], *row[3:]) for row in sorted(at_once, key=lambda r: r[2])}
    assert sorted(latest.values(), key=str) == sorted(map(tuple, funnel.campaign_funnel(campaigns, log, "2025-01-01").collect()), key=str)


def test_several_tasks_write_a_large_day(spark, tmp_path):
    log = [(customer, f"c{customer % 50}", "EMAIL_OUTBOUND", dt.date(2024, 12, 1)) for customer in range(20000)]
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for size in sizes:
        spark.conf.set(size, "16k")
    try:
        daily_funnel.add_log_days(spark.createDataFrame(log, LOG).repartition(4), str(tmp_path / "facts"))
    finally:
        for size in sizes:
            spark.conf.unset(size)
    assert len(list((tmp_path / "facts" / "ia_date=2024-12-01").glob("*.parquet"))) > 1


def test_mending_gains_keep_one_value_for_all_stages(spark):
    day = dt.date(2024, 12, 1)
    log = spark.createDataFrame([(1, "7", "EMAIL_OUTBOUND", day), (1, "00007", "EMAIL_OUTBOUND", day), (2, "7", "click_through", day), (None, "7", "EMAIL_OPENED", day)], LOG)
    gains = mending.mending_gains(log, spark.createDataFrame([("00007",), ("00008",)], "HYBRIS_ID string"))
    assert list(map(tuple, gains.collect())) == [("00007", 3, 0, 0, 0, 1)]
    assert "max(" not in gains._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("days", [0, 1, 3, 7])
def test_contact_pressure_counts_other_campaigns_of_the_days_before(spark, days):
    log = [(c and c % 9, *rest) for c, *rest in made_up_log(days, 1500)]
    log += [(1, campaign, kind, day + dt.timedelta(25)) for _, campaign, kind, day in log[:300]]
    got = {(customer, campaign, day) for customer, campaign, kind, day in log if customer is not None and kind in schema.FUNNEL_STAGES["Delivery_Success"]}
    want = [(*row, len({other for customer, other, day in got if customer == row[0] and other != row[1] and 1 <= (row[2] - day).days <= days})) for row in got]
    assert sorted(map(tuple, journeys.contact_pressure(spark.createDataFrame(log, LOG), days).collect())) == sorted(want)


def test_contact_pressure_keeps_its_tasks_small(spark):
    log = [(customer, f"c{customer % 50}", "EMAIL_OUTBOUND", dt.date(2024, 12, 1)) for customer in range(2000)]
    pressure = journeys.contact_pressure(spark.createDataFrame(log, LOG))
    assert pressure.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_every_state_of_a_table_can_be_looked_up(spark):
    states = [[("a", 1), ("a", 1), ("b", None), (None, None)], [("a", 1), ("b", None), ("c", 3)], [("a", 1), ("a", 1), ("b", None), ("c", 3), ("c", 3)], []]
    frames = [spark.createDataFrame(s, "name string, n int") for s in states]
    past = history.begin_history(frames[0])
    dates = ["20240101", "20240201", "20240301"]
    for date, frame in zip(dates, frames[1:]):
        for _ in range(2):
            past = staged(history.record_state(past, frame, date), "history")
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    for date, state in zip([None, *dates], states):
        assert rows(history.as_of(past, date)) == sorted(state, key=str)
    assert rows(history.as_of(past, "20240115")) == sorted(states[1], key=str)
    assert ("b", None, 1, None, "20240301") in rows(past) and past.count() == 7


def test_rows_are_numbered_within_large_groups(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot"] * 5 + ["x", None]), i, rng.randint(0, 9)) for i in range(2000)]
    got = ranking.number_rows(spark.createDataFrame(rows, "g string, i int, v int"), "g", [F.desc("v"), F.asc("i")], "place").collect()
    places = defaultdict(list)
    for r in got:
        places[r.g].append((r.place, -r.v, r.i))
    assert len(got) == 2000
    for group in places.values():
        assert [p for p, *_ in sorted(group)] == list(range(1, len(group) + 1)) and sorted(group) == [(n, *x[1:]) for n, x in enumerate(sorted(group, key=lambda x: x[1:]), 1)]


def test_every_report_row_is_accounted_for(spark, tmp_path):
    base = dict.fromkeys(schema.RAW_REPORT_COLUMNS) | {"campaign_id": "7", "campaign": "AB one", "executed_date": "20241201.0", "targeted_sent": "1,000"}
    rows = [base, base | {"campaign_id": None}, base | {"campaign": None, "clicked": "?"}, base | {"campaign": "My TEST"}, base | {"clicked": "x", "executed_date": "2024-12-01"},
            base | {"campaign_id": "8.0", "clicked": "5"}, base | {"campaign_id": "07"}, base | {"targeted_sent": "many"}]
    raw = spark.createDataFrame([("f", n, *r.values()) for n, r in enumerate(rows)], "report_file string, line_no long, " + ", ".join(f"{c} string" for c in schema.RAW_REPORT_COLUMNS))
    outcomes = pipeline.intake_report(raw, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.outcome, r.malformed_columns) for r in outcomes] == [
        ("superseded", None), ("no id", None), ("no name", None), ("test", None), ("malformed", "executed_date,clicked"), ("used", None), ("used", None), ("malformed", "targeted_sent")]
    assert {r.line_no for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()} == {4, 7}
    assert {(r.HYBRIS_ID, r.Clicked) for r in spark.read.parquet(str(tmp_path / "campaigns")).collect()} == {("00007", 0), ("00008", 5)}
    assert mending.account_for_rows(raw.limit(0)).collect() == []


def edits(text):
    letters = "abx7ü "
    cut = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return {a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in letters} | {a + c + b for a, b in cut for c in letters}


def test_near_patterns_equal_all_single_edits(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abx7ü ", k=rng.randint(0, 5)))
    slices, patterns = sorted({word() for _ in range(150)}), sorted({word() for _ in range(150)})
    rules = spark.createDataFrame([(i, p, f"M{i % 4}") for i, p in enumerate(patterns)], "rule_ord long, Pattern string, Model string")
    got = {(r.name_slice, r.Model): r.near_patterns for r in name_tagging.near_patterns(spark.createDataFrame([(s,) for s in slices], "name_slice string"), rules).collect()}
    want = defaultdict(int)
    for s in slices:
        for i, p in enumerate(patterns):
            want[s, f"M{i % 4}"] += p != s and p in edits(s)
    assert got == {k: n for k, n in want.items() if n}


def test_suggestions_prefer_what_texts_say(spark):
    row = {"Campaign": "xxabcde", "Product": None, "Market_Area": "TH", "HYBRIS_ID": "1"}
    campaigns = spark.createDataFrame([tuple((row | {"HYBRIS_ID": str(i)}).values()) for i in range(3)], "Campaign string, Product string, Market_Area string, HYBRIS_ID string")
    rules = spark.createDataFrame([(0, "abcdx", "Near"), (1, "ABCD", "Near"), (2, "zzzzz", "Far")], "rule_ord long, Pattern string, Model string")
    tags = spark.createDataFrame([("th/1.txt", "Text"), ("th/2.txt", "Near"), ("th/9.txt", "Far")], "creative_path string, Main_Model string")
    got = sorted(map(tuple, name_tagging.suggest_name_rules(campaigns, rules, tags).collect()))
    assert got == [("abcde", "Near", 3, 1, 2, 1), ("abcde", "Text", 3, 1, 0, 2)]
