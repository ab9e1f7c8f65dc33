"""Rule sheets by column name, snapshots, merges and restarts, on small
made-up tables."""

from __future__ import annotations

import pytest

from campaignkit.operators import merge, text_tagging
from campaignkit.plans import pipeline
from campaignkit.sources import rules, tables


def test_rules_are_read_by_column_name(spark, tmp_path):
    sheet = tmp_path / "rules.csv"
    sheet.write_text("Note,Model,Pattern\nn,M1,abc\n,,x\n", encoding="utf-8")
    got = sorted(tuple(r) for r in rules.read_rules(spark, str(sheet)).collect())
    assert got == [(0, "abc", "M1"), (1, "x", "")]
    sheet.write_text("Pattern,Other\na,b\n", encoding="utf-8")
    with pytest.raises(ValueError, match="Model"):
        rules.read_rules(spark, str(sheet))


def test_bad_rules_are_refused(spark):
    with pytest.raises(ValueError, match="','"):
        rules.validate_rules(spark.createDataFrame([(0, "a", "M,N")], "rule_ord long, Pattern string, Model string"), regex=False)
    with pytest.raises(ValueError, match="regular expression"):
        rules.validate_rules(spark.createDataFrame([(0, "a(", "M")], "rule_ord long, Pattern string, Model string"), regex=True)


def test_empty_snapshot_replaces_its_date(spark, tmp_path):
    rows = spark.createDataFrame([("1",)], "HYBRIS_ID string")
    root = str(tmp_path / "snapshots")
    tables.write_snapshot(rows, root, "20240101")
    tables.write_snapshot(rows, root, "20240102")
    tables.write_snapshot(rows.limit(0), root, "20240101")
    assert [tuple(r) for r in tables.read_snapshot(spark, root, rows.schema).collect()] == [("1", "20240102")]


def test_snapshot_of_an_unfinished_hub_is_refused(spark, tmp_path):
    rows = spark.createDataFrame([("1",)], "HYBRIS_ID string")
    out = tmp_path / "run"
    rows.write.parquet(str(out / "campaign_hub"))
    (out / "campaign_hub" / "_SUCCESS").unlink()
    with pytest.raises(ValueError, match="not written to its end"):
        pipeline.publish_campaigns(spark, pipeline.PublishTargets("d", "m", "h"), rows, rows, rows, str(out), "20240101", steps=[4])


def test_new_batch_columns_reach_the_target(spark):
    target = spark.createDataFrame([("1", "a")], "HYBRIS_ID string, v string")
    batch = spark.createDataFrame([("1", "b", "x"), ("2", "c", "y")], "HYBRIS_ID string, v string, cost string")
    got = sorted(tuple(r) for r in merge.upsert(target, batch, {"v": "v"}).collect())
    assert got == [("1", "b", None), ("2", "c", "y")]


def test_rule_blocks_give_the_same_matches(spark):
    texts = spark.createDataFrame([(str(i), f"word{i} word{i + 1}") for i in range(9)], "creative_path string, text string")
    sheet = spark.createDataFrame([(i, f"word{i}", f"M{i}") for i in range(9)], "rule_ord long, Pattern string, Model string")
    whole, blocks = (sorted(map(tuple, text_tagging.match_text_rules(texts, sheet, max_block=n).collect())) for n in (100, 2))
    assert whole == blocks and len(whole) == 17
