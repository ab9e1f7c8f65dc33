"""A report run that stops half-way goes on where it stopped."""

from __future__ import annotations

import pytest

from campaignkit import schema
from campaignkit.operators import merge
from campaignkit.plans import expected_sql, pipeline
from campaignkit.session import read_table, table_path

from table_checks import assert_same_rows, duck_for


def rows(spark, path):
    return sorted(map(repr, spark.read.parquet(path).collect()))


def test_stopped_run_goes_on_and_repeating_changes_nothing(spark, sf0001, tmp_path, monkeypatch):
    targets = pipeline.PublishTargets(*(table_path(sf0001, t) for t in ("campaign_detail", "campaign_models", "campaign_hub")))

    def run(folder):
        return pipeline.run_report(*(read_table(spark, sf0001, t) for t in ("campaign_report", "name_rules", "text_rules", "creatives")),
                                   targets, f"{tmp_path}/{folder}", f"{tmp_path}/{folder}/snapshots",
                                   last_run=schema.LAST_RUN, snapshot_date=schema.SNAPSHOT_DATE)

    def stopped(*_):
        raise RuntimeError("stopped")

    whole = run("whole")
    with monkeypatch.context() as patch:
        patch.setattr(merge, "merge_hub", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            run("resumed")
    with monkeypatch.context() as patch:
        patch.setattr(merge, "merge_detail", stopped)  # already written, so not called again
        resumed = run("resumed")
        again = run("resumed")
    assert again == resumed
    for a, b in ((whole.detail, resumed.detail), (whole.models, resumed.models), (whole.hub, resumed.hub),
                 (f"{tmp_path}/whole/snapshots", f"{tmp_path}/resumed/snapshots")):
        assert rows(spark, a) == rows(spark, b)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/resumed/missing_creatives"), duck_for(sf0001), expected_sql.MISSING_CREATIVES_SQL)
