"""The daily campaign job as composable steps.

1. Tag: clean the report, tag by name, tag recent e-mails by text, reconcile.
2. Export: write the tagged table once (cutting its lineage, so the regex join
   runs once for all four outputs), then the hub, detail and bridge exports
   and the review sheet.
3. Review (optional): overlay the hand-edited models and rebuild the bridge.
4. Publish: merge the detail, bridge and hub batches into new versions of the
   warehouse tables and take a dated snapshot of the hub table.
5. Refresh: recompute recent funnels, upsert the performance table and copy
   its counters back onto the detail table.

Every step reads its inputs and writes new tables to a location that is not an
input, so a step that stops can simply be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from campaignkit import schema
from campaignkit.operators import cleaning, exports, funnel, mending, merge, name_tagging, reconcile
from campaignkit.sources import files, sheets, tables


def tag_by_name(raw_report: DataFrame, name_rules: DataFrame,
                order: Iterable[str] = cleaning.ORDER_COLUMNS) -> DataFrame:
    """Raw report rows -> cleaned campaigns with the model of their name
    (``Model``, NULL when no name rule matches)."""
    return name_tagging.lookup_name_model(cleaning.clean_report(raw_report, tuple(order)), name_rules)


def tag_report(raw_report: DataFrame, name_rules: DataFrame, text_rules: DataFrame, creatives: DataFrame,
               order: Iterable[str] = cleaning.ORDER_COLUMNS, *, last_run: str,
               overlap_days: int = schema.OVERLAP_DAYS) -> DataFrame:
    """Raw report rows -> tagged campaigns (clean, name tags, text tags,
    reconciled)."""
    named = tag_by_name(raw_report, name_rules, order)
    return reconcile.tag_campaigns(named, creatives, text_rules, last_run, overlap_days)


def intake_report(raw_report: DataFrame, out_dir: str, order: Iterable[str] = cleaning.ORDER_COLUMNS) -> DataFrame:
    """Looks at every report row before a run (see ``mending.account_for_rows``),
    so that a malformed value does not stop it. Writes under ``out_dir`` the
    outcome of each row (``outcomes``), the malformed rows as they came
    (``quarantine``) and the cleaned campaigns of the used ones (``campaigns``);
    returns the outcomes."""
    spark, order = raw_report.sparkSession, tuple(order)
    tables.write_table(mending.account_for_rows(raw_report, order), f"{out_dir}/outcomes")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes")
    tables.write_table(outcomes.where("outcome = 'malformed'").select(raw_report.columns), f"{out_dir}/quarantine")
    tables.write_table(cleaning.clean_report(outcomes.where("outcome = 'used'").select(raw_report.columns), order), f"{out_dir}/campaigns")
    return outcomes


@dataclass(frozen=True)
class ExportPaths:
    tagged: str
    hub: str
    detail: str
    bridge: str
    review_sheet: str
    missing_creatives: str


def export_paths(out_dir: str) -> ExportPaths:
    return ExportPaths(f"{out_dir}/tagged", f"{out_dir}/hub_export", f"{out_dir}/detail_export",
                       f"{out_dir}/bridge_export", f"{out_dir}/review_sheet", f"{out_dir}/missing_creatives")


def export_campaigns(tagged: DataFrame, out_dir: str, inputs: Iterable[str] = (),
                     missing_creatives: DataFrame | None = None) -> ExportPaths:
    """Write the tagged table, the three exports and the review sheet under
    ``out_dir``, and next to them the campaigns whose text could not be tagged
    because they have no creative."""
    spark = tagged.sparkSession
    inputs = list(inputs)
    paths = export_paths(out_dir)
    tables.write_table(tagged, paths.tagged, inputs)
    written = spark.read.parquet(paths.tagged)
    tables.write_table(exports.hub_export(written), paths.hub, inputs)
    tables.write_table(exports.detail_export(written), paths.detail, inputs)
    tables.write_table(exports.bridge_export(written), paths.bridge, inputs)
    if missing_creatives is not None:
        tables.write_table(missing_creatives, paths.missing_creatives, inputs)
    for src in inputs:
        if files.overlaps(spark, paths.review_sheet, src):
            raise ValueError(f"refusing to overwrite {paths.review_sheet}: it overlaps the input {src}")
    sheets.write_review(written, paths.review_sheet)
    return paths


def apply_review(spark: SparkSession, review: DataFrame, exported: ExportPaths, out_dir: str) -> ExportPaths:
    """Revised hub and detail exports (reviewed models) and the bridge rebuilt
    from the sheet, written sorted by campaign key under ``out_dir``."""
    revised = export_paths(out_dir)
    inputs = [exported.hub, exported.detail, exported.bridge]
    hub = exports.overlay_reviewed_model(spark.read.parquet(exported.hub), review)
    detail = exports.overlay_reviewed_model(spark.read.parquet(exported.detail), review)
    tables.write_table(exports.sort_by_key(hub), revised.hub, inputs)
    tables.write_table(exports.sort_by_key(detail), revised.detail, inputs)
    tables.write_table(exports.sort_by_key(exports.rebuild_bridge_from_review(review)), revised.bridge, inputs)
    return revised


def _staged_merge(spark: SparkSession, name: str, target_path: str, batch: DataFrame, out_dir: str,
                  merge_fn) -> str:
    """Stage ``batch`` in a fresh folder of this run, merge it into the target
    read from ``target_path``, write the result to ``out_dir/name``, then drop
    the staging folder."""
    staging = f"{out_dir}/_staging/{name}-{uuid.uuid4().hex[:8]}"
    tables.stage_batch(batch, staging)
    merged = merge_fn(spark.read.parquet(target_path), spark.read.parquet(staging))
    location = f"{out_dir}/{name}"
    tables.write_table(merged, location, inputs=[target_path, staging])
    files.delete_own(spark, staging)
    return location


def publish_detail(spark: SparkSession, detail_path: str, batch: DataFrame, out_dir: str) -> str:
    """Step 1: purge temporary rows and merge the detail batch."""
    return _staged_merge(spark, "campaign_detail", detail_path, batch, out_dir, merge.merge_detail)


def publish_models(spark: SparkSession, models_path: str, batch: DataFrame, out_dir: str) -> str:
    """Step 2: insert the bridge rows of campaigns never seen before."""
    return _staged_merge(spark, "campaign_models", models_path, batch, out_dir, merge.merge_bridge)


def publish_hub(spark: SparkSession, hub_path: str, batch: DataFrame, out_dir: str) -> str:
    """Step 3: deduplicate the hub batch and merge it."""
    return _staged_merge(spark, "campaign_hub", hub_path, batch, out_dir, merge.merge_hub)


def snapshot_hub(spark: SparkSession, hub_path: str, snapshot_root: str, snapshot_date: str) -> str:
    """Step 4: dated copy of the hub table."""
    return tables.write_snapshot(spark.read.parquet(hub_path), snapshot_root, snapshot_date, inputs=[hub_path])


@dataclass(frozen=True)
class PublishTargets:
    detail: str
    models: str
    hub: str


def publish_campaigns(spark: SparkSession, targets: PublishTargets, detail_batch: DataFrame,
                      models_batch: DataFrame, hub_batch: DataFrame, out_dir: str,
                      snapshot_date: str, steps: Iterable[int] = (1, 2, 3, 4),
                      snapshot_root: str | None = None) -> dict[str, str]:
    """Publish steps 1 to 4, in order; ``steps`` selects which run. A step
    whose output already exists under ``out_dir`` is what later steps read,
    so a stopped run resumes from the failed step. Snapshots go to
    ``snapshot_root``, by default a folder of this run."""
    steps = set(steps)
    out: dict[str, str] = {}
    if 1 in steps:
        out["campaign_detail"] = publish_detail(spark, targets.detail, detail_batch, out_dir)
    if 2 in steps:
        out["campaign_models"] = publish_models(spark, targets.models, models_batch, out_dir)
    if 3 in steps:
        out["campaign_hub"] = publish_hub(spark, targets.hub, hub_batch, out_dir)
    if 4 in steps:
        merged_hub = f"{out_dir}/campaign_hub"
        if files.exists(spark, merged_hub) and not files.is_complete(spark, merged_hub):
            raise ValueError(f"{merged_hub} was not written to its end; run step 3 again")
        source = merged_hub if files.exists(spark, merged_hub) else targets.hub
        out["snapshots"] = snapshot_hub(spark, source, snapshot_root or f"{out_dir}/snapshots", snapshot_date)
    return out


def run_report(raw_report: DataFrame, name_rules: DataFrame, text_rules: DataFrame, creatives: DataFrame,
               targets: PublishTargets, out_dir: str, snapshot_root: str, *, last_run: str, snapshot_date: str,
               order: Iterable[str] = cleaning.ORDER_COLUMNS) -> PublishTargets:
    """Tag, export and publish one report; returns the tables it leaves, which
    are the next run's targets.

    Called again with the same ``out_dir`` after a stop, it goes on with the
    step that did not finish; after a whole run it changes nothing. The
    snapshot is always taken, because ``snapshot_root`` may hold an older copy
    of that date."""
    spark = raw_report.sparkSession
    exported = export_paths(out_dir)
    if not files.is_complete(spark, exported.review_sheet):  # the last one written
        named = tag_by_name(raw_report, name_rules, order)
        selected = reconcile.select_recent_emails(reconcile.with_creative_path(named), last_run)
        export_campaigns(reconcile.tag_campaigns(named, creatives, text_rules, last_run), out_dir,
                         missing_creatives=reconcile.missing_creatives(selected, creatives))
    published = PublishTargets(f"{out_dir}/campaign_detail", f"{out_dir}/campaign_models", f"{out_dir}/campaign_hub")
    written = {1: published.detail, 2: published.models, 3: published.hub}
    steps = [step for step, path in written.items() if not files.is_complete(spark, path)] + [4]
    detail = spark.read.parquet(exported.detail)
    publish_campaigns(spark, targets, detail, spark.read.parquet(exported.bridge), detail, out_dir, snapshot_date, steps,
                      snapshot_root)
    return published


def refresh_performance(spark: SparkSession, detail_path: str, performance_path: str, interactions: DataFrame,
                        out_dir: str, as_of: str,
                        months: int = schema.LOOKBACK_MONTHS) -> dict[str, str]:
    """Step 5: new performance table from the recomputed funnels, then the
    detail table with counters copied back from that new table.

    The funnels are staged first, so that a retried merge starts from a written
    table instead of the interaction log."""
    detail = spark.read.parquet(detail_path)
    fresh = funnel.campaign_funnel(detail, interactions, as_of, months)
    staging = tables.stage_batch(fresh, f"{out_dir}/_staging/funnel-{uuid.uuid4().hex[:8]}")
    performance = merge.merge_performance(spark.read.parquet(performance_path), spark.read.parquet(staging))
    perf_out = tables.write_table(performance, f"{out_dir}/campaign_performance",
                                  inputs=[detail_path, performance_path, staging])
    detail_out = tables.write_table(merge.write_back_performance(detail, spark.read.parquet(perf_out)),
                                    f"{out_dir}/campaign_detail", inputs=[detail_path, performance_path, perf_out])
    files.delete_own(spark, staging)
    return {"campaign_performance": perf_out, "campaign_detail": detail_out}
