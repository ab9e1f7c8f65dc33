"""Ready-to-run jobs over a warehouse folder.

Each function takes a session and a folder holding the input tables as
``<name>.parquet`` and returns the job's result as a DataFrame. Jobs that
write (exports, reviews, merges, snapshots) write into a fresh run folder
under the cluster's shared checkpoint location and return what they wrote,
read back.

The report-level jobs return one row per raw report line (keyed by
``report_file`` and ``line_no``) so that each cleaning rule can be checked on
its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignkit import schema
from campaignkit.functions import columns as C
from campaignkit.operators import (audience, cleaning, daily_funnel, exports, funnel, journeys, mending, merge, name_tagging, published, reconcile,
                                   text_tagging)
from campaignkit.plans import pipeline
from campaignkit.session import new_run_dir, read_table, table_path
from campaignkit.sources import history, sheets, tables
from campaignkit.sources.creatives import with_later_creatives

LINE = ["report_file", "line_no"]


def _report(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.sanitize_columns(read_table(spark, d, "campaign_report"))


# --- report rules, one row per report line -------------------------------------------------

def sanitize_columns_job(spark: SparkSession, d: str) -> DataFrame:
    return _report(spark, d).select(*LINE, *schema.REPORT_COLUMNS)


def recode_market_job(spark: SparkSession, d: str) -> DataFrame:
    return _report(spark, d).select(*LINE, C.recode_market("Market_Area").alias("Market_Area"))


def strip_float_suffix_job(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.strip_float_suffixes(_report(spark, d)).select(*LINE, *schema.DATE_TEXT_COLUMNS,
                                                                   *schema.ID_COLUMNS)


def parse_counters_job(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.parse_counters(_report(spark, d)).select(*LINE, *schema.COUNTER_COLUMNS)


def campaign_key_job(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.with_campaign_key(_report(spark, d)).select(*LINE, schema.KEY)


def parse_executed_date_job(spark: SparkSession, d: str) -> DataFrame:
    return _report(spark, d).select(*LINE, C.parse_executed_date(C.strip_float_suffix("Executed_Date")).alias("date"))


def mask_title_placeholder_job(spark: SparkSession, d: str) -> DataFrame:
    return _report(spark, d).select(*LINE, C.mask_title_placeholder("Email_Title").alias("Email_Title"))


def strip_qc_marker_job(spark: SparkSession, d: str) -> DataFrame:
    return _report(spark, d).select(*LINE, C.strip_qc_marker("Email_Title").alias("Email_Title"))


def drop_test_campaigns_job(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.drop_test_campaigns(_report(spark, d)).select(*LINE, "Campaign")


def flag_post_purchase_job(spark: SparkSession, d: str) -> DataFrame:
    return _report(spark, d).select(*LINE, cleaning.post_purchase_flag().alias("PPC"))


def override_event_job(spark: SparkSession, d: str) -> DataFrame:
    flagged = cleaning.flag_post_purchase(_report(spark, d))
    return cleaning.override_event(flagged).select(*LINE, "Marketing_event")


def keep_last_job(spark: SparkSession, d: str) -> DataFrame:
    keyed = cleaning.with_campaign_key(cleaning.drop_test_campaigns(_report(spark, d)))
    return cleaning.keep_last(keyed.select(schema.KEY, *LINE)).select(schema.KEY, *LINE)


def clean_report_job(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_report(read_table(spark, d, "campaign_report"))


# --- name tagging -------------------------------------------------------------------------

def _named(spark: SparkSession, d: str) -> DataFrame:
    return pipeline.tag_by_name(read_table(spark, d, "campaign_report"), read_table(spark, d, "name_rules"))


def name_slice_job(spark: SparkSession, d: str) -> DataFrame:
    return name_tagging.with_name_slice(clean_report_job(spark, d)).select(schema.KEY, "name_slice")


def resolve_name_rules_job(spark: SparkSession, d: str) -> DataFrame:
    return name_tagging.resolve_name_rules(read_table(spark, d, "name_rules"))


def lookup_name_model_job(spark: SparkSession, d: str) -> DataFrame:
    return _named(spark, d).select(schema.KEY, "Model")


def tag_by_name_job(spark: SparkSession, d: str) -> DataFrame:
    return _named(spark, d)


def unmatched_name_slices_job(spark: SparkSession, d: str) -> DataFrame:
    return name_tagging.unmatched_name_slices(clean_report_job(spark, d), read_table(spark, d, "name_rules"))


# --- creatives and text tagging -------------------------------------------------------------

def _selected(spark: SparkSession, d: str) -> DataFrame:
    return reconcile.select_recent_emails(reconcile.with_creative_path(_named(spark, d)), schema.LAST_RUN)


def creative_path_job(spark: SparkSession, d: str) -> DataFrame:
    return reconcile.with_creative_path(clean_report_job(spark, d)).select(schema.KEY, "creative_path")


def select_recent_emails_job(spark: SparkSession, d: str) -> DataFrame:
    return _selected(spark, d).select(schema.KEY, "creative_path")


def attach_creatives_job(spark: SparkSession, d: str) -> DataFrame:
    return reconcile.attach_creatives(_selected(spark, d), read_table(spark, d, "creatives"))


def missing_creatives_job(spark: SparkSession, d: str) -> DataFrame:
    return reconcile.missing_creatives(_selected(spark, d), read_table(spark, d, "creatives"))


def _matches(spark: SparkSession, d: str) -> DataFrame:
    return text_tagging.match_text_rules(read_table(spark, d, "creatives"), read_table(spark, d, "text_rules"))


def match_text_rules_job(spark: SparkSession, d: str) -> DataFrame:
    return _matches(spark, d)


def rule_position_job(spark: SparkSession, d: str) -> DataFrame:
    return _matches(spark, d).select("creative_path", "rule_ord", "pos")


def first_rule_per_model_job(spark: SparkSession, d: str) -> DataFrame:
    return text_tagging.first_rule_per_model(_matches(spark, d))


def collect_models_job(spark: SparkSession, d: str) -> DataFrame:
    return text_tagging.collect_models(_matches(spark, d))


def tag_texts_job(spark: SparkSession, d: str) -> DataFrame:
    return text_tagging.tag_texts(read_table(spark, d, "creatives"), read_table(spark, d, "text_rules"))


def rule_hit_counts_job(spark: SparkSession, d: str) -> DataFrame:
    return text_tagging.rule_hit_counts(read_table(spark, d, "creatives"), read_table(spark, d, "text_rules"))


def key_from_path_job(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "creatives").select(
        "creative_path", C.key_from_path("creative_path").alias(schema.KEY),
        C.market_from_path("creative_path").alias("market"))


def normalize_newlines_job(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "creatives").select("creative_path", C.normalize_newlines("text").alias("text"))


# --- reconciliation -------------------------------------------------------------------------

def _attached(spark: SparkSession, d: str) -> DataFrame:
    return reconcile.attach_text_tags(_named(spark, d), read_table(spark, d, "creatives"),
                                      read_table(spark, d, "text_rules"), schema.LAST_RUN)


def attach_text_tags_job(spark: SparkSession, d: str) -> DataFrame:
    return _attached(spark, d).select(schema.KEY, "Model", "PPC", "creative_path", "Main_Model",
                                      C.join_models("text_models").alias("All_Models"))


def reconcile_tags_job(spark: SparkSession, d: str) -> DataFrame:
    return reconcile.reconcile_tags(_attached(spark, d)).select(
        schema.KEY, "Model", "Main_Model", C.join_models("All_Models").alias("All_Models"))


def tag_campaigns_job(spark: SparkSession, d: str) -> DataFrame:
    return reconcile.tag_campaigns(_named(spark, d), read_table(spark, d, "creatives"),
                                   read_table(spark, d, "text_rules"), schema.LAST_RUN)


def untagged_campaigns_job(spark: SparkSession, d: str) -> DataFrame:
    return reconcile.untagged_campaigns(tag_campaigns_job(spark, d))


def tag_disagreements_job(spark: SparkSession, d: str) -> DataFrame:
    return reconcile.tag_disagreements(_attached(spark, d))


# --- exports and review ---------------------------------------------------------------------

def hub_export_job(spark: SparkSession, d: str) -> DataFrame:
    return exports.hub_export(tag_campaigns_job(spark, d))


def detail_export_job(spark: SparkSession, d: str) -> DataFrame:
    return exports.detail_export(tag_campaigns_job(spark, d))


def bridge_export_job(spark: SparkSession, d: str) -> DataFrame:
    return exports.bridge_export(tag_campaigns_job(spark, d))


def _inputs(d: str, *names: str) -> list[str]:
    return [table_path(d, n) for n in names]


def _export(spark: SparkSession, d: str, label: str) -> pipeline.ExportPaths:
    out = new_run_dir(spark, label)
    return pipeline.export_campaigns(tag_campaigns_job(spark, d), out,
                                     _inputs(d, "campaign_report", "name_rules", "creatives", "text_rules"),
                                     missing_creatives=missing_creatives_job(spark, d))


def export_campaigns_job(spark: SparkSession, d: str) -> DataFrame:
    return spark.read.parquet(_export(spark, d, "export_campaigns").detail)


def write_review_job(spark: SparkSession, d: str) -> DataFrame:
    return sheets.read_sheet(spark, _export(spark, d, "write_review").review_sheet)


def overlay_reviewed_model_job(spark: SparkSession, d: str) -> DataFrame:
    staged = read_table(spark, d, "staged_campaigns").distinct()
    return exports.overlay_reviewed_model(staged, read_table(spark, d, "review_sheet"))


def review_changes_job(spark: SparkSession, d: str) -> DataFrame:
    staged = read_table(spark, d, "staged_campaigns").distinct()
    return exports.review_changes(staged, read_table(spark, d, "review_sheet"))


def rebuild_bridge_from_review_job(spark: SparkSession, d: str) -> DataFrame:
    return exports.rebuild_bridge_from_review(read_table(spark, d, "review_sheet"))


def apply_review_job(spark: SparkSession, d: str) -> DataFrame:
    exported = _export(spark, d, "apply_review")
    revised = pipeline.apply_review(spark, read_table(spark, d, "review_sheet"), exported,
                                    new_run_dir(spark, "apply_review_revised"))
    return spark.read.parquet(revised.detail)


# --- interaction funnel ---------------------------------------------------------------------

def select_funnel_events_job(spark: SparkSession, d: str) -> DataFrame:
    return funnel.select_funnel_events(read_table(spark, d, "interactions")).select(*schema.INTERACTION_COLUMNS)


def distinct_interactions_job(spark: SparkSession, d: str) -> DataFrame:
    return funnel.distinct_interactions(read_table(spark, d, "interactions"))


def select_lookback_job(spark: SparkSession, d: str) -> DataFrame:
    return funnel.select_lookback(read_table(spark, d, "campaign_detail"), schema.FUNNEL_AS_OF)


def join_interactions_job(spark: SparkSession, d: str) -> DataFrame:
    return funnel.join_interactions(read_table(spark, d, "campaign_detail"), read_table(spark, d, "interactions"), schema.FUNNEL_AS_OF)


def count_unique_customers_job(spark: SparkSession, d: str) -> DataFrame:
    return funnel.count_unique_customers(read_table(spark, d, "campaign_detail"),
                                         read_table(spark, d, "interactions"), schema.FUNNEL_AS_OF)


def campaign_funnel_job(spark: SparkSession, d: str) -> DataFrame:
    return funnel.campaign_funnel(read_table(spark, d, "campaign_detail"), read_table(spark, d, "interactions"), schema.FUNNEL_AS_OF)


def approx_campaign_reach_job(spark: SparkSession, d: str) -> DataFrame:
    return funnel.approx_campaign_reach(read_table(spark, d, "interactions"))


def model_funnel_rollup_job(spark: SparkSession, d: str) -> DataFrame:
    return funnel.model_funnel_rollup(read_table(spark, d, "campaign_models"),
                                      read_table(spark, d, "campaign_performance"))


def engagement_rates_job(spark: SparkSession, d: str) -> DataFrame:
    return funnel.engagement_rates(read_table(spark, d, "campaign_performance"))


def market_channel_rollup_job(spark: SparkSession, d: str) -> DataFrame:
    return funnel.market_channel_rollup(read_table(spark, d, "campaign_hub"))


def late_interactions_job(spark: SparkSession, d: str) -> DataFrame:
    return funnel.late_interactions(read_table(spark, d, "campaign_detail"), read_table(spark, d, "interactions"))


def merge_performance_job(spark: SparkSession, d: str) -> DataFrame:
    return merge.merge_performance(read_table(spark, d, "campaign_performance"), campaign_funnel_job(spark, d))


def write_back_performance_job(spark: SparkSession, d: str) -> DataFrame:
    return merge.write_back_performance(read_table(spark, d, "campaign_detail"),
                                        read_table(spark, d, "campaign_performance"))


def refresh_performance_job(spark: SparkSession, d: str) -> DataFrame:
    out = pipeline.refresh_performance(spark, table_path(d, "campaign_detail"), table_path(d, "campaign_performance"),
                                       read_table(spark, d, "interactions"), new_run_dir(spark, "refresh_performance"),
                                       schema.FUNNEL_AS_OF)
    return spark.read.parquet(out["campaign_performance"])


# --- merges and publishing ------------------------------------------------------------------

def purge_temporary_job(spark: SparkSession, d: str) -> DataFrame:
    return merge.purge_temporary(read_table(spark, d, "campaign_detail"))


def merge_detail_job(spark: SparkSession, d: str) -> DataFrame:
    return merge.merge_detail(read_table(spark, d, "campaign_detail"), read_table(spark, d, "staged_campaigns"))


def merge_bridge_job(spark: SparkSession, d: str) -> DataFrame:
    return merge.merge_bridge(read_table(spark, d, "campaign_models"), read_table(spark, d, "staged_models"))


def distinct_batch_job(spark: SparkSession, d: str) -> DataFrame:
    return merge.distinct_batch(read_table(spark, d, "staged_campaigns"))


def merge_hub_job(spark: SparkSession, d: str) -> DataFrame:
    return merge.merge_hub(read_table(spark, d, "campaign_hub"), read_table(spark, d, "staged_campaigns"))


def stage_batch_job(spark: SparkSession, d: str) -> DataFrame:
    staging = f"{new_run_dir(spark, 'stage_batch')}/campaigns_staging"
    batch = read_table(spark, d, "staged_campaigns")
    tables.stage_batch(batch, staging)
    tables.stage_batch(batch, staging)
    return spark.read.parquet(staging)


def publish_detail_job(spark: SparkSession, d: str) -> DataFrame:
    out = pipeline.publish_detail(spark, table_path(d, "campaign_detail"), read_table(spark, d, "staged_campaigns"),
                                  new_run_dir(spark, "publish_detail"))
    return spark.read.parquet(out)


def publish_models_job(spark: SparkSession, d: str) -> DataFrame:
    out = pipeline.publish_models(spark, table_path(d, "campaign_models"), read_table(spark, d, "staged_models"),
                                  new_run_dir(spark, "publish_models"))
    return spark.read.parquet(out)


def publish_hub_job(spark: SparkSession, d: str) -> DataFrame:
    out = pipeline.publish_hub(spark, table_path(d, "campaign_hub"), read_table(spark, d, "staged_campaigns"),
                               new_run_dir(spark, "publish_hub"))
    return spark.read.parquet(out)


def hub_table_schema(spark: SparkSession, d: str) -> T.StructType:
    return read_table(spark, d, "campaign_hub").schema


def snapshot_campaigns_job(spark: SparkSession, d: str) -> DataFrame:
    root = f"{new_run_dir(spark, 'snapshot_campaigns')}/snapshots"
    pipeline.snapshot_hub(spark, table_path(d, "campaign_hub"), root, schema.SNAPSHOT_DATE)
    return tables.read_snapshot(spark, root, hub_table_schema(spark, d), schema.SNAPSHOT_DATE)


def _targets(d: str) -> pipeline.PublishTargets:
    return pipeline.PublishTargets(table_path(d, "campaign_detail"), table_path(d, "campaign_models"),
                                   table_path(d, "campaign_hub"))


def publish_campaigns_job(spark: SparkSession, d: str) -> DataFrame:
    out_dir = new_run_dir(spark, "publish_campaigns")
    staged = read_table(spark, d, "staged_campaigns")
    out = pipeline.publish_campaigns(spark, _targets(d), staged, read_table(spark, d, "staged_models"), staged,
                                     out_dir, schema.SNAPSHOT_DATE)
    return tables.read_snapshot(spark, out["snapshots"], hub_table_schema(spark, d), schema.SNAPSHOT_DATE)


def daily_campaign_run_job(spark: SparkSession, d: str) -> DataFrame:
    exported = _export(spark, d, "daily_campaign_run")
    out_dir = new_run_dir(spark, "daily_campaign_run_publish")
    detail = spark.read.parquet(exported.detail)
    out = pipeline.publish_campaigns(spark, _targets(d), detail, spark.read.parquet(exported.bridge), detail, out_dir,
                                     schema.SNAPSHOT_DATE)
    return tables.read_snapshot(spark, out["snapshots"], hub_table_schema(spark, d), schema.SNAPSHOT_DATE)


def catch_up_runs_job(spark: SparkSession, d: str) -> DataFrame:
    """Two report runs, each on the tables that the run before left; both dated
    copies of the hub table."""
    out = new_run_dir(spark, "catch_up_runs")
    rules = read_table(spark, d, "name_rules"), read_table(spark, d, "text_rules")
    creatives = read_table(spark, d, "creatives")
    first = pipeline.run_report(read_table(spark, d, "campaign_report"), *rules, creatives, _targets(d), f"{out}/first",
                                f"{out}/snapshots", last_run=schema.LAST_RUN, snapshot_date=schema.SNAPSHOT_DATE)
    pipeline.run_report(read_table(spark, d, "later_report"), *rules,
                        with_later_creatives(creatives, read_table(spark, d, "later_creatives")), first, f"{out}/second",
                        f"{out}/snapshots", last_run=schema.NEXT_LAST_RUN, snapshot_date=schema.NEXT_SNAPSHOT_DATE)
    return tables.read_snapshot(spark, f"{out}/snapshots", hub_table_schema(spark, d))


def hub_history_job(spark: SparkSession, d: str) -> DataFrame:
    """The hub table before and after the two runs of ``catch_up_runs_job``, as
    one history that each run adds its state to."""
    states = catch_up_runs_job(spark, d)
    past = tables.staged(history.begin_history(read_table(spark, d, "campaign_hub").select(*schema.HUB_TABLE_COLUMNS)), "hub_history")
    for date in (schema.SNAPSHOT_DATE, schema.NEXT_SNAPSHOT_DATE):
        state = states.where(F.col("snapshot_date") == date).select(*schema.HUB_TABLE_COLUMNS)
        past = tables.staged(history.record_state(past, state, date), "hub_history")
    return past


# --- checks of the published tables and audiences -------------------------------------------

def check_published_tables_job(spark: SparkSession, d: str) -> DataFrame:
    return published.check_published_tables(*(read_table(spark, d, t) for t in (
        "campaign_detail", "campaign_hub", "campaign_models", "campaign_performance")))


def retag_published_job(spark: SparkSession, d: str) -> DataFrame:
    return published.retag_published(*(read_table(spark, d, t) for t in (
        "campaign_detail", "name_rules", "text_rules", "creatives")))


def customer_interests_job(spark: SparkSession, d: str) -> DataFrame:
    return audience.customer_interests(read_table(spark, d, "interactions"), read_table(spark, d, "campaign_models"))


def model_audience_job(spark: SparkSession, d: str) -> DataFrame:
    return audience.model_audience(read_table(spark, d, "campaign_models"), read_table(spark, d, "interactions"))


def next_audience_job(spark: SparkSession, d: str) -> DataFrame:
    return audience.next_audience(*(read_table(spark, d, t) for t in ("interactions", "campaign_models", "campaign_detail", "name_rules")))


def customer_journeys_job(spark: SparkSession, d: str) -> DataFrame:
    return journeys.customer_journeys(read_table(spark, d, "interactions"))


def contact_pressure_job(spark: SparkSession, d: str) -> DataFrame:
    return journeys.contact_pressure(read_table(spark, d, "interactions"))


# --- log rows -------------------------------------------------------------------------------

def mend_interactions_job(spark: SparkSession, d: str) -> DataFrame:
    """Writes the mended log to a new folder; returns what each campaign gains."""
    log, campaigns = read_table(spark, d, "interactions"), read_table(spark, d, "campaign_detail")
    tables.write_table(mending.mend_interactions(log, campaigns), f"{new_run_dir(spark, 'mend_interactions')}/interactions", inputs=[table_path(d, "interactions")])
    return mending.mending_gains(log, campaigns)


LOG_DAYS_AT_ONCE = 100


def funnel_by_day_job(spark: SparkSession, d: str) -> DataFrame:
    """The log added to a new store some days at a time, then the funnel of
    every day from that store."""
    log, store = read_table(spark, d, "interactions"), f"{new_run_dir(spark, 'funnel_by_day')}/facts"
    first, last = log.agg(F.min("ia_date"), F.max("ia_date")).first()
    while first is not None and first <= last:
        until = first + dt.timedelta(days=LOG_DAYS_AT_ONCE)
        daily_funnel.add_log_days(log.where((F.col("ia_date") >= F.lit(first)) & (F.col("ia_date") < F.lit(until))), store)
        first = until
    return daily_funnel.funnel_by_day(spark, store, read_table(spark, d, "campaign_detail"), schema.FUNNEL_AS_OF)
