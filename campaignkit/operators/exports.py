"""Export layouts of the tagged campaigns and the hand review overlay.

* Hub export: 18 columns for the data hub.
* Detail export: every column but eight, plus ``source`` and a placeholder
  ``Clicked_Non_Unique`` that the funnel refresh fills in later.
* Bridge export: one row per campaign and model.

A reviewer may edit the model of any campaign in the review sheet. The overlay
joins by campaign key (the latest sheet row of a key wins), so row order in the
sheet or in the exports never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit import schema
from campaignkit.functions import columns as C

DETAIL_SOURCE = "bo_report"


def hub_export(tagged: DataFrame) -> DataFrame:
    return tagged.select(*schema.HUB_COLUMNS)


def detail_export(tagged: DataFrame) -> DataFrame:
    kept = [c for c in tagged.columns if c not in schema.DETAIL_DROPPED]
    return tagged.select(*kept, F.lit(DETAIL_SOURCE).alias("source"),
                         F.lit(0).cast("bigint").alias("Clicked_Non_Unique"))


def drop_blank_models(bridge: DataFrame) -> DataFrame:
    """Bridge rows whose model is missing or empty are removed."""
    return bridge.filter(F.col("Model") != "")


def explode_models(df: DataFrame, models: str = "All_Models", key: str = schema.KEY) -> DataFrame:
    """One row per item of a comma-joined model list, untrimmed; NULL and ''
    items give no row, repeated items give repeated rows."""
    return drop_blank_models(df.select(F.col(key), F.explode(C.split_models(models)).alias("Model")))


def bridge_export(tagged: DataFrame) -> DataFrame:
    return explode_models(tagged)


def sort_by_key(df: DataFrame, key: str = schema.KEY) -> DataFrame:
    """Rows ordered by campaign key, compared as text. A global sort (range
    shuffle), so it is applied only where a table is written for people to
    read."""
    return df.orderBy(F.col(key).cast("string"))


def latest_review(review: DataFrame, value: str) -> DataFrame:
    """Per campaign key, ``value`` from its highest sheet row. Columns:
    HYBRIS_ID, value."""
    return review.groupBy(schema.KEY).agg(F.max_by(value, F.col("sheet_row").cast("bigint")).alias(value))


def _with_reviewed_model(export: DataFrame, review: DataFrame) -> DataFrame:
    """The export with ``_on_sheet`` (the campaign is on the sheet) and
    ``_reviewed`` (its reviewed model, a blank cell read as NULL)."""
    reviewed = latest_review(review, "Model").select(
        schema.KEY, F.col("Model").alias("_reviewed_cell"), F.lit(True).alias("_on_sheet"))
    joined = export.join(reviewed, schema.KEY, "left")
    return joined.withColumn("_reviewed", F.when(F.col("_reviewed_cell") != "", F.col("_reviewed_cell")))


def overlay_reviewed_model(export: DataFrame, review: DataFrame) -> DataFrame:
    """Replace Model with the reviewed model for campaigns on the sheet; a
    blank ('' or NULL) reviewed cell clears the model. Campaigns absent from
    the sheet keep theirs."""
    joined = _with_reviewed_model(export, review)
    model = F.when(F.col("_on_sheet"), F.col("_reviewed")).otherwise(F.col("Model"))
    return joined.select(*[model.alias("Model") if c == "Model" else F.col(c) for c in export.columns])


def review_changes(export: DataFrame, review: DataFrame) -> DataFrame:
    """Campaigns whose model the hand review changes, for auditing the edits:
    the exported model, the model the overlay writes, and the kind of change
    ('cleared' when no model is left, 'set' when there was none or '' before,
    else 'changed'). Campaigns absent from the sheet or whose model stays are
    not listed. Columns: HYBRIS_ID, model_before, model_after, change."""
    joined = _with_reviewed_model(export.select(schema.KEY, "Model"), review)
    before, after = F.col("Model"), F.col("_reviewed")
    change = (F.when(after.isNull(), F.lit("cleared"))
              .when(F.coalesce(before, F.lit("")) == "", F.lit("set"))
              .otherwise(F.lit("changed")))
    edited = joined.filter(F.col("_on_sheet") & ~before.eqNullSafe(after))
    return edited.select(schema.KEY, before.alias("model_before"), after.alias("model_after"),
                         change.alias("change"))


def rebuild_bridge_from_review(review: DataFrame) -> DataFrame:
    """Bridge rows from the reviewed model lists (latest sheet row per key)."""
    return explode_models(latest_review(review, "All_Models"))
