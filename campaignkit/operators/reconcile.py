"""Combining name tags and text tags into each campaign's final models.

Only recent e-mails are text-tagged: e-mail campaigns executed after the last
run minus an overlap of a few days. Their creatives are semi-joined to the
selection *before* the regex join, so the expensive matching reads only the
texts of this run.

Reconciliation, with N the name model and T the ordered text models:

* N is NULL: Model is T's first model and All_Models is T.
* N is set (also '') on a regular campaign: Model is N; All_Models is T when N
  occurs in T's comma-joined text (also inside another name), else N then T.
* N is set on a post-purchase campaign: N names the product already owned, so
  it is removed from T; Model is the first remaining model and All_Models the
  rest, both NULL when nothing remains.

Main_Model always stays T's first model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit import schema
from campaignkit.functions import columns as C
from campaignkit.operators.sizing import broadcast_if_small
from campaignkit.operators.text_tagging import text_tags

# Selections up to this many campaigns are broadcast into the creative scan.
MAX_BROADCAST_SELECTION = 2_000_000


def overlap_cutoff(last_run: str, overlap_days: int = schema.OVERLAP_DAYS) -> dt.date:
    """The last run date moved back by the overlap, so that campaigns executed
    around the previous run are tagged again rather than missed."""
    return dt.date.fromisoformat(last_run) - dt.timedelta(days=overlap_days)


def with_creative_path(campaigns: DataFrame) -> DataFrame:
    return campaigns.withColumn("creative_path", C.creative_path("Market_Area", schema.KEY))


def select_recent_emails(campaigns: DataFrame, last_run: str,
                         overlap_days: int = schema.OVERLAP_DAYS) -> DataFrame:
    """E-mail campaigns executed strictly after the overlap cutoff (a NULL
    date is not recent). Expects ``creative_path``."""
    cutoff = overlap_cutoff(last_run, overlap_days)
    return campaigns.filter((F.col("Channel") == "EMAIL") & (F.col("date") > F.lit(cutoff)))


def attach_creatives(selected: DataFrame, creatives: DataFrame) -> DataFrame:
    """Selected campaigns paired with their creative text, by exact path.
    Columns: HYBRIS_ID, creative_path, text."""
    return selected.select(schema.KEY, "creative_path").join(creatives.select("creative_path", "text"),
                                                             "creative_path", "inner").select(
        schema.KEY, "creative_path", "text")


def missing_creatives(selected: DataFrame, creatives: DataFrame) -> DataFrame:
    """Selected campaigns without a creative (NULL path or no such file).
    Columns: HYBRIS_ID, creative_path."""
    missing = selected.select(schema.KEY, "creative_path").join(creatives.select("creative_path"),
                                                                "creative_path", "left_anti")
    return missing.select(schema.KEY, "creative_path")


def creatives_for(selected: DataFrame, creatives: DataFrame) -> DataFrame:
    """The creatives of the selected campaigns only. The path list is
    broadcast into the creative scan when a count check allows."""
    paths = selected.select("creative_path").filter(F.col("creative_path").isNotNull()).distinct()
    paths, _ = broadcast_if_small(paths, MAX_BROADCAST_SELECTION)
    return creatives.select("creative_path", "text").join(paths, "creative_path", "left_semi")


def attach_text_tags(campaigns: DataFrame, creatives: DataFrame, text_rules: DataFrame,
                     last_run: str, overlap_days: int = schema.OVERLAP_DAYS) -> DataFrame:
    """Name-tagged campaigns with ``creative_path`` and the text tags of the
    selected ones: Main_Model and text_models (array), NULL for campaigns not
    selected, without a creative, or whose creative matches no rule."""
    with_path = with_creative_path(campaigns)
    selected = select_recent_emails(with_path, last_run, overlap_days)
    tags = text_tags(creatives_for(selected, creatives), text_rules)
    return with_path.join(tags, "creative_path", "left")


def reconcile_tags(tagged: DataFrame) -> DataFrame:
    """Final Model and All_Models (array) from the name Model, PPC and the
    text list ``text_models``; see the module docstring."""
    n = F.col("Model")
    t = F.col("text_models")
    ppc = F.col("PPC") == 1
    model = C.choose_model(n, t, ppc)
    models = F.when(n.isNull(), t).when(ppc, C.remove_owned_model(t, n)).otherwise(C.prepend_model(t, n))
    return tagged.withColumns({"Model": model, "All_Models": models})


def tag_campaigns(campaigns: DataFrame, creatives: DataFrame, text_rules: DataFrame,
                  last_run: str, overlap_days: int = schema.OVERLAP_DAYS) -> DataFrame:
    """Name-tagged campaigns -> campaigns tagged from name and text. Adds
    creative_path, Main_Model and All_Models (comma-joined) and replaces Model
    by the reconciled model."""
    tagged = reconcile_tags(attach_text_tags(campaigns, creatives, text_rules, last_run, overlap_days))
    return tagged.select(*campaigns.columns, "creative_path", "Main_Model",
                         C.join_models("All_Models").alias("All_Models"))


def untagged_campaigns(tagged: DataFrame) -> DataFrame:
    """Tagged campaigns that ended without any model (NULL; '' is a value)."""
    return tagged.filter(F.col("Model").isNull()).select(schema.KEY, "Campaign", "Market_Area", "Channel", "PPC",
                                                         "date")


def tag_disagreements(attached: DataFrame) -> DataFrame:
    """Regular campaigns whose name model and main text model differ.
    Columns: HYBRIS_ID, name_model, text_model, All_Models."""
    return attached.filter((F.col("PPC") == 0) & F.col("Model").isNotNull() & F.col("Main_Model").isNotNull()
                           & (F.col("Model") != F.col("Main_Model"))).select(
        schema.KEY, F.col("Model").alias("name_model"), F.col("Main_Model").alias("text_model"),
        C.join_models("text_models").alias("All_Models"))
