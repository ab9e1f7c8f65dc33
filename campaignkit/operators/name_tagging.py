"""Tagging campaigns with a product model from their name.

Characters 3 to 7 of the campaign name (followed by the product text) carry a
five-character product code. The name rule sheet maps codes to models; the
lookup is an equality, ignoring case, and among rules that differ only in case
the one lowest in the sheet wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignkit import schema
from campaignkit.functions import columns as C
from campaignkit.operators.sizing import DEFAULT_BROADCAST_ROWS, at_most


def resolve_name_rules(rules: DataFrame) -> DataFrame:
    """One row per lower-cased pattern with the model of its last rule in
    sheet order. Columns: pattern, Model."""
    return (rules.groupBy(F.lower("Pattern").alias("pattern"))
            .agg(F.max_by("Model", "rule_ord").alias("Model")))


def broadcast_resolved_rules(rules: DataFrame) -> DataFrame:
    """The resolved sheet, marked for broadcast when the sheet itself passes
    the count check: resolving only merges rules, so the sheet's row count
    bounds the resolved one, and counting the sheet needs no aggregation."""
    resolved = resolve_name_rules(rules)
    return F.broadcast(resolved) if at_most(rules, DEFAULT_BROADCAST_ROWS) else resolved


def with_name_slice(campaigns: DataFrame) -> DataFrame:
    return campaigns.withColumn("name_slice", C.name_slice("Campaign", "Product"))


def lookup_name_model(campaigns: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``Model``: the resolved name rule equal to the campaign's name slice,
    or NULL. The resolved sheet is broadcast after a size check."""
    resolved = broadcast_resolved_rules(rules)
    sliced = with_name_slice(campaigns)
    joined = sliced.join(resolved, sliced["name_slice"] == resolved["pattern"], "left")
    return joined.select(*[sliced[c] for c in campaigns.columns], resolved["Model"])


def unmatched_name_slices(campaigns: DataFrame, rules: DataFrame) -> DataFrame:
    """Campaign count per name slice that no name rule matches, for
    maintaining the name rule sheet. Columns: name_slice, campaigns."""
    resolved = broadcast_resolved_rules(rules).select("pattern")
    sliced = with_name_slice(campaigns)
    missing = sliced.join(resolved, sliced["name_slice"] == resolved["pattern"], "left_anti")
    return missing.groupBy("name_slice").agg(F.count(F.lit(1)).alias("campaigns"))


def _shortened(text: Column | str) -> Column:
    """A text and all texts that leave out one of its characters. Two texts
    that differ by one inserted, deleted or replaced character share one."""
    c = F.col(text) if isinstance(text, str) else text
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1))), lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.call_function("substring", c, i + 1)))
    return F.array_distinct(F.concat(F.array(c), without))


def near_patterns(slices: DataFrame, rules: DataFrame) -> DataFrame:
    """How many patterns of each model are one character away from each
    ``name_slice``. Columns: name_slice, Model, near_patterns."""
    patterns = resolve_name_rules(rules).select("pattern", "Model", F.explode(_shortened("pattern")).alias("_short"))
    met = slices.select("name_slice", F.explode(_shortened("name_slice")).alias("_short")).join(patterns, "_short").select("name_slice", "pattern", "Model").distinct()
    return met.where(F.levenshtein("name_slice", "pattern") == 1).groupBy("name_slice", "Model").agg(F.count(F.lit(1)).alias("near_patterns"))


def suggest_name_rules(campaigns: DataFrame, rules: DataFrame, text_models: DataFrame) -> DataFrame:
    """Models for the name slices that no rule matches, from two signs: the main
    model in the texts of their campaigns (``text_models``: creative_path,
    Main_Model) and patterns spelt almost like the slice. Columns: name_slice,
    Model, campaigns, text_campaigns, near_patterns, choice (1 is the best)."""
    unmatched = unmatched_name_slices(campaigns, rules)
    paths = with_name_slice(campaigns).select("name_slice", C.creative_path("Market_Area", schema.KEY).alias("creative_path"))
    by_text = (paths.join(text_models.select("creative_path", F.col("Main_Model").alias("Model")), "creative_path")
               .groupBy("name_slice", "Model").agg(F.count(F.lit(1)).alias("text_campaigns")))
    signs = (by_text.unionByName(near_patterns(unmatched, rules), allowMissingColumns=True).groupBy("name_slice", "Model")
             .agg(*(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("text_campaigns", "near_patterns"))))
    best = Window.partitionBy("name_slice").orderBy(F.desc("text_campaigns"), F.desc("near_patterns"), "Model")
    return unmatched.join(signs, "name_slice").select("name_slice", "Model", "campaigns", "text_campaigns", "near_patterns",
                                                      F.row_number().over(best).cast("bigint").alias("choice"))
