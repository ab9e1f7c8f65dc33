"""Checks of the published tables: whether they agree with each other, and
whether today's rule sheets would still give the published models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit import schema
from campaignkit.functions import columns as C
from campaignkit.operators import cleaning, name_tagging, reconcile, text_tagging


def check_published_tables(detail: DataFrame, hub: DataFrame, models: DataFrame, performance: DataFrame) -> DataFrame:
    """Campaigns on which the published tables disagree, as a publish run that
    stopped half-way leaves them: missing from or repeated in the detail or hub
    table, or with other dates or models in one than in the other. Columns:
    HYBRIS_ID, the row count per table, date_differs and model_differs (NULL
    unless detail and hub both hold the campaign).

    All tables are counted together, first per campaign and value, so repeated
    rows are added up before the shuffle and nothing is joined."""
    tables = {"detail_rows": detail, "hub_rows": hub, "model_rows": models, "performance_rows": performance}

    def values(name: str) -> Column:
        compared = {"date": F.col("date").cast("string"), "model": F.col("Model")} if name in ("detail_rows", "hub_rows") else {"": F.lit(None).cast("string")}
        return F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in compared.items())))

    rows = None
    for name, table in tables.items():
        part = table.select(schema.KEY, values(name).alias("v"), *(F.lit(int(n == name)).alias(n) for n in tables))
        rows = part if rows is None else rows.unionByName(part)
    per_value = rows.groupBy(schema.KEY, "v.kind", "v.value").agg(*(F.sum(n).alias(n) for n in tables))
    one_sided = (F.col("detail_rows") > 0) != (F.col("hub_rows") > 0)
    counted = per_value.groupBy(schema.KEY).agg(
        *(F.sum(F.when(F.col("kind") != "model", F.col(n)).otherwise(0)).alias(n) for n in tables),
        *(F.max(F.when(F.col("kind") == k, one_sided)).alias(f"{k}_differs") for k in ("date", "model")))
    both = (F.col("detail_rows") > 0) & (F.col("hub_rows") > 0)
    checked = counted.withColumns({c: F.when(both, F.col(c)) for c in ("date_differs", "model_differs")})
    return checked.where((F.col("detail_rows") != 1) | (F.col("hub_rows") != 1) | F.col("date_differs") | F.col("model_differs"))


def retag_published(detail: DataFrame, name_rules: DataFrame, text_rules: DataFrame, creatives: DataFrame) -> DataFrame:
    """Every row of the detail table tagged anew with the given rule sheets,
    whatever its date. Publishing keeps the model of a known campaign, so this
    shows where new rules would change it. Columns: HYBRIS_ID, published_model,
    Model, All_Models, changed."""
    published = detail.withColumn("PPC", cleaning.post_purchase_flag()).select(
        schema.KEY, F.col("Model").alias("published_model"), F.coalesce("Campaign", F.lit("")).alias("Campaign"), "Product", "PPC",
        F.when(F.col("Channel") == "EMAIL", C.creative_path("Market_Area", schema.KEY)).alias("creative_path"))
    named = name_tagging.lookup_name_model(published, name_rules)
    tags = text_tagging.text_tags(reconcile.creatives_for(published, creatives), text_rules)
    return reconcile.reconcile_tags(named.join(tags, "creative_path", "left")).select(
        schema.KEY, "published_model", "Model", C.join_models("All_Models").alias("All_Models"),
        (~F.col("Model").eqNullSafe(F.col("published_model"))).alias("changed"))
