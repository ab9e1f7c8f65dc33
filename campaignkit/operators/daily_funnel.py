"""Campaign funnels brought up to date one log day at a time.

Distinct counts cannot be added up from day to day, so a store keeps, for every
fact that a funnel counts (a customer at a stage of a campaign, a click), the
day on which the log first shows it, in one partition per day. A new day adds
only the facts that no earlier day has. The number of facts first seen up to a
day is then the funnel as of that day, and old log days are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignkit import schema
from campaignkit.operators import funnel
from campaignkit.sources import files
from campaignkit.streaming.funnel_stream import CLICKS_METRIC, ROWS_METRIC, funnel_facts

FACT = ["campaign_id", "metric", "member"]
STORE = "campaign_id string, metric string, member string, ia_date date"


def read_facts(spark: SparkSession, store: str) -> DataFrame:
    """Columns: campaign_id, metric, member, ia_date (the first day)."""
    if not files.exists(spark, store):
        return spark.createDataFrame([], STORE)
    return spark.read.schema(STORE).parquet(store)


def add_log_days(day_log: DataFrame, store: str) -> None:
    """Adds the interactions of one or more whole days to ``store``. Days come
    in order, and several tasks write a large one; adding the latest ones again replaces what they gave before, so a
    run that stopped can simply be repeated."""
    spark = day_log.sparkSession
    first, = day_log.agg(F.min("ia_date")).first()
    if first is None:
        return
    events = funnel.select_funnel_events(day_log)
    facts = funnel_facts(events, "ia_date").where(F.col("metric") != ROWS_METRIC).groupBy(*FACT).agg(F.min("ia_date").alias("ia_date"))
    known = read_facts(spark, store).where(F.col("ia_date") < F.lit(first)).select(*FACT)
    days = events.select("campaign_id", F.lit(ROWS_METRIC).alias("metric"), F.lit("").alias("member"), "ia_date").distinct()
    fresh = facts.join(known, FACT, "left_anti").select(*FACT, "ia_date").unionByName(days)
    fresh.hint("rebalance", "ia_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ia_date").parquet(store)


def funnel_by_day(spark: SparkSession, store: str, campaigns: DataFrame, as_of: str, months: int = schema.LOOKBACK_MONTHS) -> DataFrame:
    """Funnel of each look-back campaign and channel as of each day on which the
    log has a row of it. Columns: HYBRIS_ID, Channel, ia_date, then those of
    ``campaign_funnel``."""
    counted = [*schema.FUNNEL_STAGES, CLICKS_METRIC]
    new = read_facts(spark, store).groupBy("campaign_id", "ia_date").agg(*(F.count_if(F.col("metric") == m).alias(m) for m in counted))
    so_far = Window.partitionBy("campaign_id").orderBy("ia_date")
    counts = new.select("campaign_id", "ia_date", *(F.sum(m).over(so_far).alias(m) for m in counted))
    recent = funnel.select_lookback(campaigns, as_of, months).groupBy(F.col(schema.KEY), "Channel").agg(F.count(F.lit(1)).alias("_campaign_rows"))
    joined = recent.join(counts, F.col(schema.KEY) == F.col("campaign_id"))
    return funnel.derive_funnel(joined.withColumn("Clicked_Non_Unique", F.col(CLICKS_METRIC) * F.col("_campaign_rows")), "ia_date")
