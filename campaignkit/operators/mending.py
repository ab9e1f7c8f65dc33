"""Mending what upstream systems miswrite: log rows that no funnel would count,
and report rows that would stop a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit import schema
from campaignkit.functions import columns as C
from campaignkit.operators import cleaning
from campaignkit.operators.merge import known_keys
from campaignkit.operators.sizing import broadcast_if_small

GAINS = {"more_targeted": "Targeted_Sent", "more_delivered": "Delivery_Success", "more_opened": "Opened_Displayed", "more_clicked": "Clicked"}


def mend_interactions(interactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The whole log with campaign ids that only lack the key prefix completed
    and miswritten funnel types in capitals; everything else is unchanged.
    Mending again changes nothing.

    Ids are looked up once per different id, not per row."""
    keys = known_keys(campaigns)
    unknown = interactions.select("campaign_id").distinct().join(keys.withColumnRenamed(schema.KEY, "campaign_id"), "campaign_id", "left_anti")
    fixable = unknown.withColumn(schema.KEY, C.campaign_key("campaign_id")).join(keys, schema.KEY)
    fixes, _ = broadcast_if_small(fixable)
    capitals = F.upper("ia_type")
    mended_type = F.when(~F.col("ia_type").isin(schema.FUNNEL_TYPES) & capitals.isin(schema.FUNNEL_TYPES), capitals).otherwise(F.col("ia_type"))
    mended = interactions.join(fixes, "campaign_id", "left").withColumns({"campaign_id": F.coalesce(schema.KEY, "campaign_id"), "ia_type": mended_type})
    return mended.select(interactions.columns)


def mending_gains(interactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign with mended rows: their number, and how many more different
    customers the funnel stages count thanks to them. Columns: HYBRIS_ID,
    mended_rows, more_targeted, more_delivered, more_opened, more_clicked."""
    was = interactions.withColumns({"_id": F.col("campaign_id"), "_type": F.col("ia_type")})
    rows = mend_interactions(was, campaigns)
    same_id = F.col("_id") == F.col("campaign_id")
    # One bit per stage counted now, then one per stage counted before mending:
    # a customer's row takes half the memory of a column for each.
    stages = [F.col("ia_type").isin(schema.FUNNEL_STAGES[s]) for s in GAINS.values()]
    stages += [same_id & F.col("_type").isin(schema.FUNNEL_STAGES[s]) for s in GAINS.values()]
    bits = sum((F.when(counted, 1 << i).otherwise(0) for i, counted in enumerate(stages)), F.lit(0))
    changed = ~same_id | (F.col("_type") != F.col("ia_type"))
    per_customer = rows.groupBy("campaign_id", "gcdm_customer_id").agg(F.count_if(changed).alias("mended_rows"), F.bit_or(bits).alias("bits"))
    known = F.col("gcdm_customer_id").isNotNull()

    def gained(i: int) -> Column:
        return F.getbit("bits", F.lit(i)).cast("int") - F.getbit("bits", F.lit(i + len(GAINS))).cast("int")

    gains = per_customer.groupBy(F.col("campaign_id").alias(schema.KEY)).agg(
        F.sum("mended_rows").alias("mended_rows"),
        *(F.sum(F.when(known, gained(i)).otherwise(0)).cast("bigint").alias(c) for i, c in enumerate(GAINS))).where("mended_rows > 0")
    return gains.join(known_keys(campaigns), schema.KEY, "left_semi")


def account_for_rows(raw: DataFrame, order: tuple[str, ...] = cleaning.ORDER_COLUMNS) -> DataFrame:
    """``raw`` report rows with HYBRIS_ID, outcome and malformed_columns.

    outcome says what a run does with the row: 'no id', 'no name', 'test',
    'malformed' (a counter or the executed date cannot be read), 'superseded' (a
    later good row has the same key) or 'used'. malformed_columns names the
    columns that cannot be read, comma-joined, for malformed rows."""
    bad = {c: F.col(c).isNotNull() & check.isNull() for c, check in [
        ("executed_date", C.executed_date_value(C.strip_float_suffix("executed_date"))),
        *((schema.raw_name(c), C.counter_value(schema.raw_name(c))) for c in schema.COUNTER_COLUMNS)]}
    unreadable = F.array_compact(F.array(*(F.when(bad[c], F.lit(c)) for c in raw.columns if c in bad)))
    key = C.campaign_key(C.strip_id("campaign_id"))
    fault = (F.when(key.isNull(), "no id").when(F.col("campaign").isNull(), "no name")
             .when(C.contains_any("campaign", schema.TEST_KEYWORDS), "test").when(F.size(unreadable) > 0, "malformed"))
    judged = raw.withColumns({schema.KEY: key, "outcome": fault, "malformed_columns": F.when(fault == "malformed", F.array_join(unreadable, ","))})
    place = F.struct(*order)
    last = judged.where("outcome is null").groupBy(F.col(schema.KEY).alias("_key")).agg(F.max(place).alias("_last"))
    joined = judged.join(last, F.col(schema.KEY) == F.col("_key"), "left")
    return joined.withColumn("outcome", F.coalesce("outcome", F.when(place == F.col("_last"), "used").otherwise("superseded"))).drop("_key", "_last")
