"""Engagement funnels of recent campaigns from the interaction log.

The log is the largest input and is skewed: one campaign can hold a large
share of all rows and some customers have very many rows. The funnel is
therefore computed from the log alone first, with every step an aggregation
that reduces rows inside each task before its shuffle:

1. one row per (campaign, customer) with a 0/1 flag per stage;
2. one row per campaign with the stage counts (sums of the flags);
3. apart from that, distinct (customer, campaign, type, date) over the click
   rows only, counted per campaign.

Only then is the campaign-grained result joined with the look-back campaigns,
so the log never takes part in a join. The count distincts are plain sums at
step 3, which avoids Spark's row-multiplying Expand for several distinct
aggregates. When the look-back key set is small (count-checked) it is also
broadcast into the log scan as a semi-join, so old campaigns' rows are dropped
before the first shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit import schema
from campaignkit.functions import columns as C
from campaignkit.operators.sizing import at_most

# Look-back key sets up to this size are broadcast into the log scan.
MAX_BROADCAST_KEYS = 1_000_000


def lookback_start(as_of: str, months: int = schema.LOOKBACK_MONTHS) -> dt.date:
    """The run date moved back by whole months (month ends are clamped, as
    in SQL date arithmetic)."""
    d = dt.date.fromisoformat(as_of)
    m = d.year * 12 + d.month - 1 - months
    year, month = divmod(m, 12)
    month += 1
    next_first = dt.date(year + (month // 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last_day))


def select_funnel_events(interactions: DataFrame) -> DataFrame:
    """Rows of the nine funnel interaction types (exact, case-sensitive)."""
    return interactions.filter(F.col("ia_type").isin(schema.FUNNEL_TYPES))


def distinct_interactions(interactions: DataFrame) -> DataFrame:
    """One row per (customer, campaign, type, date); NULL customers form a
    group of their own."""
    return interactions.select(*schema.INTERACTION_COLUMNS).distinct()


def select_lookback(campaigns: DataFrame, as_of: str,
                    months: int = schema.LOOKBACK_MONTHS) -> DataFrame:
    """Campaigns dated on or after the run date minus the look-back months.
    Columns: HYBRIS_ID, Channel, date."""
    start = lookback_start(as_of, months)
    return campaigns.filter(F.col("date") >= F.lit(start)).select(schema.KEY, "Channel", "date")


def join_interactions(campaigns: DataFrame, interactions: DataFrame, as_of: str,
                      months: int = schema.LOOKBACK_MONTHS) -> DataFrame:
    """Look-back campaigns paired with their distinct funnel interactions by
    exact key. A key on several campaign rows pairs once per row. Columns:
    HYBRIS_ID, Channel, gcdm_customer_id, ia_type, ia_date."""
    recent = select_lookback(campaigns, as_of, months)
    events = distinct_interactions(select_funnel_events(interactions))
    joined = recent.join(events, recent[schema.KEY] == events["campaign_id"], "inner")
    return joined.select(recent[schema.KEY], "Channel", "gcdm_customer_id", "ia_type", "ia_date")


def _relevant_events(interactions: DataFrame, recent: DataFrame) -> DataFrame:
    events = select_funnel_events(interactions).select(*schema.INTERACTION_COLUMNS)
    keys = recent.select(F.col(schema.KEY).alias("campaign_id")).distinct()
    if at_most(keys, MAX_BROADCAST_KEYS):
        events = events.join(F.broadcast(keys), "campaign_id", "left_semi")
    return events


def count_total_clicks(events: DataFrame) -> DataFrame:
    """Per campaign id of the log with a click by a known customer: the
    number of distinct click rows (customer, type, date). Columns:
    campaign_id, clicks."""
    known = F.col("gcdm_customer_id").isNotNull()
    click_rows = distinct_interactions(events.filter(F.col("ia_type").isin(schema.CLICK_TYPES) & known))
    return click_rows.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("clicks"))


def campaign_stage_counts(events: DataFrame) -> DataFrame:
    """Per campaign id of the log: distinct non-NULL customers per funnel
    stage and the number of distinct click rows (customer, type, date) with a
    customer. Campaigns whose rows all lack a customer get zeros. Columns:
    campaign_id, the six stage counts, clicks.

    Stage flags are insensitive to repeats, so they are taken straight from
    the log rows with one aggregation per (campaign, customer); only the click
    rows are deduplicated on all four columns."""
    flags = [F.max(F.when(F.col("ia_type").isin(types), 1).otherwise(0)).alias(stage)
             for stage, types in schema.FUNNEL_STAGES.items()]
    per_customer = events.groupBy("campaign_id", "gcdm_customer_id").agg(*flags)
    known = F.col("gcdm_customer_id").isNotNull()
    stages = per_customer.groupBy("campaign_id").agg(
        *[F.sum(F.when(known, F.col(s)).otherwise(0)).cast("bigint").alias(s) for s in schema.FUNNEL_STAGES])
    joined = stages.join(count_total_clicks(events), "campaign_id", "left")
    return joined.select("campaign_id", *list(schema.FUNNEL_STAGES),
                         F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"))


def count_unique_customers(campaigns: DataFrame, interactions: DataFrame, as_of: str,
                           months: int = schema.LOOKBACK_MONTHS) -> DataFrame:
    """Per look-back campaign and channel with at least one joined funnel
    row: distinct customers per stage, and Clicked_Non_Unique, the joined
    click rows with a customer. Columns: HYBRIS_ID, Channel, Targeted_Sent,
    Delivery_Success, Opened_Displayed, Clicked, bounced, push_outbound,
    Clicked_Non_Unique."""
    recent = select_lookback(campaigns, as_of, months)
    counts = campaign_stage_counts(_relevant_events(interactions, recent))
    channels = recent.groupBy(schema.KEY, "Channel").agg(F.count(F.lit(1)).alias("_campaign_rows"))
    joined = channels.join(counts, channels[schema.KEY] == counts["campaign_id"], "inner")
    return joined.select(
        channels[schema.KEY], "Channel", *list(schema.FUNNEL_STAGES),
        (F.col("clicks") * F.col("_campaign_rows")).cast("bigint").alias("Clicked_Non_Unique"),
    )


def derive_funnel(counts: DataFrame, *kept: str) -> DataFrame:
    """Funnel outputs from the stage counts: failures are bounces for e-mail
    and targeted minus delivered otherwise; push campaigns say whether their
    targeted count is outbound only or outbound plus delivered. The columns
    ``kept`` follow the channel."""
    failed = C.derive_delivery_failed("Channel", "bounced", "Targeted_Sent", "Delivery_Success")
    basis = C.label_push_basis("Channel", "Targeted_Sent", "push_outbound")
    return counts.select(
        schema.KEY, "Channel", *kept, "Targeted_Sent", "Delivery_Success", "Opened_Displayed", "Clicked",
        "Clicked_Non_Unique", failed.alias("Delivery_Failed"),
        basis.alias("push_targeted_sent_event"),
    )


def campaign_funnel(campaigns: DataFrame, interactions: DataFrame, as_of: str,
                    months: int = schema.LOOKBACK_MONTHS) -> DataFrame:
    """Engagement funnel per look-back campaign and channel."""
    return derive_funnel(count_unique_customers(campaigns, interactions, as_of, months))


def approx_campaign_reach(interactions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers with any funnel interaction, per campaign
    id of the log, from mergeable HLL sketches. Columns: campaign_id, reach.

    The sketches stay compact (a list of hashed customers) for small
    campaigns, where the estimate is close to exact, and grow to at most
    2^lg_config_k four-bit registers for large ones (relative standard error
    about 1.04 / sqrt(2^lg_config_k), 0.8% at 14). Each task therefore ships
    a small sketch per campaign it saw, and a campaign holding a large share
    of the log costs one bounded sketch per task."""
    events = select_funnel_events(interactions).filter(F.col("gcdm_customer_id").isNotNull())
    sketch = F.hll_sketch_agg(F.col("gcdm_customer_id").cast("bigint"), lg_config_k)
    return events.groupBy("campaign_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("reach"))


def model_funnel_rollup(models: DataFrame, performance: DataFrame) -> DataFrame:
    """Funnel counters summed over the campaigns carrying each model (each
    campaign once per model). Columns: Model, campaigns, the six counters."""
    counters = ["Targeted_Sent", "Delivery_Success", "Opened_Displayed", "Clicked", "Clicked_Non_Unique",
                "Delivery_Failed"]
    pairs = models.select(schema.KEY, "Model").distinct()
    joined = pairs.join(performance.select(schema.KEY, *counters), schema.KEY, "inner")
    return joined.groupBy("Model").agg(
        F.count(F.lit(1)).alias("campaigns"),
        *[F.sum(c).cast("bigint").alias(c) for c in counters],
    )


def _ratio(numerator: str, denominator: str) -> Column:
    """numerator / denominator as a double; NULL for a zero or NULL
    denominator."""
    den = F.col(denominator)
    return F.when(den != 0, F.col(numerator) / den).cast("double")


def engagement_rates(performance: DataFrame) -> DataFrame:
    """Per campaign of the performance table, the funnel as rates: delivered
    per targeted, opened per delivered, unique clickers per opener and clicks
    per clicker (NULL where the base is 0). Columns: HYBRIS_ID, delivery_rate,
    open_rate, click_to_open_rate, clicks_per_clicker."""
    return performance.select(
        schema.KEY,
        _ratio("Delivery_Success", "Targeted_Sent").alias("delivery_rate"),
        _ratio("Opened_Displayed", "Delivery_Success").alias("open_rate"),
        _ratio("Clicked", "Opened_Displayed").alias("click_to_open_rate"),
        _ratio("Clicked_Non_Unique", "Clicked").alias("clicks_per_clicker"),
    )


HUB_COUNTERS = ["Targeted_Sent", "Delivered", "Opened_Displayed", "Clicked", "Unsubscription"]


def market_channel_rollup(hub: DataFrame) -> DataFrame:
    """Hub counters summed per market, channel and month of the campaign
    date, with the rates of the sums (NULL where the base is 0), for the
    campaign dashboard. One partial aggregation per task, then a shuffle of
    one row per group and task. Columns: Market_Area, Channel, month,
    campaigns, the five counters, delivery_rate, open_rate,
    click_to_open_rate, unsubscribe_rate."""
    sums = hub.groupBy("Market_Area", "Channel", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("campaigns"),
        *[F.sum(c).cast("bigint").alias(c) for c in HUB_COUNTERS],
    )
    return sums.select(
        "Market_Area", "Channel", "month", "campaigns", *HUB_COUNTERS,
        _ratio("Delivered", "Targeted_Sent").alias("delivery_rate"),
        _ratio("Opened_Displayed", "Delivered").alias("open_rate"),
        _ratio("Clicked", "Opened_Displayed").alias("click_to_open_rate"),
        _ratio("Unsubscription", "Delivered").alias("unsubscribe_rate"),
    )


def late_interactions(campaigns: DataFrame, interactions: DataFrame,
                      months: int = schema.LOOKBACK_MONTHS) -> DataFrame:
    """How much of each campaign's funnel arrives late, to check the
    look-back window: a campaign is recomputed only while its date lies within
    ``months`` of the run date, so funnel rows dated after its date plus
    ``months`` are never counted by the daily refresh.

    A campaign's date is the earliest date among its rows; campaigns without a
    date or without funnel rows are not listed. The log is first reduced to
    one row per campaign id and day (map-side, before its shuffle), so it never
    joins anything larger than campaigns x days. Columns: HYBRIS_ID, date,
    funnel_rows, rows_before_date, max_lag_days, rows_after_window,
    share_after_window."""
    per_day = select_funnel_events(interactions).groupBy("campaign_id", "ia_date").agg(
        F.count(F.lit(1)).alias("_rows"))
    dated = campaigns.filter(F.col("date").isNotNull()).groupBy(schema.KEY).agg(F.min("date").alias("date"))
    joined = dated.join(per_day, dated[schema.KEY] == per_day["campaign_id"], "inner")
    lag = F.datediff("ia_date", "date")
    after = F.col("ia_date") > F.add_months("date", months)
    out = joined.groupBy(schema.KEY, "date").agg(
        F.sum("_rows").cast("bigint").alias("funnel_rows"),
        F.sum(F.when(lag < 0, F.col("_rows")).otherwise(0)).cast("bigint").alias("rows_before_date"),
        F.max(lag).alias("max_lag_days"),
        F.sum(F.when(after, F.col("_rows")).otherwise(0)).cast("bigint").alias("rows_after_window"),
    )
    return out.withColumn("share_after_window", (F.col("rows_after_window") / F.col("funnel_rows")).cast("double"))
