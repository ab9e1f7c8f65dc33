"""How customers move through campaigns, and how often they are written to.

The log is first reduced to one row per customer, campaign and day or to one row
per customer and campaign, so repeated rows cost nothing later. What is then
kept together is one customer's days in a campaign or the customer's deliveries
of some days, never all rows of a customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from campaignkit import schema

JOURNEY_DAYS = 7
PRESSURE_DAYS = 7


def customer_journeys(interactions: DataFrame, days: int = JOURNEY_DAYS) -> DataFrame:
    """Per campaign with a delivery: how many known customers got it
    (delivered), opened it within ``days`` (opened), did so and then clicked, all
    within ``days`` of one delivery (clicked), or clicked within ``days`` without
    such an opening (clicked_unopened), and the average of the fewest days from
    delivery to click (days_to_click). Steps on one day count as in order.
    Columns: campaign_id and these five."""
    stages = {c: schema.FUNNEL_STAGES[s] for c, s in (("deliveries", "Delivery_Success"), ("openings", "Opened_Displayed"), ("clicks", "Clicked"))}
    steps = interactions.where(F.col("gcdm_customer_id").isNotNull() & F.col("ia_type").isin(sum(stages.values(), [])))
    customers = steps.groupBy("campaign_id", "gcdm_customer_id").agg(
        *(F.collect_set(F.when(F.col("ia_type").isin(types), F.col("ia_date"))).alias(c) for c, types in stages.items())).where(F.size("deliveries") > 0)

    def soon(later: Column, delivery: Column) -> Column:
        return later.between(delivery, F.date_add(delivery, days))

    def after_opening(delivery: Column) -> Column:
        whole = F.filter("clicks", lambda click: soon(click, delivery) & F.exists("openings", lambda opening: opening.between(delivery, click)))
        return F.array_min(F.transform(whole, lambda click: F.date_diff(click, delivery)))

    walked = customers.select(
        "campaign_id", F.array_min(F.transform("deliveries", after_opening)).alias("fewest_days"),
        F.exists("deliveries", lambda d: F.exists("openings", lambda opening: soon(opening, d))).alias("opened"),
        F.exists("deliveries", lambda d: F.exists("clicks", lambda click: soon(click, d))).alias("clicked"))
    return walked.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if("opened").alias("opened"), F.count("fewest_days").alias("clicked"),
        F.count_if(F.col("clicked") & F.col("fewest_days").isNull()).alias("clicked_unopened"), F.avg("fewest_days").alias("days_to_click"))


def contact_pressure(interactions: DataFrame, days: int = PRESSURE_DAYS) -> DataFrame:
    """Per delivery (a known customer, a campaign and a day), how many other
    campaigns were delivered to the customer in the ``days`` before that day.
    Columns: gcdm_customer_id, campaign_id, ia_date, recent_campaigns.

    Deliveries of one campaign that are at most ``days`` apart form a run, during
    which the campaign counts once. The runs begun before a day, less those that
    ended by then, give the number, without comparing a customer's deliveries
    with each other. This is done per customer and stretch of days, so that a
    customer with very many deliveries is shared out; each stretch also gets the
    deliveries of the ``days`` before it.

    Both shuffles keep the session's number of partitions. Merged by their
    compressed size, they would hold millions of rows to sort in one task."""
    customer, stretch_days = "gcdm_customer_id", 2 * days + 1
    partitions = int(interactions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    day, stretch = F.col("day"), F.col("stretch")
    delivered = F.col("ia_type").isin(schema.FUNNEL_STAGES["Delivery_Success"]) & F.col(customer).isNotNull() & F.col("ia_date").isNotNull()
    own = Window.partitionBy(customer, "campaign_id").orderBy("day")
    deliveries = (
        interactions.where(delivered).select(customer, "campaign_id", F.unix_date("ia_date").alias("day"))
        .repartition(partitions, customer, "campaign_id")
        .withColumn("before", F.lag("day").over(own)).where(F.col("before").isNull() | (F.col("before") < day))  # drops repeated rows
        .withColumn("next", F.lead("day").over(own)))
    first = day - F.pmod(day, F.lit(stretch_days))
    following = F.when(day >= first + stretch_days - days, first + stretch_days)
    begins = F.col("before").isNull() | (F.col("before") < F.greatest(day, stretch) - days)  # the stretch doesn't know earlier ones
    ends = F.col("next").isNull() | (F.col("next") > day + days)
    shared_out = deliveries.select(
        customer, "campaign_id", "day", "before", "next", F.explode(F.array_compact(F.array(first, following))).alias("stretch")
    ).select(customer, "campaign_id", "day", "stretch", begins.alias("begins"), ends.alias("ends")).repartition(partitions, customer, "stretch")

    def until(days_ago: int) -> WindowSpec:
        return Window.partitionBy(customer, "stretch").orderBy("day").rangeBetween(Window.unboundedPreceding, -days_ago)

    running = F.count(F.when(F.col("begins"), 1)).over(until(1)) - F.count(F.when(F.col("ends"), 1)).over(until(days + 1))
    itself = F.when(F.col("begins"), 0).otherwise(1)
    return shared_out.withColumn("recent_campaigns", running - itself).where(day >= stretch).select(
        customer, "campaign_id", F.date_from_unix_date("day").alias("ia_date"), "recent_campaigns")
