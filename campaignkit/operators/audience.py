"""Which customers the models reach: for choosing whom to write to next.

Both reports reduce the interaction log to one row per campaign and customer
before it meets the models of the campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit import schema
from campaignkit.operators import cleaning, name_tagging
from campaignkit.operators.funnel import distinct_interactions, select_funnel_events
from campaignkit.operators.ranking import number_rows
from campaignkit.operators.sizing import broadcast_if_small

# Campaign and model pairs up to this number are broadcast.
MAX_BROADCAST_PAIRS = 1_000_000

AUDIENCE_STAGES = ["Targeted_Sent", "Delivery_Success", "Opened_Displayed", "Clicked"]


def _campaign_models(models: DataFrame) -> DataFrame:
    return models.select(F.col(schema.KEY).alias("campaign_id"), "Model").distinct()


def customer_interests(interactions: DataFrame, models: DataFrame) -> DataFrame:
    """Per known customer and model, the clicks on campaigns of that model:
    their number (repeated log rows count once), on how many campaigns, and the
    latest day. Columns: gcdm_customer_id, Model, clicks, campaigns,
    last_click."""
    clicks = interactions.where(F.col("ia_type").isin(schema.CLICK_TYPES) & F.col("gcdm_customer_id").isNotNull())
    per_campaign = distinct_interactions(clicks).groupBy("gcdm_customer_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.max("ia_date").alias("last_click"))
    pairs, _ = broadcast_if_small(_campaign_models(models), MAX_BROADCAST_PAIRS)
    return per_campaign.join(pairs, "campaign_id").groupBy("gcdm_customer_id", "Model").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("campaigns"), F.max("last_click").alias("last_click"))


def model_audience(models: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per model, its campaigns and the different customers at each funnel
    stage over all of them; adding up the campaigns' funnels would count a
    customer of several campaigns repeatedly. Columns: Model, campaigns,
    Targeted_Sent, Delivery_Success, Opened_Displayed, Clicked."""
    pairs = _campaign_models(models)
    sent, _ = broadcast_if_small(pairs, MAX_BROADCAST_PAIRS)
    events = select_funnel_events(interactions).where(F.col("gcdm_customer_id").isNotNull())
    reached = events.groupBy("campaign_id", "gcdm_customer_id").agg(
        *(F.max(F.col("ia_type").isin(schema.FUNNEL_STAGES[s]).cast("int")).alias(s) for s in AUDIENCE_STAGES))
    per_customer = reached.join(sent, "campaign_id").groupBy("Model", "gcdm_customer_id").agg(*(F.max(s).alias(s) for s in AUDIENCE_STAGES))
    counts = per_customer.groupBy("Model").agg(*(F.sum(s).alias(s) for s in AUDIENCE_STAGES))
    return pairs.groupBy("Model").agg(F.count(F.lit(1)).alias("campaigns")).join(counts, "Model", "left").select(
        "Model", "campaigns", *(F.coalesce(s, F.lit(0)).cast("bigint").alias(s) for s in AUDIENCE_STAGES))


OPT_OUT_TYPES = ["EMAIL_UNSUBSCRIBE", "EMAIL_SPAM"]


def owned_models(interactions: DataFrame, campaigns: DataFrame, name_rules: DataFrame) -> DataFrame:
    """Models that customers own: they got a post-purchase campaign whose name
    stands for the model. Columns: gcdm_customer_id, Model."""
    named = campaigns.withColumn("Campaign", F.coalesce("Campaign", F.lit(""))).withColumn("PPC", cleaning.post_purchase_flag()).where("PPC = 1")
    sold = name_tagging.lookup_name_model(named.select(schema.KEY, "Campaign", "Product"), name_rules).where("Model is not null")
    pairs, _ = broadcast_if_small(sold.select(F.col(schema.KEY).alias("campaign_id"), "Model").distinct(), MAX_BROADCAST_PAIRS)
    delivered = interactions.where(F.col("ia_type").isin(schema.FUNNEL_STAGES["Delivery_Success"]))
    return delivered.join(pairs, "campaign_id").select("gcdm_customer_id", "Model").distinct()


def next_audience(interactions: DataFrame, models: DataFrame, campaigns: DataFrame, name_rules: DataFrame) -> DataFrame:
    """Customers to write to next about each model: those who clicked on it, do
    not own it and never opted out; the latest interest first, then the most
    clicks. Columns: gcdm_customer_id, Model, clicks, last_click, priority (from
    1 within the model)."""
    customer = "gcdm_customer_id"
    left = interactions.where(F.col("ia_type").isin(OPT_OUT_TYPES)).select(customer).distinct()
    wanted = (customer_interests(interactions, models).join(left, customer, "left_anti")
              .join(owned_models(interactions, campaigns, name_rules), [customer, "Model"], "left_anti").select(customer, "Model", "clicks", "last_click"))
    return number_rows(wanted, "Model", [F.desc("last_click"), F.desc("clicks"), F.asc(customer)], "priority")
