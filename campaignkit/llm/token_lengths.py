"""Exact statistics of encoded lengths, for choosing a context limit.

Documents are reduced to one row per distinct length. Sums over that histogram
answer, for any context limit: how many documents fit, how many tokens there
are, and how many remain when longer documents are cut.
"""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.llm.byte_pair import count_column
from campaignkit.llm.staging import stage

# Lengths summed as one step before the steps are summed.
STEP = 256


def length_histogram(docs: DataFrame, vocabulary: Broadcast, text_column: str = "text") -> DataFrame:
    """Rows of ``docs`` per encoded length: n_tokens, docs. Null and empty
    texts have length 0."""
    return (docs.select(count_column(text_column, vocabulary).alias("n_tokens"))
            .groupBy("n_tokens").agg(F.count("*").alias("docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per length that occurs, taken as context limit:

    n_tokens, docs (of that length), docs_within and tokens_within (documents
    no longer than the limit), docs_over, tokens_kept (when longer ones are cut
    to the limit), tokens_cut, share_within (the quantile of the limit). Between
    two rows, counts are those of the lower one and tokens_kept grows by
    docs_over per token. An empty histogram gives no rows."""
    histogram = stage(histogram.withColumn("step", F.floor(F.col("n_tokens") / STEP))
                      .withColumn("tokens", F.col("n_tokens") * F.col("docs")), "length-histogram")
    # Sums of whole steps first: no single task has to walk over all lengths.
    steps = histogram.groupBy("step").agg(F.sum("docs").alias("step_docs"), F.sum("tokens").alias("step_tokens"))
    later = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    steps = steps.select("step", *(F.coalesce(F.sum(f"step_{c}").over(later), F.lit(0)).alias(f"{c}_later") for c in ("docs", "tokens")),
                         *(F.sum(f"step_{c}").over(every).alias(f"{c}_all") for c in ("docs", "tokens")))
    longer = Window.partitionBy("step").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = {c: F.coalesce(F.sum(c).over(longer), F.lit(0)) + F.col(f"{c}_later") for c in ("docs", "tokens")}
    return (histogram.join(steps, "step").withColumn("docs_over", over["docs"]).withColumn("tokens_over", over["tokens"])
            .select("n_tokens", "docs", (F.col("docs_all") - F.col("docs_over")).alias("docs_within"),
                    (F.col("tokens_all") - F.col("tokens_over")).alias("tokens_within"), "docs_over",
                    (F.col("tokens_all") - F.col("tokens_over") + F.col("docs_over") * F.col("n_tokens")).alias("tokens_kept"),
                    (F.col("tokens_over") - F.col("docs_over") * F.col("n_tokens")).alias("tokens_cut"),
                    ((F.col("docs_all") - F.col("docs_over")) / F.col("docs_all")).alias("share_within")))
