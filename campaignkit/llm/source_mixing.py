"""Mixing sources to target weights.

Sources form a tree (for instance domain, language, source). A token budget
is handed down from the root: each node gets its weight's share of its
parent's budget, but never more than its documents give in the allowed number
of epochs. What a node cannot use goes to its siblings in proportion to their
weights; only what all siblings together cannot use stays with the parent's
siblings, because a parent is never given more than its leaves can use.

A leaf's budget is then filled with whole epochs over its documents, and for
the rest with the first documents in a seeded order of the next epoch. That
order is a hash, so the rest is described by one border value per leaf, and
the documents themselves are never sorted or moved.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.llm.staging import stage

# Leading bits of the seeded order in which a leaf's border is first looked for.
BORDER_BITS = 14


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _path(levels: list[str], depth: int) -> Column:
    return F.to_json(F.array(*(F.coalesce(F.col(level).cast("string"), F.lit("")) for level in levels[:depth])))


def _shares(leaves: DataFrame, levels: list[str], weights: DataFrame) -> DataFrame:
    """``leaves`` with each node's share of its parent, ``share_1`` and so on.
    Listed children get their weight (scaled down if the weights sum to more
    than one); the others divide the rest by size, or, if all are listed, the
    listed weights are scaled to one."""
    for depth in range(1, len(levels) + 1):
        node, parent = f"node_{depth}", f"node_{depth - 1}"
        nodes = leaves.groupBy(parent, node).agg(F.sum("tokens").alias("size")).join(F.broadcast(weights), F.col(node) == F.col("path"), "left")
        within = Window.partitionBy(parent)
        listed, other = F.sum("weight").over(within), F.sum(F.when(F.col("weight").isNull(), F.col("size"))).over(within)
        listed, other = F.coalesce(listed, F.lit(0.0)), F.coalesce(other, F.lit(0))
        scale = F.when((other == 0) | (listed > 1), listed).otherwise(1.0)
        share = (F.when(F.col("weight").isNotNull(), F.try_divide(F.col("weight"), scale))
                 .otherwise(F.try_divide(F.greatest(1 - listed, F.lit(0.0)) * F.col("size"), other)))
        nodes = nodes.select(parent, node, F.coalesce(share, F.lit(0.0)).alias(f"share_{depth}"))
        leaves = leaves.join(nodes, [parent, node])
    return leaves


def _divide(nodes: DataFrame, parent: str) -> Column:
    """Budget of each node: its share of its parent's ``budget``, at most its
    ``capacity``, shortages going to siblings in proportion to their shares.
    Siblings are taken in the order in which they run short."""
    order = Window.partitionBy(parent).orderBy(F.col("capacity") / F.col("share"), "share", "capacity", "node")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("share").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.col("budget") - before) / left
    short = F.col("capacity") <= level * F.col("share")
    common = F.max(F.when(~short, level)).over(Window.partitionBy(parent))
    return F.when(short, F.col("capacity")).otherwise(F.least(F.col("capacity"), common * F.col("share")))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[tuple[str, ...], float],
                 budget: int | None = None, max_epochs: int = 4) -> DataFrame:
    """``leaves`` (the level columns and ``tokens``) with ``budget``, the tokens
    to take from each. ``weights`` maps paths from the root, such as ("web",)
    or ("web", "en"), to shares of the parent. Without ``budget``, as many
    tokens are given out as there are. Leaves of weight 0 get nothing, nor do
    unlisted ones whose listed siblings' weights sum to one."""
    spark, depth = leaves.sparkSession, len(levels)
    stated = [(list(map(str, path)), float(weight)) for path, weight in weights.items()]
    table = (spark.createDataFrame(stated, "levels array<string>, weight double")
             .select(F.to_json("levels").alias("path"), "weight"))
    tree = leaves.select("*", F.lit("").alias("node_0"), *(_path(levels, d).alias(f"node_{d}") for d in range(1, depth + 1)))
    tree = stage(_shares(tree, levels, table), "source-shares")
    total = float(budget) if budget is not None else float(tree.agg(F.sum("tokens")).first()[0] or 0)
    used = F.lit(True)
    for d in range(1, depth + 1):
        used = used & (F.col(f"share_{d}") > 0)
    tree = tree.withColumn("budget", F.lit(total)).withColumn("usable", used & (F.col("tokens") > 0))
    unused = tree.where("not usable").withColumn("budget", F.lit(0.0))
    tree = tree.where("usable")
    for d in range(1, depth + 1):
        nodes = (tree.groupBy(F.col(f"node_{d - 1}").alias("parent"), F.col(f"node_{d}").alias("node"))
                 .agg((F.sum("tokens") * float(max_epochs)).alias("capacity"), F.first(f"share_{d}").alias("share"), F.first("budget").alias("budget")))
        given = nodes.select(F.col("node").alias(f"node_{d}"), _divide(nodes, "parent").alias("budget"))
        tree = tree.drop("budget").join(given, f"node_{d}")
    return tree.unionByName(unused).select(*leaves.columns, F.round("budget").cast("long").alias("budget"))


def mix_sources(docs: DataFrame, levels: list[str], weights: Mapping[tuple[str, ...], float], budget: int | None = None,
                max_epochs: int = 4, seed: int = 0, id_column: str = "doc_id", tokens: Column | None = None) -> DataFrame:
    """The documents to train on: ``docs`` with ``epochs``, how often each is
    taken (at least once; documents not taken are left out).

    ``tokens`` gives a document's length (by default the words of ``text``). A
    document at the border of a leaf's budget is taken if at least half of it
    fits, so each leaf meets its budget to half a document. Null levels form a
    leaf of their own; documents without tokens are taken with whole epochs
    only; rows that share an id are taken together."""
    tokens = word_count("text") if tokens is None else tokens
    keys = [f"level_{i}" for i in range(len(levels))]
    leaf = [F.coalesce(F.col(level).cast("string"), F.lit("")).alias(key) for level, key in zip(levels, keys)]
    sizes = stage(docs.select(*leaf, F.col(id_column).alias("id"), tokens.alias("tokens")), "source-sizes")
    leaves = sizes.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    plan = stage(leaf_budgets(leaves, keys, weights, budget, max_epochs)
                 .select(*keys, F.coalesce(F.try_divide(F.col("budget"), F.col("tokens")).cast("long"), F.lit(0)).alias("whole"),
                         F.coalesce(F.expr("try_mod(budget, tokens)"), F.lit(0)).alias("rest")), "source-plan")

    def order(epoch: Column, id_: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, id_)

    # Where each leaf's last, partial epoch ends: first among groups of the
    # seeded order's leading bits, then among the documents of the border group.
    shift = 64 - BORDER_BITS
    ordered = sizes.join(plan, keys).where("rest > 0").withColumn("key", order(F.col("whole"), F.col("id")))
    within = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    groups = (ordered.groupBy(*keys, "rest", F.shiftright("key", shift).alias("part")).agg(F.sum("tokens").alias("tokens"))
              .withColumn("before", F.coalesce(F.sum("tokens").over(within.orderBy("part")), F.lit(0)))
              .where("before < rest and before + tokens >= rest").select(*keys, "part", "before"))
    border = (ordered.withColumn("part", F.shiftright("key", shift)).join(groups, [*keys, "part"])
              .groupBy(*keys, "part", "before", "rest", "key").agg(F.sum("tokens").alias("tokens"))
              .withColumn("start", F.col("before") + F.coalesce(F.sum("tokens").over(within.orderBy("key")), F.lit(0)))
              .groupBy(*keys).agg(F.max(F.when(F.col("start") + F.col("tokens") / 2 <= F.col("rest"), F.col("key"))).alias("last"),
                                  F.min(F.shiftleft("part", shift)).alias("first")))
    # Without a document of the border group, the prefix ends before the group.
    borders = border.select(*keys, F.coalesce(F.col("last"), F.expr("try_subtract(first, 1L)")).alias("last"))
    plan = stage(plan.join(borders, keys, "left").select(*(F.col(k).alias(f"plan_{k}") for k in keys), "whole", "last"), "source-plan")
    kept, plan = docs.select(F.struct("*").alias("row")), plan.select(F.struct("*").alias("plan"))
    on = None
    for level, key in zip(levels, keys):
        equal = F.coalesce(F.col("row")[level].cast("string"), F.lit("")) == F.col("plan")[f"plan_{key}"]
        on = equal if on is None else on & equal
    part = F.coalesce((order(F.col("plan.whole"), F.col("row")[id_column]) <= F.col("plan.last")).cast("long"), F.lit(0))
    return (kept.join(plan, on).withColumn("epochs_taken", F.col("plan.whole") + part).where("epochs_taken > 0")
            .select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "epochs"), F.col("epochs_taken").alias("epochs")))
