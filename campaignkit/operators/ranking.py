"""Numbering rows in order within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.operators.sizing import broadcast_if_small
from campaignkit.sources.tables import staged


def number_rows(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """``df`` with the 1-based place of each row among those of its ``group``,
    in ``order``, as column ``name``.

    The rows are sorted over all tasks, so a group with a large share of them is
    spread over several; each task's rows then only need to know how many of
    their group come in the tasks before."""
    ranged = df.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    placed = staged(ranged.withColumns({"_task": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}), "numbered-rows")
    sizes = placed.groupBy(group, "_task").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_task")) - F.col("_rows")
    offsets, _ = broadcast_if_small(sizes.select(F.col(group).alias("_group"), F.col("_task").alias("_in"), (F.col("_first") - before - 1).alias("_offset")))
    joined = placed.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_in")))
    return joined.select(*df.columns, (F.col("_place") - F.col("_offset")).alias(name))
