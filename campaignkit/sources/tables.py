"""Writing tables: exports, staging batches and dated snapshots.

A job never overwrites one of its inputs: reading a parquet folder and
overwriting it in the same plan can delete the data before it is read. Every
write names its inputs and is refused when the target overlaps one of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignkit.session import new_run_dir
from campaignkit.sources import files


def write_table(df: DataFrame, location: str, inputs: Iterable[str] = (), order_by: str | None = None) -> str:
    """Write ``df`` as parquet at ``location``, replacing what was there;
    refused when ``location`` is or contains one of ``inputs``."""
    spark = df.sparkSession
    for src in inputs:
        if files.overlaps(spark, location, src):
            raise ValueError(f"refusing to overwrite {location}: it overlaps the input {src}")
    out = df.orderBy(order_by) if order_by else df
    out.write.mode("overwrite").parquet(location)
    return location


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the shared scratch space and read back:
    later steps start from files, whatever executors are lost."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_batch(df: DataFrame, location: str) -> str:
    """Append an export batch to a staging folder, never replacing what is
    already staged."""
    df.write.mode("append").parquet(location)
    return location


def write_snapshot(df: DataFrame, root: str, snapshot_date: str, inputs: Iterable[str] = ()) -> str:
    """Copy ``df`` into the snapshot store under ``snapshot_date``
    (yyyyMMdd); an earlier copy of that date is replaced whole, other dates
    stay untouched."""
    spark = df.sparkSession
    for src in inputs:
        if files.overlaps(spark, root, src):
            raise ValueError(f"refusing to write snapshots into {root}: it overlaps the input {src}")
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/snapshot_date={snapshot_date}")
    return root


def read_snapshot(spark: SparkSession, root: str, table_schema: T.StructType, snapshot_date: str | None = None) -> DataFrame:
    """Rows of the snapshot store, ``snapshot_date`` as a string; one date
    only when given (pruned to that partition)."""
    full = T.StructType(list(table_schema.fields) + [T.StructField("snapshot_date", T.StringType(), True)])
    df = spark.read.schema(full).parquet(root)
    if snapshot_date is not None:
        df = df.filter(F.col("snapshot_date") == snapshot_date)
    return df
