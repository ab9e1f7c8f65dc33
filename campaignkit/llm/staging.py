"""Intermediate results kept in the cluster's shared folder.

A staged table is read back from files, so its lineage ends there and an
executor lost later costs nothing that was finished before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from campaignkit.session import new_run_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read from there."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
