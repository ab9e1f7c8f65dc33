"""File-system helpers on Hadoop's FileSystem API, so that paths on HDFS, S3 or
local disk are handled alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, as Spark reports file paths."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table was written at ``path`` to its end."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def latest_complete(spark: SparkSession, folder: str) -> str | None:
    """Of the tables written inside ``folder`` to their end, the last by name."""
    if not exists(spark, folder):
        return None
    fs, hpath = _fs_and_path(spark, folder)
    inside = sorted((status.getPath().toString() for status in fs.listStatus(hpath)), reverse=True)
    return next((path for path in inside if is_complete(spark, path)), None)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path is the other or lies inside it."""
    qa, qb = qualified(spark, a).rstrip("/") + "/", qualified(spark, b).rstrip("/") + "/"
    return qa.startswith(qb) or qb.startswith(qa)
