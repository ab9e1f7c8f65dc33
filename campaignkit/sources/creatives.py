"""Reading creative texts: one UTF-8 text file per campaign e-mail, stored as
``<market>/<campaign key>.txt`` under a root folder on any Hadoop file system.

Each file becomes one row (``wholetext``), keyed by its path relative to the
root. The folder is listed and scanned once; campaigns are matched to files by
a join on the path, so a missing file is simply an unmatched campaign rather
than a failed read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.functions import columns as C
from campaignkit.sources import files


def read_creatives(spark: SparkSession, root: str, glob: str = "*.txt") -> DataFrame:
    """Columns: creative_path (relative to ``root``, decoded), text (as
    stored, carriage returns kept). Empty files give no row."""
    scan = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob)
    root_uri = files.qualified(spark, root).rstrip("/") + "/"
    root_path = spark.sparkContext._jvm.java.net.URI(root_uri).getPath()
    decoded = C.decode_file_uri(F.col("_metadata.file_path"))
    start = F.instr(decoded, F.lit(root_path)) + F.lit(len(root_path))
    return scan.select(F.call_function("substr", decoded, start).alias("creative_path"),
                       F.col("value").alias("text"))


def with_later_creatives(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The texts of both tables; for a path in both, the later text."""
    kept = earlier.join(later.select("creative_path"), "creative_path", "left_anti")
    return kept.select("creative_path", "text").unionByName(later.select("creative_path", "text"))
