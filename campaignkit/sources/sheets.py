"""The review sheet: the tagged campaigns written as an all-string CSV sheet
for hand editing, and read back after editing.

Values survive the round trip exactly: white space is not trimmed, leading
zeros stay (nothing is inferred), and an empty string is written quoted while
NULL is written as an empty field, so the two stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.sources.report import csv_options


def as_strings(df: DataFrame) -> DataFrame:
    """Every column rendered as text (dates as yyyy-MM-dd, integers base 10)."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def write_sheet(df: DataFrame, path: str, order_by: str | None = None) -> None:
    """Write ``df`` as a CSV sheet with a header; rows sorted by
    ``order_by`` when given."""
    out = as_strings(df)
    if order_by:
        out = out.orderBy(order_by)
    (out.write.mode("overwrite")
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def write_review(tagged: DataFrame, path: str, key: str = "HYBRIS_ID") -> None:
    """Write the working table, helper columns included, as the review sheet,
    one row per campaign in campaign key order."""
    write_sheet(tagged, path, order_by=key)


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """A CSV sheet with a header, every column a string, values as written;
    an empty unquoted field is NULL and a quoted empty field is ''."""
    opts = csv_options() | {"header": "true"}
    return spark.read.options(**opts).csv(path)


def read_review(spark: SparkSession, path: str) -> DataFrame:
    """The edited review sheet: strings, with ``sheet_row`` as a number."""
    sheet = read_sheet(spark, path)
    if "sheet_row" in sheet.columns:
        return sheet.withColumn("sheet_row", F.col("sheet_row").cast("bigint"))
    return sheet.withColumn("sheet_row", F.monotonically_increasing_id())
