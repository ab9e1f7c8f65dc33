"""Loading and validating the rule sheets.

A rule sheet is a CSV file whose header names at least ``Pattern`` and
``Model``, in any order; its row order is the rule order. Blank cells are empty strings, never NULL: a blank model is a
real tag. Models are later joined with ',' into lists, so a comma inside a
model is rejected, and every text pattern is compiled once on load, on the
executors, so a bad rule fails before any tagging starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from campaignkit.functions import columns as C
from campaignkit.sources.report import csv_options


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Rules of one sheet file, in sheet order. Columns: rule_ord (0-based
    row order), Pattern, Model."""
    scan = spark.read.options(**csv_options()).option("header", "true").csv(path)
    missing = {"Pattern", "Model"} - set(scan.columns)
    if missing:
        raise ValueError(f"rule sheet {path} lacks the columns {sorted(missing)}")
    raw = scan.select(F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_rid"),
                      "Pattern", "Model")
    first = F.broadcast(raw.groupBy("_file").agg(F.min("_rid").alias("_first")))
    return raw.join(first, "_file").select(
        (F.col("_rid") - F.col("_first")).alias("rule_ord"),
        F.coalesce("Pattern", F.lit("")).alias("Pattern"),
        F.coalesce("Model", F.lit("")).alias("Model"),
    )


def validate_rules(rules: DataFrame, regex: bool) -> DataFrame:
    """Fail on a model containing ',' and, for text rules, on a pattern that
    does not compile. Returns ``rules`` unchanged."""
    checks = [F.sum(F.when(F.col("Model").contains(","), 1).otherwise(0)).alias("comma_models")]
    if regex:
        compiled = F.call_function("regexp_like", F.lit(""), C.rule_regex(F.lower("Pattern")))
        checks.append(F.max(F.when(compiled, 1).otherwise(0)).alias("compiled"))
    try:
        row = rules.agg(*checks).collect()[0]
    except (PySparkException, Py4JJavaError) as err:
        raise ValueError(f"a text rule pattern is not a valid regular expression: {err}") from err
    if row["comma_models"]:
        bad = [r["Model"] for r in rules.filter(F.col("Model").contains(",")).select("Model").limit(5).collect()]
        raise ValueError(f"rule models must not contain ',': {bad}")
    return rules


def load_rule_sheets(spark: SparkSession, name_path: str, text_path: str) -> DataFrame:
    """Both sheets, validated. Columns: kind ('name' or 'text'), rule_ord,
    Pattern, Model."""
    name_rules = validate_rules(read_rules(spark, name_path), regex=False)
    text_rules = validate_rules(read_rules(spark, text_path), regex=True)
    return (name_rules.select(F.lit("name").alias("kind"), "*")
            .unionByName(text_rules.select(F.lit("text").alias("kind"), "*")))
