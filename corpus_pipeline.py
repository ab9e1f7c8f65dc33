"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, sf_dir), works on what the stage before it kept
and returns a DataFrame; all but the last return the columns of documents. No
stage needs ids to be there or to differ. Null and empty texts pass through the
stages like any other text, as near duplicates of each other; an empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm import byte_pair, near_duplicates, quality, queries, secret_scan, source_mixing
from campaignkit.llm.staging import stage
from campaignkit.session import read_table


ROW = "row_in_pipeline"


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = queries.train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_column("text", model) >= quality.THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, also of repeated rows
    and of rows without an id. Rows are told apart by a number of their own."""
    rows = stage(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    others = near_duplicates.group_near_duplicates(rows, id_column=ROW).where(F.col(ROW) != F.col("component_id"))
    return rows.join(others.select(ROW), ROW, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets inside the texts; every document stays."""
    masked = docs.withColumn("text", secret_scan.masked_column("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents so that domains and languages meet their weights,
    measured in bytes, as not every script has spaces between words; a document
    taken for two epochs is there twice."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    mixed = source_mixing.mix_sources(queries.with_domain(docs), queries.SOURCE_LEVELS, queries.SOURCE_WEIGHTS, max_epochs=queries.MAX_EPOCHS, tokens=size)
    return mixed.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("epochs")))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text (``token_ids``, ``n_tokens``) instead of the text."""
    return byte_pair.encode_documents(docs, byte_pair.load_vocabulary(spark))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", mask_secrets),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents, each written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
