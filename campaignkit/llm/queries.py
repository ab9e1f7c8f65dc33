"""The operators of this package applied to a folder of tables.

Every function takes (spark, tables folder), works on the whole table named in
its docstring and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm import (byte_pair, language_model, lexical_search, near_duplicates, phrases, quality, secret_scan, source_mixing, token_lengths,
                             url_filter, vector_graph, vector_topk)
from campaignkit.session import read_table

# Shares of the training budget by domain, and by language within the open
# web. Sources without a stated share divide the rest by size: for web texts in
# another language, or in none that is known, that is a twentieth.
SOURCE_LEVELS = ["domain", "lang", "source"]
SOURCE_WEIGHTS = {
    ("web",): 0.4,
    ("curated",): 0.6,
    ("web", "en"): 0.475,
    ("web", "de"): 0.19,
    ("web", "fr"): 0.1425,
    ("web", "es"): 0.1425,
}
WEB_SOURCES = ["src0"]
MAX_EPOCHS = 2

# Which parts of the web to crawl; the longest rule that fits an address decides.
URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def id_remainder(column: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id written as text: a fixed random fold."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """documents: doc_id, fingerprint (hexadecimal) and component_id."""
    groups = near_duplicates.group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """documents: likelihood of each text under a model trained on six of
    seven folds."""
    return language_model.score_texts(read_table(spark, sf_dir, "documents"), id_remainder("doc_id", 7) == 2)


def with_domain(docs: DataFrame) -> DataFrame:
    return docs.withColumn("domain", F.when(F.col("source").isin(WEB_SOURCES), "web").otherwise("curated"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """documents: which of them to train on, and for how many epochs, to meet
    the target weights of domains and languages."""
    docs = with_domain(read_table(spark, sf_dir, "documents")).withColumn("n_tokens", source_mixing.word_count("text")).drop("text")
    return source_mixing.mix_sources(docs, SOURCE_LEVELS, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS, tokens=F.col("n_tokens"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """embeddings: the ten nearest vectors of every hundredth, over a graph."""
    return vector_graph.nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def train_on_labels(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    trusted = labels.where("quality = 1").where(id_remainder("doc_id", 5) != 0)
    return quality.train_quality(docs.where(id_remainder("doc_id", 5) != 0), trusted)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """documents: quality of every text by a classifier learned from the good
    texts of four in five folds of labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return (docs.select("doc_id", F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                        quality.quality_column("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int")))


def context_limit_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """documents: for every encoded length as context limit, how many documents
    and tokens it keeps and cuts."""
    return token_lengths.context_limits(token_lengths.length_histogram(read_table(spark, sf_dir, "documents"), byte_pair.load_vocabulary(spark)))


def best_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """embeddings: the five best-scoring vectors for every fiftieth, exactly."""
    return vector_topk.exact_top_k(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """documents: number and places of secrets in every text."""
    found = secret_scan.scan_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "token")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """documents: every text encoded and decoded again, as digests."""
    trip = byte_pair.round_trip_column("text", byte_pair.load_vocabulary(spark))
    encoded = read_table(spark, sf_dir, "documents").select("doc_id", trip.alias("trip")).select("doc_id", "trip.*")
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """documents, benchmark: the 50 documents that match each benchmark item
    best, to look for leaked test questions."""
    return lexical_search.search_texts(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), k=50)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """pages: whether to crawl each address. The model learns from addresses
    that the rules decide, and judges the others."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    model = url_filter.train_urls(url_filter.labelled_by_rules(pages, URL_RULES))
    return url_filter.filter_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict", "block_score")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """documents: the 2000 strongest collocations of each language."""
    return phrases.collocations(read_table(spark, sf_dir, "documents"))
