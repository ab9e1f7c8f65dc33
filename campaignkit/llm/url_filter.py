"""Which web addresses to crawl: a short list of rules, and for addresses that
no rule names a logistic regression on their spelling.

A rule is a host and the beginning of a path, such as ``example.com/en/``. It
holds for the host and all its subdomains; of several that fit, the longest
wins. The regression sees hashed character n-grams of host and path, and is
trained on a small table of labelled addresses. Everything is built from Spark
expressions: no row passes through Python.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit.llm.staging import stage

ALLOW, BLOCK = "allow", "block"

GRAMS = (3, 5)        # lengths of the n-grams
BUCKETS = 4096        # weights of the model, whatever the number of n-grams
STEPS = 20
RATE = 0.5
DECAY = 0.0005
LABELLED_ROWS = 2000  # addresses that a model is trained on, at most

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_column(url: Column | str) -> Column:
    """The host of an address, A-Z as a-z; empty for null or without '://'."""
    host = F.regexp_extract(url, ADDRESS, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_column(url: Column | str) -> Column:
    """The path of an address as written; empty for null or without '://'."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def rule_column(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of the ``rules`` that fits, or null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last one is asked first
        rule_host, slash, rule_path = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + rule_host) & path.startswith(slash + rule_path)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def buckets_column(host: Column, path: Column) -> Column:
    """Numbers of the different n-grams of host and path, also of those that
    lie in both. Cut from an array of characters, so long addresses take no
    more time per character."""
    text = F.concat(F.lit("^"), host, path, F.lit("$"))

    def grams(characters: Column, length: int) -> Column:
        bucket = lambda i: F.pmod(F.xxhash64(*(F.get(characters, i + n) for n in range(length)), F.lit(length)), F.lit(BUCKETS)).cast("int")
        last = F.size(characters) - length
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), bucket)).otherwise(F.array().cast("array<int>"))

    # Inside the outer function the characters are a value, cut once.
    every = F.transform(F.array(F.split(text, "")), lambda characters: F.concat(*(grams(characters, n) for n in GRAMS)))
    return F.array_distinct(F.get(every, 0))


@dataclass(frozen=True)
class UrlModel:
    weights: list[float]
    bias: float

    def block_column(self, buckets: Column) -> Column:
        """How likely an address with these n-grams is to be blocked."""
        weights = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast("array<double>")
        total = F.aggregate(buckets, F.lit(0.0), lambda sum_, b: sum_ + F.get(weights, b))
        return 1 / (1 + F.exp(-(total / F.sqrt(F.greatest(F.size(buckets), F.lit(1))) + self.bias)))


def train_urls(labelled: DataFrame, steps: int = STEPS, rate: float = RATE, decay: float = DECAY) -> UrlModel:
    """Model from a small table of addresses (url) and whether to block them
    (blocked, boolean); rows without a label take no part. Of more than
    ``LABELLED_ROWS``, a random choice of different addresses is used. Each step
    is one aggregation; only the gradient, one number per bucket, reaches the
    driver. Without labelled rows everything is allowed."""
    chosen = labelled.where("blocked is not null").groupBy("url").agg(F.avg(F.col("blocked").cast("double")).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("url"), "url").limit(LABELLED_ROWS)
    # Bounded above, so one partition does, and no step needs a shuffle.
    rows = stage(chosen.select("label", buckets_column(host_column("url"), path_column("url")).alias("buckets")), "labelled-urls").coalesce(1)
    count, share = rows.agg(F.count("*"), F.avg("label")).first()
    if not count:
        return UrlModel([0.0] * BUCKETS, -10.0)
    share = min(max(share, 0.01), 0.99)
    model = UrlModel([0.0] * BUCKETS, math.log(share / (1 - share)))
    squares = [1e-8] * (BUCKETS + 1)
    for _ in range(steps):
        error = rows.select((model.block_column(F.col("buckets")) - F.col("label")).alias("error"), "buckets")
        # -1 stands for the bias, which every address has.
        parts = error.select((F.col("error") / F.sqrt(F.greatest(F.size("buckets"), F.lit(1)))).alias("part"), "error",
                             F.explode(F.array_append("buckets", F.lit(-1))).alias("bucket"))
        sums = parts.groupBy("bucket").agg(F.sum(F.when(F.col("bucket") < 0, F.col("error")).otherwise(F.col("part"))).alias("sum")).collect()
        gradient = [decay * w for w in [*model.weights, 0.0]]
        for row in sums:
            gradient[row.bucket] += row["sum"] / count
        squares = [s + g * g for s, g in zip(squares, gradient)]
        *weights, bias = (w - rate * g / math.sqrt(s) for w, g, s in zip([*model.weights, model.bias], gradient, squares))
        model = UrlModel(weights, bias)
    return model


def labelled_by_rules(urls: DataFrame, rules: Mapping[str, str], url_column: str = "url") -> DataFrame:
    """(url, blocked) of the addresses that a rule decides: examples of what
    the rules' author wants, for judging hosts that no rule names."""
    url = F.col(url_column)
    rule = rule_column(host_column(url), path_column(url), rules)
    return urls.select(url.alias("url"), rule.isin([r for r, verdict in rules.items() if verdict == BLOCK]).alias("blocked")).where("blocked is not null")


def filter_urls(pages: DataFrame, rules: Mapping[str, str], model: UrlModel, url_column: str = "url") -> DataFrame:
    """``pages`` with host, path, rule (null if none fits), block_score (how
    likely the model would block it) and verdict ('allow' or 'block': the rule's,
    else the model's). Columns of these names are replaced; every row stays,
    repeated ones too. Null, empty and malformed addresses have an empty host
    and path and are judged by the model."""
    url = F.col(url_column)
    parsed = pages.withColumns({"host": host_column(url), "path": path_column(url)})
    ruled = parsed.withColumns({"rule": rule_column(F.col("host"), F.col("path"), rules),
                                "block_score": model.block_column(buckets_column(F.col("host"), F.col("path")))})
    by_model = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    verdict = reduce(lambda rest, r: F.when(F.col("rule") == r[0], F.lit(r[1])).otherwise(rest), rules.items(), by_model)
    return ruled.withColumn("verdict", verdict)
