"""Quality classifier learned from trusted good texts and unlabelled ones.

No bad examples are needed (positive-unlabelled learning). The unlabelled
texts are a mixture: a share ``prior`` of them is as good as the trusted ones.
The risk of calling bad texts good is therefore that of the unlabelled texts
minus ``prior`` times that of the trusted ones; it cannot be negative, and when
it becomes so, the model has begun to learn the sample by heart and steps
back. The prior is estimated from the data: among the texts that look most
like trusted ones there are (almost) no bad ones, so the share of unlabelled
texts there, relative to that of trusted ones, is the prior.

The model is linear in features of the whole text: how it is spelt and how
much it repeats itself, not which words it has, so any language will do.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of each side that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.3

# Classes of bytes whose share of a text is a feature.
BYTE_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " ", "\n\t\r", ".,;:", "'\"()-", "!?",
                "|", "#$%&*+=@^_~", "<>[]{}\\/`"]
LEAST_SHARE = 0.002


def _class_matrix() -> np.ndarray:
    matrix = np.zeros((256, len(BYTE_CLASSES) + 2))
    for i, characters in enumerate(BYTE_CLASSES):
        matrix[list(characters.encode()), i] = 1
    matrix[:32, -2] += matrix[:32].sum(axis=1) == 0  # other control characters
    matrix[128:, -1] = 1
    return matrix


CLASS_MATRIX = _class_matrix()
N_FEATURES = 2 * (CLASS_MATRIX.shape[1] + 2) + 5


def text_features(text: str | None) -> np.ndarray:
    """Features of one whole text; null counts as empty."""
    text = text or ""
    raw = text.encode()
    words = text.split()
    n, size = len(words), max(len(raw), 1)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ CLASS_MATRIX / size
    repeats = sum(map(eq, words, words[1:])) / max(n - 1, 1)
    capitals = sum(map(str.isupper, words)) / max(n, 1)
    distinct = len(set(words)) / max(n, 1)
    # Long texts repeat words naturally: compare with the square root of the length.
    lengths = [np.log1p(n), np.log1p(size / max(n, 1)), distinct * np.sqrt(max(n, 1)) / 10, distinct]
    rare = np.log(np.maximum([*shares, repeats, capitals], LEAST_SHARE))
    return np.array([*shares, repeats, capitals, *rare, *lengths, float(n == 0)])


def _features_of(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(t.as_py()) for t in texts]).reshape(-1, N_FEATURES)


def features_column(text: Column | str) -> Column:
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))
    return features(text)


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features; ``prior`` is the estimated share of
    good texts."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.scale, -6, 6) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.03,
                            decay: float = 1e-3) -> QualityModel:
    """Minimises the non-negative unbiased risk with the logistic loss, when
    the share ``prior`` of the unlabelled texts is good."""
    every = np.concatenate([positive, unlabelled])
    mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-6
    p, u = (np.clip((x - mean) / scale, -6, 6) for x in (positive, unlabelled))
    w, first, second = (np.zeros(p.shape[1] + 1) for _ in range(3))
    for step in range(1, steps + 1):
        good_p, good_u = (1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -40, 40))) for x in (p, u))
        bad_risk = -np.log1p(-good_u + 1e-12).mean() + prior * np.log1p(-good_p + 1e-12).mean()
        mean_of = lambda x, g: np.append(g @ x, g.sum()) / len(x)
        bad = mean_of(u, good_u) - prior * mean_of(p, good_p)
        gradient = prior * mean_of(p, good_p - 1) + bad if bad_risk >= 0 else -bad
        gradient[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]), prior)


def estimate_prior(texts: DataFrame, ranking: QualityModel, positive: np.ndarray) -> float:
    """Share of good texts in the one column of ``texts``, all of which are
    counted: the least ratio between the shares of all and of trusted texts that
    ``ranking`` puts above one of several borders."""
    trusted = np.sort(ranking.scores(positive))
    borders = np.unique(np.quantile(trusted, np.linspace(0.02, 0.5, 25)))

    @F.arrow_udf("int")
    def passed(column: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, ranking.scores(_features_of(column)), "right").astype(np.int32))

    counts = np.zeros(len(borders) + 1)
    for row in texts.select(passed(texts.columns[0]).alias("passed")).groupBy("passed").count().collect():
        counts[row.passed] = row["count"]
    above = counts[::-1].cumsum()[::-1][1:] / counts.sum()
    ratio = min(a / (trusted >= b).mean() for a, b in zip(above, borders))
    return float(np.clip(ratio, 1 / (counts.sum() + 1), 0.99))


def train_quality(docs: DataFrame, trusted_ids: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0,
                  id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Model from ``docs``: those whose id is in ``trusted_ids`` are known to be
    good, the rest of them is unlabelled. Weights are fitted on a random sample
    of ``sample_rows`` ids of either side, of which only the features reach the
    driver; the share of good texts comes from all of ``docs``. A first fit at an
    even share ranks the texts for its estimate. Without good texts to learn
    from, every text is good."""
    ids = docs.select(F.col(id_column).alias("id")).where("id is not null").distinct()
    trusted = trusted_ids.select(F.col(id_column).alias("id")).distinct()

    def sample(from_ids: DataFrame) -> np.ndarray:
        chosen = from_ids.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(sample_rows)
        texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
        rows = texts.select("id", features_column("text").alias("features")).toPandas().sort_values("id", kind="stable")
        return np.array(rows["features"].tolist()).reshape(-1, N_FEATURES)

    positive, unlabelled = sample(ids.join(trusted, "id", "left_semi")), sample(ids)
    if not len(positive):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 40.0, 1.0)
    ranking = fit_positive_unlabelled(positive, unlabelled, 0.5)
    return fit_positive_unlabelled(positive, unlabelled, estimate_prior(docs.select(text_column), ranking, positive))


def quality_column(text: Column | str, model: QualityModel) -> Column:
    """Score of a text column from 0 to 1: higher is better. Null and empty
    texts are scored like any other."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(_features_of(texts)), pa.float64())
    return score(text)
