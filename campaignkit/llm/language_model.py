"""Likelihood of texts under a hidden Markov language model.

A text is a walk through a few latent states, each with its own word
frequencies; trained on mixed text, they come to stand for languages and
styles. Training is Baum-Welch: every partition adds up how often its texts
are expected to use each transition and each word in each state, the sums over
all partitions give the next model, until the texts hardly become more likely.
Scoring is the scaled forward recursion,
which is exact.

Frequent words are symbols of their own. All other words, of which there are
more the more text there is, share symbols by their last letters; within a
symbol, words follow their counts over the whole training corpus. These counts
never leave the cluster: they are joined to the words that need them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit.llm.staging import stage

STATES = 6
SYMBOLS = 8192         # most frequent words, symbols of their own
ENDINGS = 4096         # symbols that the other words share
KNOWN_WORDS = 100_000  # at most so many words have their counts sent to the executors
SETTLED = 0.0001       # relative gain in log likelihood at which training ends
PIECE_TOKENS = 1024    # longer texts are learned from in pieces
BLOCK_TOKENS = 1 << 18
BLOCK_BYTES = 1 << 20
WORDS_HELD = 400_000

END = b""              # token that ends every text
SPACE = re.compile(rb"[ \t-\r]")


def word_blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The tokens of all texts in order, some at a time, and the position of each
    one's text: the words between ASCII white space, A-Z as a-z, then the end
    token. Long texts are spread over many blocks."""
    rows, lengths, words, size = [], [], [], 0

    def block() -> tuple[np.ndarray, list[bytes]]:
        return np.repeat(np.array(rows, np.int64), lengths), words

    for row, text in enumerate(texts):
        raw, begin = (text or "").encode(), 0
        while begin <= len(raw):
            gap = SPACE.search(raw, begin + BLOCK_BYTES)
            end = gap.start() if gap else len(raw)
            found = raw[begin:end].lower().split()
            if not gap:
                found.append(END)
            words += found
            rows.append(row)
            lengths.append(len(found))
            size, begin = size + end - begin, end + 1
            if size >= BLOCK_BYTES:
                yield block()
                rows, lengths, words, size = [], [], [], 0
    if words:
        yield block()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flushed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for _, words in word_blocks(batch.column(0).to_pylist()):
            counts.update(words)
            if len(counts) > WORDS_HELD:
                yield flushed()
                counts = Counter()
    yield flushed()


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the one text column of ``texts``."""
    return texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ending(word: bytes) -> int:
    return SYMBOLS + crc32(word[-2:]) % ENDINGS


def _most_frequent(counts: DataFrame) -> DataFrame:
    """Up to ``KNOWN_WORDS`` words: all those of at least some frequency. It is
    found from the number of words in each of a few hundred ranges."""
    level = F.floor(F.log2("n") * 8)
    room, lowest = KNOWN_WORDS, None
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        room -= row.words
        if room < 0:
            break
        lowest = row.level
    return counts.where(level >= lowest if lowest is not None else F.lit(False))


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the training corpus, as far as they are the same size for any
    corpus. ``total`` and ``distinct`` are over all tokens; ``class_size`` is,
    for shared symbols, the sum of (count + 1) of their words, and one more for
    unseen words."""
    rank: dict[bytes, int]
    counts: np.ndarray
    total: int
    distinct: int
    class_size: np.ndarray
    symbol_share: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        top = _most_frequent(counts).toPandas().sort_values(["n", "word"], ascending=[False, True])
        words, n = [bytes(w) for w in top["word"]], top["n"].to_numpy(np.int64)
        if END in words:  # a symbol of its own, whatever its rank
            i = words.index(END)
            words, n = [END, *words[:i], *words[i + 1:]], np.concatenate([[n[i]], n[:i], n[i + 1:]])
        own = counts.sparkSession.createDataFrame([(w,) for w in words[:SYMBOLS]], "word binary")
        ending = (F.crc32(F.expr("right_bytes")) % ENDINGS + SYMBOLS).cast("int")
        shared = (counts.join(F.broadcast(own), "word", "left_anti")
                  .withColumn("right_bytes", F.when(F.octet_length("word") > 2, F.expr("substring(word, -2, 2)")).otherwise(F.col("word")))
                  .groupBy(ending.alias("symbol")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas())
        class_size, tokens = np.ones(SYMBOLS + ENDINGS), np.ones(SYMBOLS + ENDINGS)
        tokens[:len(n[:SYMBOLS])] += n[:SYMBOLS]
        class_size[shared["symbol"]] += shared["n"] + shared["words"]
        tokens[shared["symbol"]] += shared["n"]
        return cls({w: i for i, w in enumerate(words)}, n, int(total), int(distinct), class_size, tokens / tokens.sum())

    def encode(self, texts: list[str | None]) -> pa.StructArray:
        """Symbols of each text and what is known of its words' counts; words not
        among the known ones are listed for the join."""
        size = len(texts)
        log_counts = np.log10(np.append(self.counts, 0) + 1.0)  # rank -1, unknown: 0
        log_classes = np.log10(self.class_size)
        own = np.arange(len(self.counts) + 1)
        for word, rank in islice(self.rank.items(), SYMBOLS, None):
            own[rank] = _ending(word)
        symbols, others, per_text = [], Counter(), np.zeros((5, size))
        for rows, words in word_blocks(texts):
            rank = np.fromiter(map(self.rank.get, words, repeat(-1)), np.int64, len(words))
            unknown = np.flatnonzero(rank < 0)
            unknown_words = [words[i] for i in unknown.tolist()]
            symbol = own[rank]
            symbol[unknown] = [_ending(w) for w in unknown_words]
            others.update(zip(rows[unknown].tolist(), unknown_words))
            shared = symbol >= SYMBOLS
            logs = log_counts[rank]
            for total, weights in zip(per_text, (None, rank >= 0, logs, logs * shared, log_classes[symbol] * shared)):
                total += np.bincount(rows, weights, size)
            symbols.append(symbol.astype("<u2"))
        n_tokens, n_seen = per_text[:2].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(n_tokens)])
        sequences = pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer((2 * ends).astype(np.int32)),
                                                              pa.py_buffer(np.concatenate([*symbols, np.zeros(0, "<u2")]))])
        starts = np.searchsorted([row for row, _ in others], np.arange(size + 1)).astype(np.int32)
        listed = pa.StructArray.from_arrays([pa.array([w for _, w in others], pa.binary()), pa.array(others.values(), pa.int64())], ["word", "times"])
        return pa.StructArray.from_arrays([sequences, pa.array(n_tokens), pa.array(n_seen), *map(pa.array, per_text[2:]),
                                           pa.ListArray.from_arrays(pa.array(starts), listed)],
                                          ["symbols", "n_tokens", "n_seen", "log_seen", "log_shared", "log_classes", "others"])


ENCODED_TYPE = ("struct<symbols:binary,n_tokens:long,n_seen:long,log_seen:double,log_shared:double,log_classes:double,"
                "others:array<struct<word:binary,times:long>>>")


@dataclass(frozen=True)
class HiddenMarkov:
    """start (state), move (state, next state) and emit (symbol, state)."""
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, symbol_share: np.ndarray) -> HiddenMarkov:
        """Expected counts, smoothed towards the symbols' overall shares."""
        weight = 0.01 * emit.sum() / emit.shape[1] + 1
        emit = emit + weight * symbol_share[:, None]
        return cls((start + 1) / (start + 1).sum(), (move + 1) / (move + 1).sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _blocks(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Positions of texts of similar length, longest first, in blocks of
    bounded size; a longer text is a block of its own."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    held, tokens = [], 0
    for i in order:
        if held and tokens + len(texts[i]) > BLOCK_TOKENS:
            yield np.array(held)
            held, tokens = [], 0
        held.append(i)
        tokens += len(texts[i])
    if held:
        yield np.array(held)


def _columns(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols by position instead of by text (texts are longest first), and
    where each position begins: position t of all texts that have one."""
    lengths = np.array([len(t) for t in texts])
    active = len(texts) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    starts = np.concatenate([[0], np.cumsum(active)])
    symbols = np.empty(starts[-1], np.uint16)
    for i, text in enumerate(texts):
        symbols[starts[:len(text)] + i] = text
    return symbols, starts


def log_likelihoods(texts: list[np.ndarray], model: HiddenMarkov) -> np.ndarray:
    """log10 probability of each sequence of symbols, by the scaled forward
    recursion over all texts of a block at once."""
    out = np.zeros(len(texts))
    for block in _blocks(texts):
        symbols, starts = _columns([texts[i] for i in block])
        total, state = np.zeros(len(block)), None
        for i, j in zip(starts, starts[1:]):
            before = np.broadcast_to(model.start, (j - i, len(model.start))) if state is None else state[:j - i] @ model.move
            state = before * model.emit[symbols[i:j]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:j - i] += np.log10(scale)
        out[block] = total
    return out


def expected_counts(texts: list[np.ndarray], model: HiddenMarkov) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of start states, transitions and (symbol, state)."""
    return _counts_and_likelihood(texts, model)[:3]


def _counts_and_likelihood(texts: list[np.ndarray], model: HiddenMarkov) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """``expected_counts`` and the log10 probability of all texts."""
    states, likelihood = len(model.start), 0.0
    start, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros(model.emit.shape)
    for block in _blocks(texts):
        symbols, starts = _columns([texts[i] for i in block])
        likely = model.emit[symbols]
        forward, scale = np.empty_like(likely), np.empty(len(symbols))
        spans = list(zip(starts, starts[1:]))
        for t, (i, j) in enumerate(spans):
            now = likely[i:j] * (model.start if t == 0 else forward[starts[t - 1]:starts[t - 1] + j - i] @ model.move)
            scale[i:j] = now.sum(axis=1)
            forward[i:j] = now / scale[i:j, None]
        likelihood += float(np.log10(scale).sum())
        after = np.ones((0, states))
        for t in range(len(spans) - 1, -1, -1):
            i, j = spans[t]
            backward = np.ones((j - i, states))
            if len(after):
                move += forward[i:i + len(after)].T @ after
                backward[:len(after)] = after @ model.move.T
            after = likely[i:j] * backward / scale[i:j, None]
            forward[i:j] *= backward  # now the share of each state at each token
        move_now = forward[:spans[0][1]]
        start += move_now.sum(axis=0)
        for s in range(states):
            emit[:, s] += np.bincount(symbols, forward[:, s], minlength=len(emit))
    return start, move * model.move, emit, likelihood


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u2") for x in column.to_pylist()]


def train_states(symbols: DataFrame, share: np.ndarray, states: int = STATES, settled: float = SETTLED, seed: int = 0) -> HiddenMarkov:
    """Model of the ``symbols`` column. From a random model on, each round goes
    over all texts, until one raises their log likelihood by no more than the
    share ``settled``. Long texts are cut into pieces that count as texts of
    their own, so that no text needs more memory than others."""
    random = np.random.default_rng(seed)
    stay = 0.9 * np.eye(states) + 0.1 / states
    model = HiddenMarkov.from_counts(np.ones(states), stay * 1e4, share[:, None] * len(share) * random.gamma(1.0, size=(len(share), states)), share)

    def add_up(model: HiddenMarkov) -> tuple[HiddenMarkov, float]:
        """The next model, and the log likelihood of all texts under ``model``."""
        def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, move, emit, likelihood = *(np.zeros_like(x) for x in (model.start, model.move, model.emit)), np.zeros(states)
            for batch in batches:
                pieces = [s[i:i + PIECE_TOKENS] for s in _sequences(batch.column(0)) for i in range(0, len(s), PIECE_TOKENS)]
                *parts, gained = _counts_and_likelihood(pieces, model)
                for total, part in zip((start, move, emit), parts):
                    total += part
                likelihood[0] += gained
            table = np.vstack([likelihood, start, move, emit])
            used = np.flatnonzero(table.any(axis=1))
            yield pa.RecordBatch.from_pydict({"row": used} | {f"s{i}": table[used, i] for i in range(states)})

        columns = [f"s{i}" for i in range(states)]
        sums = (symbols.mapInArrow(counts, "row long, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
        table = np.zeros((2 + states + len(share), states))
        table[sums["row"]] = sums[columns]
        return HiddenMarkov.from_counts(table[1], table[2:2 + states], table[2 + states:], share), float(table[0, 0])

    before = -math.inf
    while True:
        model, likelihood = add_up(model)
        if likelihood - before <= settled * abs(likelihood):
            return model
        before = likelihood


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores every text by a model of those that are not ``held_out``. One row
    per row of ``docs``: its id, held_out, n_tokens, n_known (tokens that occur
    in training), train_tokens, base_score (log10 probability under smoothed
    word frequencies) and score (under the hidden Markov model). Null and empty
    texts consist of the end token; without training texts every word is
    unseen."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    counts = stage(count_words(docs.where("not held_out").select("text")), "word-counts")
    words = Vocabulary.of(counts)
    shipped = spark.sparkContext.broadcast(words)

    @F.arrow_udf(ENCODED_TYPE)
    def encoded(texts: pa.Array) -> pa.Array:
        return shipped.value.encode(texts.to_pylist())

    texts = stage(docs.select("id", "held_out", encoded("text").alias("e")).select("id", "held_out", "e.*")
                  .withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    model = train_states(texts.where("not held_out").select("symbols"), words.symbol_share)

    @F.arrow_udf("double")
    def likelihood(symbols: pa.Array) -> pa.Array:
        return pa.array(log_likelihoods(_sequences(symbols), model))

    log_count = F.col("times") * F.log10(F.col("n") + 1.0)
    others = (texts.select("row", F.explode("others").alias("o")).select("row", "o.*").join(counts, "word")
              .groupBy("row").agg(F.sum("times").alias("n_others"), F.sum(log_count).alias("log_others")))
    log_others, per_token = F.coalesce("log_others", F.lit(0.0)), math.log10(words.total + words.distinct + 1)
    return (texts.drop("others").withColumn("states", likelihood("symbols")).join(others, "row", "left")
            .select(F.col("id").alias(id_column), "held_out", "n_tokens", (F.col("n_seen") + F.coalesce("n_others", F.lit(0))).alias("n_known"),
                    F.lit(words.total).cast("long").alias("train_tokens"),
                    (F.col("log_seen") + log_others - F.col("n_tokens") * per_token).alias("base_score"),
                    (F.col("states") + F.col("log_shared") + log_others - F.col("log_classes")).alias("score")))
