"""Phrase collocations: word sequences that occur together far more often than
their parts would by chance, per language.

Phrases are counted length by length. A phrase can only be frequent if both
phrases one word shorter in it are, so a small table of hashed bits of the
frequent ones tells each task which places of a text are worth counting.

Every task sorts its phrases and builds *count automata* from them: acyclic
automata whose arcs are words and whose last arc carries the count; equal ends
of phrases share their states. They are cut at fixed borders, so that all
automata of one range of phrases meet in one task, which adds them up and keeps
the frequent phrases, again as an automaton. The counts of a phrase's parts are
then looked up by sending each part through the automaton of its range.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from campaignkit.llm.staging import stage

LONGEST = 5
LEAST_COUNT = 100
CONTAINED = 100            # share, in percent, of a phrase's occurrences inside one longer phrase at which it is dropped
UNKNOWN_LANGUAGE = "und"

SHARD_WORDS = 1 << 22      # that a task holds before it turns their phrases into automata
BLOCK_LENGTH = 1 << 20     # characters that are cut into words at once
FILTER_BITS = 26
SAMPLED_TEXTS = 2000       # for the borders between ranges
SAMPLED_PAIRS = 50

# Marks that end a piece become line feeds; 0xFF never occurs in UTF-8.
PIECE_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\x0d", b"\n" * 9)
BREAK = b"\xff"

AUTOMATA = "range long, length int, automaton binary, totals map<string,long>"
TOTALS = pa.map_(pa.string(), pa.int64())


def words_of(text: str | None) -> list[bytes]:
    """Words between spaces and tabs, A-Z as a-z, with ``BREAK`` between the
    pieces that punctuation and line ends leave."""
    return (text or "").encode().lower().translate(PIECE_ENDS).replace(b"\n", b" \xff ").split()


# --- automata ---------------------------------------------------------------------------------

def build_automaton(ends: Iterable[tuple[tuple, dict]]) -> dict:
    """Automaton of phrases of one length, given as (all words but the last,
    {last word: count}) in sorted order. A state is a dict from words to states,
    the last one from words to counts. A state is finished once the phrases have
    moved past it, and then replaced by an equal one if there is any."""
    path, prefix, finished = [{}], (), {}

    def finish(depth: int) -> None:
        while len(path) - 1 > depth:
            state = path.pop()
            key = tuple((word, id(to)) for word, to in state.items()) if len(path) < len(prefix) else tuple(state.items())
            path[-1][prefix[len(path) - 1]] = finished.setdefault((len(path), key), state)

    for words, counts in ends:
        shared = next((i for i, (a, b) in enumerate(zip(words, prefix)) if a != b), len(prefix))
        finish(shared)
        prefix = words
        path += ({} for _ in words[shared + 1:])
        path.append(counts)
    finish(0)
    return path[0]


def add_automaton(total: dict, other: dict) -> None:
    """Adds the counts of ``other`` to ``total``, whose states are its own."""
    for word, to in other.items():
        if isinstance(to, int):
            total[word] = total.get(word, 0) + to
        else:
            add_automaton(total.setdefault(word, {}), to)


def ends_of(automaton: dict, prefix: tuple = ()) -> Iterator[tuple[tuple, dict]]:
    """The phrases of an automaton, as ``build_automaton`` takes them."""
    if isinstance(next(iter(automaton.values()), None), int):
        yield prefix, automaton
    else:
        for word, to in automaton.items():
            yield from ends_of(to, (*prefix, word))


def count_of(automaton: dict, phrase: Iterable) -> int:
    """Count of a phrase, which the automaton must hold."""
    for word in phrase:
        automaton = automaton[word]
    return automaton


# --- counting ---------------------------------------------------------------------------------

class _Numbers(dict):
    """Words numbered as they come; ``BREAK`` is 0."""

    def __init__(self):
        super().__init__({BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def hashes(self) -> np.ndarray:
        """Hash of each word by its number; only that of ``BREAK`` is 0."""
        found = np.fromiter(map(xxh64_intdigest, self), np.uint64, len(self)) | np.uint64(1)
        found[0] = 0
        return found


def _places(language: str, words: list[np.ndarray]) -> np.ndarray:
    """Places in the bit table of phrases given by the hashes of their first
    words, second words and so on."""
    value = np.full(len(words[0]), xxh64_intdigest(language), np.uint64)
    for hashes in words:
        value = (value ^ hashes) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value >> np.uint64(64 - FILTER_BITS)


def _worth_counting(language: str, hashes: np.ndarray, length: int, frequent: np.ndarray | None) -> np.ndarray:
    """Whether a phrase of ``length`` words begins at each word of a text in
    which both phrases one word shorter can be frequent."""
    places = max(len(hashes) - length + 1, 0)
    if frequent is None:
        return hashes != 0
    shorter = [hashes[i:i + places + 1] for i in range(length - 1)]
    bits = _places(language, shorter)
    known = (frequent[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    for word in shorter:
        known &= word != 0
    return known[:places] & known[1:]


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of many texts of one language at once, with a ``BREAK`` after each."""
    for batch in batches:
        held, size = defaultdict(list), Counter()
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            held[language].append(text.as_py() or "")
            size[language] += len(held[language][-1])
            if size[language] > BLOCK_LENGTH:
                yield language, [*words_of("\n".join(held.pop(language))), BREAK]
                del size[language]
        for language, texts in held.items():
            yield language, [*words_of("\n".join(texts)), BREAK]


def _sorted_phrases(language: str, words: np.ndarray, starts: np.ndarray, length: int, names: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different phrases that begin at ``starts`` in order of their words:
    their word numbers, their counts, and where the words before the last change."""
    used = np.unique(words[(starts[:, None] + np.arange(length)).ravel()]) if length > 1 else np.unique(words[starts])
    rank = np.zeros(len(names), np.int64)
    rank[sorted(used.tolist(), key=names.__getitem__)] = np.arange(len(used))
    code = rank[words[starts]]
    for i in range(1, length):
        code = np.unique(code, return_inverse=True)[1] << 32 | rank[words[starts + i]]
    code, first, counts = np.unique(code, return_index=True, return_counts=True)
    return words[starts[first][:, None] + np.arange(length)], counts, np.flatnonzero(np.diff(code >> 32)) + 1


def _count(batches: Iterator[pa.RecordBatch], length: int, frequent: np.ndarray | None, borders: list[tuple]) -> Iterator[pa.RecordBatch]:
    """A task's automata, one per range of phrases, language and shard."""
    numbers, held = _Numbers(), defaultdict(list)

    def flushed() -> Iterator[pa.RecordBatch]:
        names, hashes = list(numbers), numbers.hashes()
        for language, parts in held.items():
            words = np.concatenate(parts)
            starts = np.flatnonzero(_worth_counting(language, hashes[words], length, frequent))
            found, counts, changes = _sorted_phrases(language, words, starts, length, names)
            phrase = lambda i: (language, *(names[w] for w in found[i]))

            def ends(i: int, j: int) -> Iterator[tuple[tuple, dict]]:
                cuts = changes[np.searchsorted(changes, i, "right"):np.searchsorted(changes, j)].tolist()
                for a, b in zip([i, *cuts], [*cuts, j]):
                    yield phrase(a)[:-1], dict(zip(map(names.__getitem__, found[a:b, -1].tolist()), counts[a:b].tolist()))

            borders_at = [bisect_left(range(len(found)), border, key=phrase) for border in borders]
            for number, (i, j) in enumerate(zip([0, *borders_at], [*borders_at, len(found)])):
                if i < j:
                    yield pa.RecordBatch.from_pydict({"range": pa.array([number], pa.int64()), "length": pa.array([length], pa.int32()),
                                                      "automaton": pa.array([pickle.dumps(build_automaton(ends(i, j)))], pa.binary()), "totals": pa.array([None], TOTALS)})
        numbers.__init__()
        held.clear()

    tokens = 0
    for language, words in _texts_by_language(batches):
        held[language].append(numbers.of(words))
        tokens += len(words)
        if tokens > SHARD_WORDS:
            yield from flushed()
            tokens = 0
    yield from flushed()


def _add_up(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The sum of all automata of each range, frequent phrases only, and the
    counts of all its phrases together per language. Rows come by range."""
    def summed(number: int, length: int, total: dict) -> pa.RecordBatch:
        kept, totals = [], Counter()
        for prefix, counts in ends_of(total):
            totals[prefix[0]] += sum(counts.values())
            if counts := {word: n for word, n in sorted(counts.items()) if n >= least}:
                kept.append((prefix, counts))
        kept.sort(key=lambda end: end[0])
        return pa.RecordBatch.from_pydict({"range": pa.array([number], pa.int64()), "length": pa.array([length], pa.int32()),
                                           "automaton": pa.array([pickle.dumps(build_automaton(kept))], pa.binary()),
                                           "totals": pa.array([list(totals.items())], TOTALS)})

    at, total = None, {}
    for batch in batches:
        for number, length, automaton in zip(*(batch.column(c) for c in ("range", "length", "automaton"))):
            now = number.as_py(), length.as_py()
            if at not in (None, now):
                yield summed(*at, total)
                total = {}
            at = now
            add_automaton(total, pickle.loads(automaton.as_py()))
    if at:
        yield summed(*at, total)


def _rest_of_texts(batches: Iterator[pa.RecordBatch], length: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Only the stretches of text in which phrases of ``length`` words can be
    frequent; longer ones cannot be elsewhere."""
    for language, words in _texts_by_language(batches):
        numbers = _Numbers()
        number = numbers.of(words)
        mask = _worth_counting(language, numbers.hashes()[number], length, frequent)
        kept = np.zeros(len(words) + 1, bool)
        for i in range(length):
            kept[i:i + len(mask)] |= mask
        after = np.flatnonzero(kept[:-1] & ~kept[1:]) + 1
        number = np.append(number, 0)
        number[after] = 0
        kept[after] = True
        names = list(numbers)
        rest = b" ".join(b"\n" if n == 0 else names[n] for n in number[kept].tolist())
        yield pa.RecordBatch.from_pydict({"lang": pa.array([language], pa.string()), "text": pa.array([rest.decode()], pa.string())})


def _filter_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for automaton in batch.column("automaton"):
            numbers, phrases = _Numbers(), defaultdict(list)
            for (language, *words), counts in ends_of(pickle.loads(automaton.as_py())):
                phrases[language] += (numbers.of([*words, end]) for end in counts)
            hashes = numbers.hashes()
            for language, found in phrases.items():
                places = _places(language, list(hashes[np.array(found)].T))
                yield pa.RecordBatch.from_pydict({"place": places.astype(np.int64)})


def _frequent_bits(automata: DataFrame) -> np.ndarray:
    """Bit table of the phrases of ``automata``. Its size is fixed: the more
    phrases there are, the more places are counted in vain, never too few."""
    place = F.col("place") + 1
    blocks = (automata.select("automaton").mapInArrow(_filter_places, "place long").groupBy(F.bitmap_bucket_number(place).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toPandas())
    table = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for block, bits in zip(blocks["block"], blocks["bits"]):
        table[(block - 1) * 4096:block * 4096] = np.frombuffer(bits, np.uint8)
    return table


def _borders(texts: DataFrame, ranges: int) -> list[tuple]:
    """Word pairs that divide all phrases into ranges of similar size, from a
    few texts; they decide where a phrase is counted, not how often."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _texts_by_language(batches):
            at = np.unique(np.linspace(0, max(len(words) - 2, 0), SAMPLED_PAIRS).astype(int))
            found = [(words[i], words[i + 1]) for i in at if i + 1 < len(words)]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(found), pa.string()), "first": pa.array([a for a, _ in found], pa.binary()),
                                              "second": pa.array([b for _, b in found], pa.binary())})

    sample = texts.sample(min(1.0, SAMPLED_TEXTS / max(texts.count(), 1)), seed=0)
    found = sorted({(r.lang, bytes(r.first), bytes(r.second)) for r in sample.mapInArrow(pairs, "lang string, first binary, second binary").collect()})
    return [found[len(found) * i // ranges] for i in range(1, ranges)] if len(found) >= ranges else found


def count_phrases(texts: DataFrame, borders: list[tuple], longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """Automata of all phrases of ``texts`` (lang, text) of up to ``longest``
    words that occur ``least`` times or more, by range and length, with the
    number of all words per language in the ``totals`` of length 1."""
    found, frequent = None, None
    for length in range(1, longest + 1):
        if length == 3:  # by now little of the text is left
            pairs = texts.sparkSession.sparkContext.broadcast(frequent)
            texts = stage(texts.mapInArrow(lambda b: _rest_of_texts(b, 3, pairs.value), "lang string, text string"), "phrase-texts")
        table = None if frequent is None else texts.sparkSession.sparkContext.broadcast(frequent)
        shards = texts.mapInArrow(lambda b: _count(b, length, table and table.value, borders), AUTOMATA)
        summed = stage(shards.repartition("range").sortWithinPartitions("range").mapInArrow(lambda b: _add_up(b, least), AUTOMATA), "phrases")
        found = summed if found is None else found.unionByName(summed)
        frequent = _frequent_bits(summed)
        if not frequent.any():
            break
    return found


# --- scoring ----------------------------------------------------------------------------------

LOOKUPS = "lang string, phrase string, a long, cut int, side string, part string, n long"


def _parts(batches: Iterator[pa.RecordBatch], borders: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Both parts of every cut of every phrase of two words or more, with the
    range in which the part is counted."""
    for batch in batches:
        for automaton in batch.column("automaton"):
            rows = []
            for (language, *words), a in (((*prefix, end), a) for prefix, ends in ends_of(pickle.loads(automaton.as_py())) for end, a in ends.items()):
                phrase = b" ".join(words).decode()
                for cut in range(1, len(words)):
                    for side, part in (("first", words[:cut]), ("rest", words[cut:])):
                        rows.append({"range": bisect_right(borders, (language, *part)), "lang": language, "phrase": phrase, "a": a, "cut": cut, "side": side,
                                     "part": b" ".join(part).decode()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("range", pa.int64()), ("lang", pa.string()), ("phrase", pa.string()), ("a", pa.int64()),
                                                              ("cut", pa.int32()), ("side", pa.string()), ("part", pa.string())]))


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part's count. Rows come by range, its automata before its parts."""
    at, automata = None, {}
    for batch in batches:
        counts = []
        for number, length, automaton, language, part in zip(*(batch.column(c).to_pylist() for c in ("range", "length", "automaton", "lang", "part"))):
            if number != at:
                at, automata = number, {}
            if automaton is not None:
                automata[length] = pickle.loads(automaton)
                counts.append(None)
            else:
                words = part.encode().split(b" ")
                counts.append(count_of(automata[len(words)], (language, *words)))
        found = pa.table({c: batch.column(c) for c in ("lang", "phrase", "a", "cut", "side", "part")} | {"n": pa.array(counts, pa.int64())})
        yield from found.filter(found["n"].is_valid()).to_batches()


def collocations(docs: DataFrame, top: int = 2000, longest: int = LONGEST, least: int = LEAST_COUNT, contained: int = CONTAINED,
                 text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """lang, rank (from 1), phrase, a, l, r, n, score: the ``top`` phrases of
    each language by score, then count, then spelling.

    ``a`` counts the phrase, ``n`` all words of the language. Of all ways to cut
    the phrase in two, the one with the lowest score counts: floor(1000 * a * n /
    (l * r)) with ``l`` and ``r`` the counts of its parts. Phrases of fewer than
    ``least`` occurrences are left out, and so are those of which ``contained``
    percent lie within one longer phrase. Null and empty texts have no words, a
    null language is 'und', and repeated rows count again."""
    texts = docs.select(F.coalesce(language_column, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_column).alias("text"))
    borders = _borders(texts, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    automata = count_phrases(texts, borders, longest, least)
    totals = automata.where("length = 1").select(F.explode("totals").alias("lang", "n")).groupBy("lang").agg(F.sum("n").alias("n"))

    parts = automata.where("length > 1").select("automaton").mapInArrow(lambda b: _parts(b, borders), "range long, lang string, phrase string, a long, cut int, side string, part string")
    both = automata.select("range", "length", "automaton").unionByName(parts, allowMissingColumns=True)
    counted = stage(both.repartition("range").sortWithinPartitions("range", F.col("automaton").isNull()).mapInArrow(_look_up, LOOKUPS), "phrase-parts")

    # A longer phrase that holds most of another's occurrences does so in each
    # phrase between them, so looking one word further is enough.
    words = F.size(F.split("phrase", " "))
    outermost = ((F.col("side") == "first") & (F.col("cut") == words - 1)) | ((F.col("side") == "rest") & (F.col("cut") == 1))
    within = counted.where(outermost & (words > 2) & (100 * F.col("a") >= contained * F.col("n"))).select("lang", F.col("part").alias("phrase")).distinct()

    count = lambda side: F.max(F.when(F.col("side") == side, F.col("n")))
    cuts = counted.groupBy("lang", "phrase", "a", "cut").agg(count("first").alias("l"), count("rest").alias("r")).join(F.broadcast(totals), "lang")
    score: Column = F.expr("(cast(a as decimal(19,0)) * cast(n as decimal(16,0)) * 1000BD) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("c"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.join(within, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "c.l", "c.r", "n", "c.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
