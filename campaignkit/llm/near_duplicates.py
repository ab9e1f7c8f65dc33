"""Near-duplicate texts: groups of SimHash fingerprints a few bits apart.

Two fingerprints at most 2h bits apart have a value between them that both
reach by flipping at most h bits. So every fingerprint emits its *ball*, all
variants within half the allowed distance, and fingerprints that meet at a
variant are linked. For an odd distance 2h + 1 one side has to go one bit
further: the two differ in parity, so fingerprints with an odd number of set
bits do, and because h + 1 of the differing bits lie in one half of the word,
they flip only bits of one half.

Everything that reaches a variant within h flips is within the distance of
everything else that reaches it, so one of these serves as the centre to which
all others there are linked: as many links as members, never all pairs.

Balls are large (up to 1,057 variants for 3 bits), and most texts have no near
copy. A first pass therefore keeps the fingerprints that can have a partner:
it drops one third of the word, after which at least one differing bit is gone
and balls of radius h suffice (44 variants a third).
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from campaignkit.llm.staging import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BITS = 64


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint: a bit is set when more than half of the
    shingles' hashes have it. Words are separated by ASCII white space, A-Z
    count as a-z, and repeated shingles count again. Fewer words than a shingle
    make one shingle; null and blank texts have fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    counts, total = np.zeros(BITS, np.int64), len(words) - width + 1
    while block := list(islice(hashes, 1 << 15)):
        bits = np.unpackbits(np.array(block, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprint_column(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a (signed) long."""
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))
    return fingerprint(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(positions: range, count: int) -> list[int]:
    """Words with exactly ``count`` of the given bits set, as signed longs."""
    return [_signed(reduce(lambda word, bit: word | 1 << bit, bits, 0)) for bits in combinations(positions, count)]


def _with_possible_partner(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Fingerprints whose ball, with one third of the bits dropped, meets that
    of another fingerprint. All that have a partner within 2 * radius + 1 bits
    are among them."""
    def ball(dropped: range) -> Column:
        kept = [b for b in range(BITS) if b not in dropped]
        rest = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in kept))))
        return F.transform(F.lit([f for n in range(radius + 1) for f in _flips(kept, n)]), lambda flip: rest.bitwiseXOR(flip))

    balls = [ball(third) for third in (range(0, 22), range(22, 43), range(43, 64))]
    at = Window.partitionBy("variant")
    return (fingerprints.select("fingerprint", F.explode(F.concat(*balls)).alias("variant"))
            .withColumn("first", F.min("fingerprint").over(at)).withColumn("last", F.max("fingerprint").over(at))
            .where("first < last").select("fingerprint").distinct())


def link_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join distinct fingerprints at most ``max_distance``
    bits apart: each pair that near is linked, directly or through others that
    are as near."""
    radius, odd = divmod(max_distance, 2)
    if odd and radius:
        fingerprints = stage(_with_possible_partner(fingerprints, radius), "near-fingerprints")
    near = [f for n in range(radius + 1) for f in _flips(range(BITS), n)]
    ball = F.lit(near)
    if odd:
        far = [f for half in (range(0, 32), range(32, 64)) for f in _flips(half, radius + 1)]
        ball = F.when(F.bit_count("fingerprint") % 2 == 1, F.lit(near + far)).otherwise(F.lit(near))
    return (fingerprints.select("fingerprint", F.explode(ball).alias("flip"))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"),
                    (F.bit_count("flip") <= radius).alias("central"))
            .withColumn("centre", F.min(F.when(F.col("central"), F.col("fingerprint"))).over(Window.partitionBy("variant")))
            .where("centre <> fingerprint").select(F.col("fingerprint").alias("a"), F.col("centre").alias("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest
    node it is connected with. Alternately points the larger and the smaller
    neighbours of each node at its smallest neighbour until every node points
    at its root, which takes a number of rounds logarithmic in the longest
    chain. Each node's neighbours are only ever reduced to their minimum."""
    def pointed(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            both = edges
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.where("b > a" if larger else "b < a").join(least, "a")
        to_least = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            to_least = to_least.unionByName(least.select("a", F.col("least").alias("b")))
        return to_least.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(edges)
    while before[0]:
        edges = stage(pointed(pointed(edges, larger=True), larger=False), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (long) and
    ``component_id``, the smallest id whose text is reachable over links of at
    most ``max_distance`` bits, itself included. Null and blank texts have
    fingerprint 0 and are linked like any other; repeated rows stay; a row
    without an id gets the smallest id of its group, if that has any."""
    prints = stage(docs.select(F.col(id_column).alias("id"), fingerprint_column(text_column, shingle_words).alias("fingerprint")),
                   "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), max_distance))
    grouped = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = grouped.join(first, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
