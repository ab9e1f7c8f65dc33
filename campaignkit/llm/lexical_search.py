"""Ranked lexical search: the best-matching documents of every query text.

Documents are searched where they lie. Each task turns its documents into
blocks with posting lists for the words that the queries use, and scores every
query over a block term by term, the rarest term first. A document gets an
accumulator when a term first meets it; once all terms that are left cannot
lift a new document to the kth best partial score, no more accumulators are
created, and only those that exist are carried on to their exact scores. A
block's kth score never exceeds the whole table's, so a document left out in
its block is not among the best of all.

Scores are whole numbers, so they don't depend on the order of additions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.llm.staging import stage
from campaignkit.llm.vector_blocks import rows_in_blocks

BLOCK_DOCUMENTS = 1 << 16
QUERY_BYTES = 1 << 25  # query text that one pass over the documents searches for

# Bytes of a term as they are, A-Z as a-z, all others as a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any characters beyond ASCII,
    A-Z as a-z; null has none."""
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass(frozen=True)
class Collection:
    """What a score needs to know of all documents: how many have a term, how
    many terms they have together, and each query term's weight."""
    documents: int
    terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, documents: int, terms: int, frequency: np.ndarray) -> Collection:
        return cls(documents, terms, np.floor(1000 * np.log((2 * documents + 2) / (2 * frequency + 1))).astype(np.int64))

    def parts(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of ``length`` terms that
        holds it ``times`` times."""
        norm = 50 + 50 * length * self.documents // max(self.terms, 1)
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm))


def _postings(batches: Iterator[pa.RecordBatch], number: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document its length, and number and count of each query term in it."""
    for batch in batches:
        lengths, terms, times = [], [], []
        for text in batch.column("text"):
            words = terms_of(text.as_py())
            found = {number[w]: n for w, n in Counter(words).items() if w in number}
            lengths.append(len(words))
            terms.append(np.fromiter(found.keys(), "<i4", len(found)).tobytes())
            times.append(np.fromiter(found.values(), "<i4", len(found)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(times, pa.binary())],
                                         ["doc_id", "n_terms", "terms", "times"])


def _frequencies(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size, np.int64)
    for batch in batches:
        total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<i4"), minlength=size)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"term": used, "n": total[used]})


def best_of_block(starts: np.ndarray, documents: np.ndarray, parts: np.ndarray, terms: list[int], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) that hold the ``k`` best of a block of ``size``
    documents, and any that tie with the last. ``terms`` are the query's,
    rarest first; the postings of term t lie from starts[t] to starts[t + 1]."""
    spans = [(starts[t], starts[t + 1]) for t in terms if starts[t] < starts[t + 1]]
    reach = np.cumsum([0, *(parts[i:j].max() for i, j in reversed(spans))])[::-1]  # by the terms from each one on
    scores, held = np.zeros(size, np.int64), None
    for n, (i, j) in enumerate(spans):
        if held is None and np.count_nonzero(scores) >= k and reach[n] < np.partition(scores, size - k)[size - k]:
            held = scores > 0
        where, part = documents[i:j], parts[i:j]
        if held is not None:
            old = held[where]
            where, part = where[old], part[old]
        scores[where] += part
    found = np.flatnonzero(scores)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], len(found) - k)[len(found) - k]]
    return found, scores[found]


def _search(batches: Iterator[pa.RecordBatch], queries: list[list[int]], collection: Collection, k: int) -> Iterator[pa.RecordBatch]:
    for block in rows_in_blocks(batches, BLOCK_DOCUMENTS):
        ids, lengths = block["doc_id"].to_numpy(), block["n_terms"].to_numpy()
        held = block["terms"].to_pylist()
        term, times = (np.frombuffer(b"".join(x), "<i4").astype(np.int64) for x in (held, block["times"].to_pylist()))
        document = np.repeat(np.arange(len(ids)), [len(x) // 4 for x in held])
        order = np.argsort(term, kind="stable")
        term, times, document = term[order], times[order], document[order]
        starts = np.searchsorted(term, np.arange(len(collection.weights) + 1))
        parts = collection.parts(term, times, lengths[document])
        for query, terms in enumerate(queries):
            found, scores = best_of_block(starts, document, parts, terms, len(ids), k)
            first = np.lexsort((ids[found], -scores))[:k]
            yield pa.RecordBatch.from_pydict({"query": np.full(len(first), query), "doc_id": ids[found][first], "score": scores[first]})


def _search_once(docs: DataFrame, queries: dict, k: int) -> DataFrame:
    """(query, doc_id, score) of the best documents of each block for each of
    ``queries``, a set of terms by query id."""
    spark, vocabulary = docs.sparkSession, sorted(set().union(*queries.values()))
    number = spark.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})
    postings = stage(docs.mapInArrow(lambda b: _postings(b, number.value), "doc_id long, n_terms long, terms binary, times binary"), "postings")
    size, frequency = len(vocabulary), np.zeros(len(vocabulary), np.int64)
    for row in postings.mapInArrow(lambda b: _frequencies(b, size), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        frequency[row.term] = row.n
    documents, terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    collection = Collection.of(documents, terms, frequency)
    ranked = [sorted((number.value[t] for t in terms), key=lambda t: (frequency[t], t)) for terms in queries.values()]
    ids = spark.createDataFrame(list(enumerate(queries)), "query long, item_id long")
    shipped = spark.sparkContext.broadcast((ranked, collection))
    found = postings.where("doc_id is not null").mapInArrow(lambda b: _search(b, *shipped.value, k), "query long, doc_id long, score long")
    return found.join(F.broadcast(ids), "query").select("item_id", "doc_id", "score")


def search_texts(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
                 query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """item_id, rank (from 1), doc_id, score: for each id of ``queries`` the
    ``k`` documents that score highest above 0, or all if there are fewer; ties
    go to the smaller doc_id. Repeated words and repeated rows of a query count
    once, repeated documents each for themselves. Null and empty texts match
    nothing; rows without an id are never found, but count as documents.

    The queries are taken in turns of about ``QUERY_BYTES`` of text, with one
    pass over the documents for each."""
    asked = queries.select(F.col(query_id_column).cast("long").alias("item_id"), F.col(query_text_column).alias("text")).where("item_id is not null")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    turns = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES) or 1
    found = []
    for turn in range(turns):
        terms: dict[int, set[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).collect():
            terms.setdefault(row.item_id, set()).update(terms_of(row.text))
        found.append(_search_once(texts, terms, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
