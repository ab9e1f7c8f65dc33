"""Exact top-k search by inner product over integer vectors.

Every query is scored against every candidate, in blocks. No candidate list is
sorted: counts of scores per range are summed over all blocks, the range that
holds each query's kth best score is cut into finer ranges, and after a few
rounds the kth score is known exactly. One last pass takes the candidates above
it and, of those equal to it, as many as are missing, smallest ids first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.llm.staging import stage
from campaignkit.llm.vector_blocks import BLOCK_ROWS, as_matrix, rows_in_blocks, usable_vectors

QUERY_ROWS = 1024
BIN_BITS = 8           # each round cuts a range of scores into 2 ** BIN_BITS
LARGEST = 2 ** 63 - 1  # components and scores beyond it count as this large


def _pack(batches: Iterator[pa.RecordBatch], rows: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for mixed in rows_in_blocks(batches, rows):
        lengths = pc.list_value_length(mixed["vector"])
        for length in lengths.unique():
            block = mixed.filter(pc.equal(lengths, length))
            columns = {n: [block[n].to_numpy().astype(np.int64).tobytes()] for n in names}
            vectors = [as_matrix(block["vector"], np.int64).tobytes()]
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.binary()) for k, v in (columns | {"vectors": vectors}).items()})


def packed(table: DataFrame, rows: int) -> DataFrame:
    """(id, vector, ...) with up to ``rows`` rows, whose vectors have one length,
    packed into one; the other columns are longs."""
    names = [c for c in table.columns if c != "vector"]
    return table.mapInArrow(lambda b: _pack(b, rows, names), ", ".join(f"{n} binary" for n in [*names, "vectors"]))


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    most = [np.abs(v).max(axis=1).astype(float) for v in (queries, candidates)]
    bound = most[0].max() * most[1].max() * queries.shape[1]
    if bound < 2 ** 53:  # exact in floating point, which is faster
        return (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)
    scores = queries @ candidates.T  # right wherever the true score fits
    if bound >= 2 ** 62:
        about = queries.astype(float) @ candidates.astype(float).T
        error = most[0][:, None] * most[1] * queries.shape[1] ** 2 * 2.0 ** -50
        scores[about - error > LARGEST], scores[about + error < -LARGEST] = LARGEST, -LARGEST
        for i, j in np.argwhere(np.abs(np.abs(about) - LARGEST) <= error):
            exact = sum(a * b for a, b in zip(queries[i].tolist(), candidates[j].tolist()))
            scores[i, j] = min(max(exact, -LARGEST), LARGEST)
    return scores


def _pairs(batch: pa.RecordBatch) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
    """Per pair of blocks with vectors of one length: the query columns,
    candidate ids, scores, and which candidates have another id than the query."""
    for row in batch.to_pylist():
        query = {k: np.frombuffer(row[k], np.int64) for k in ("id", "low", "missing")}
        ids = np.frombuffer(row["candidate_id"], np.int64)
        vectors = [np.frombuffer(row[k], np.int64).reshape(n, -1) for k, n in (("vectors", len(query["id"])), ("candidates", len(ids)))]
        if vectors[0].shape[1] == vectors[1].shape[1]:
            yield query, ids, _scores(*vectors), query["id"][:, None] != ids


def _count(batches: Iterator[pa.RecordBatch], shift: int) -> Iterator[pa.RecordBatch]:
    """Candidates per query and bin of 2 ** ``shift`` scores (``bin`` is its
    lowest), over the bins that the query's range is cut into."""
    for batch in batches:
        for query, _, scores, others in _pairs(batch):
            bins = (scores >> shift) - (query["low"] >> shift)[:, None]
            row, column = np.nonzero((bins.view(np.uint64) < 1 << BIN_BITS) & others)  # negative ones are large there
            keys, counts = np.unique((row << BIN_BITS) + bins[row, column], return_counts=True)
            row, column = keys >> BIN_BITS, keys % (1 << BIN_BITS)
            lowest = ((query["low"][row] >> shift) + column) << shift
            yield pa.RecordBatch.from_pydict({"id": query["id"][row], "bin": lowest, "n": counts.astype(np.int64)})


def _take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates above each query's kth score (``low``), and of those equal to
    it the ``missing`` smallest ids of the block."""
    for batch in batches:
        for query, ids, scores, others in _pairs(batch):
            order = np.argsort(ids, kind="stable")
            ids, scores, others = ids[order], scores[:, order], others[:, order]
            equal = (scores == query["low"][:, None]) & others
            equal &= np.cumsum(equal, axis=1) <= query["missing"][:, None]
            row, column = np.nonzero((scores > query["low"][:, None]) & others | equal)
            yield pa.RecordBatch.from_pydict({"query_id": query["id"][row], "vec_id": ids[column], "score": scores[row, column]})


def exact_top_k(table: DataFrame, is_query: Column, k: int, scale: int = 256, id_column: str = "vec_id",
                vector_column: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id, score: for each row of ``table`` that
    ``is_query`` holds for, the ``k`` other rows of highest score, or all if
    there are fewer. The score is the inner product of floor(scale * component);
    ties go to the smaller id. Components and scores that 64 bits cannot hold
    count as the nearest number up to 2 ** 63 - 1 in size. Vectors are compared with those of their own
    length. Rows without an id or with a vector that is null, or holds null or
    non-finite components, take no part. Of rows that share an id, one is a
    query and none is its candidate."""
    chosen = table.select(F.col(id_column), F.col(vector_column), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    asked = chosen.where("is_query").select(F.col(id_column).cast("long").alias("id")).distinct()
    vectors = stage(usable_vectors(chosen, id_column, vector_column)
                    .select("id", F.transform("vector", lambda x: F.greatest(F.floor(x.cast("double") * scale), F.lit(-LARGEST))).alias("vector")), "vectors")
    candidates = stage(packed(vectors, BLOCK_ROWS).select(F.col("id").alias("candidate_id"), F.col("vectors").alias("candidates")),
                       "candidate-blocks")
    queries = stage(vectors.join(asked, "id", "left_semi").groupBy("id").agg(F.min("vector").alias("vector")), "query-vectors")

    # No score is larger than the largest component's square in every place.
    bound = vectors.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.max(F.size("vector"))).first()
    limit = min((bound[0] or 0) ** 2 * (bound[1] or 0), LARGEST)
    bits = -(-(limit.bit_length() + 1) // BIN_BITS) * BIN_BITS
    state = queries.select("id", F.lit(-2 ** (bits - 1)).cast("long").alias("low"), F.lit(k).cast("long").alias("missing"))

    def against_all(state: DataFrame) -> DataFrame:
        # A stated set of queries against all rows, block by block.
        return packed(queries.join(state, "id").select("id", "low", "missing", "vector"), QUERY_ROWS).crossJoin(candidates)

    better = Window.partitionBy("id").orderBy(F.desc("bin"))
    for shift in range(bits - BIN_BITS, -1, -BIN_BITS):
        counts = (against_all(state).mapInArrow(lambda b, shift=shift: _count(b, shift), "id long, bin long, n long")
                  .groupBy("id", "bin").agg(F.sum("n").alias("n"))
                  .withColumn("upto", F.sum("n").over(better)).withColumn("lowest", F.min("bin").over(Window.partitionBy("id"))))
        # The range that holds the kth score; with fewer than k candidates, the lowest.
        found = (counts.join(state, "id").where("upto - n < missing and (upto >= missing or bin = lowest)")
                 .select("id", F.col("bin").alias("low"), (F.col("missing") - F.col("upto") + F.col("n")).alias("missing")))
        state = stage(found, "kth-scores")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (against_all(state).mapInArrow(_take, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
