"""Vectors for block-wise work: cleaning them and packing many into one row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the rows with an id and a vector of finite numbers, of
    whatever length."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull())
            .where(F.coalesce(finite, F.lit(False)) & (F.size(vector_column) > 0))
            .select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")))


def as_matrix(vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """One row per vector of a list column without nulls, all of one length."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(vectors), -1)


def rows_in_blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of a partition, ``rows`` at a time."""
    held, count = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, rows - count)
            held.append(part)
            count += part.num_rows
            batch = batch.slice(part.num_rows)
            if count == rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held, count = [], 0
    if count:
        yield pa.Table.from_batches(held).combine_chunks()
