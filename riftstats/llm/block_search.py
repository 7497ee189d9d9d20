"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors of whole numbers are kept in blocks of neighbouring rows.  A block
knows the largest and smallest value of each term, which bounds the score of
all its rows.  Each query visits the blocks from the highest bound down,
scores their rows from the block's own rows, and stops when no bound is left
that reaches its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftstats.llm.vectors import Best, matrix, search, usable

BLOCK_ROWS = 128
#: Whole numbers up to this size are exact as doubles.
_EXACT = 2.0**53
_LONG = np.iinfo(np.int64)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """The vector's components times ``scale``, rounded down; what is not finite stays as it is."""
    def whole(x: Column) -> Column:
        x = x.cast("double")
        return F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * scale).cast("double"))

    return F.transform(vector, whole)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "terms") -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` (long) of each query's ``k`` highest inner products.

    Components must be whole numbers.  A query is never its own result, nor
    is another row with its id; ties go to the smaller id.  A score outside the
    range of a long is the nearest long.  Rows that cannot
    be compared take no part (see ``vectors.usable``).
    """
    def task(batches: Iterator[pa.RecordBatch], ids: np.ndarray, wanted: np.ndarray) -> Best:
        best = Best(len(ids), k, np.int64)
        positive, negative = np.maximum(wanted, 0), np.minimum(wanted, 0)
        for batch in batches:
            if not batch.num_rows:
                continue
            values, own = matrix(batch.column("v")), np.asarray(batch.column("id"))
            # Rows with the same dominant term stand together, which tightens the bounds.
            strongest = np.argmax(np.abs(values), axis=1)
            order = np.lexsort((own, values[np.arange(len(own)), strongest] > 0, strongest))
            values, own = values[order], own[order]
            if np.abs(wanted).sum(axis=1).max() * np.abs(values).max() >= _EXACT:
                values = values.astype(np.int64).astype(object)  # Python's integers have no limit
            starts = np.arange(0, len(own), BLOCK_ROWS)
            highest, lowest = np.maximum.reduceat(values, starts), np.minimum.reduceat(values, starts)
            bounds = (positive @ highest.T + negative @ lowest.T).astype(float)
            visits = np.argsort(-bounds, axis=1, kind="stable")
            for i, query in enumerate(wanted):
                at, step = 0, 1
                query = query.astype(np.int64).astype(object) if values.dtype == object else query
                while at < len(starts):
                    blocks = visits[i, at : at + step]
                    if best.found[i] == k:
                        blocks = blocks[bounds[i, blocks] >= best.score[i, -1]]
                    if not len(blocks):
                        break
                    rows = (starts[blocks][:, None] + np.arange(BLOCK_ROWS)).ravel()
                    rows = rows[rows < len(own)]
                    rows = rows[own[rows] != ids[i]]
                    scores = np.clip(values[rows] @ query, _LONG.min, _LONG.max) if values.dtype == object else values[rows] @ query
                    best.add(i, own[rows], scores.astype(np.int64))
                    at, step = at + step, 2 * step
        return best

    return search(usable(vectors, key, vector), usable(queries, key, vector), k, "long", task)
