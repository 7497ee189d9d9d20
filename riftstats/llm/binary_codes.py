"""Approximate nearest neighbours by inner product, from one bit per dimension.

Every vector is rotated at random and keeps only the signs, packed in bits,
with two correction scalars: its length and how well the signs align with it.
Together they estimate the inner product with any query and bound the error.
A vector is compared exactly only if its upper bound reaches the k-th best
exact score found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riftstats.llm.vectors import Best, matrix, search, usable

#: Standard deviations that the error bound covers.
BOUND_WIDTH = 3.0
QUERY_ROWS = 512


def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same for every task."""
    turned, upper = np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, dimensions)))
    return turned * np.sign(np.diag(upper))


def encode_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The index: ``id``, ``v``, ``code`` (packed signs), ``length`` and ``alignment`` of every usable row."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = matrix(batch.column("v"))
                # Scaling by the largest component first keeps the squares of extreme values finite.
                scale = np.abs(values).max(axis=1)
                length = np.linalg.norm(values / scale[:, None], axis=1) * scale
                turned = (values / length[:, None]) @ rotation(values.shape[1])
                packed = np.packbits(turned > 0, axis=1)
                alignment = np.abs(turned).sum(axis=1) / np.sqrt(values.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("v"), pa.array([row.tobytes() for row in packed], pa.binary()), pa.array(length), pa.array(alignment)],
                    names=["id", "v", "code", "length", "alignment"])

    return usable(vectors, key, vector, nonzero=True).mapInArrow(encode, "id long, v array<double>, code binary, length double, alignment double")


def nearest(index: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``k`` vectors found nearest to each query.

    Scores are exact inner products; a query is never its own neighbour, nor
    is another row with its id.  Ties go to the smaller id.  Rows that cannot
    be compared take no part (see ``vectors.usable``), nor do zero vectors.
    """
    def task(batches: Iterator[pa.RecordBatch], ids: np.ndarray, wanted: np.ndarray) -> Best:
        best, dimensions = Best(len(ids), k, np.float64), wanted.shape[1]
        # Estimates are for queries and vectors of length 1 at most, so that extreme ones stay finite.
        scale = np.abs(wanted).max(axis=1)
        size = np.linalg.norm(wanted / scale[:, None], axis=1) * scale
        turned = (wanted / size[:, None]) @ rotation(dimensions)
        for batch in batches:
            if not batch.num_rows:
                continue
            values, own = matrix(batch.column("v")), np.asarray(batch.column("id"))
            length, alignment = np.asarray(batch.column("length")), np.asarray(batch.column("alignment"))
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(len(own), -1)
            signs = np.unpackbits(code, axis=1, count=dimensions).astype(np.float32) * 2 - 1
            longest = length.max()
            length = length / longest
            factor = (length / alignment / np.sqrt(dimensions)).astype(np.float32)
            error = length * np.sqrt(np.maximum(1 - alignment**2, 0)) / alignment / np.sqrt(max(dimensions - 1, 1)) * BOUND_WIDTH
            for start in range(0, len(ids), QUERY_ROWS):
                part = slice(start, start + QUERY_ROWS)
                estimates = turned[part].astype(np.float32) @ signs.T * factor
                first = np.argpartition(-estimates, min(k, len(own) - 1), axis=1)[:, : k + 1]
                for i, row in enumerate(estimates, start):
                    if best.found[i] < k or len(own) <= k:
                        near = first[i - start]
                        exact = np.sort((values[near] @ wanted[i])[own[near] != ids[i]])
                        least = exact[-k] if len(exact) >= k else -np.inf
                    else:
                        least = best.score[i, -1]
                    near = np.flatnonzero(row + error >= least / size[i] / longest)
                    near = near[own[near] != ids[i]]
                    if len(near):
                        best.add(i, own[near], values[near] @ wanted[i])
        return best

    return search(index, usable(queries, key, vector, nonzero=True), k, "double", task)
