"""Search of a query set against all vectors, in waves of bounded size.

The vectors stay where they are read.  Each wave sends a bounded number of
queries to every task, each task keeps its best candidates of every query,
and a ranking over these gives the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that one wave sends to every task.
WAVE_QUERIES = 32_768


def usable(vectors: DataFrame, key: str, vector: str, nonzero: bool = False) -> DataFrame:
    """``id`` and ``v`` (doubles) of the rows that can be compared.

    Rows with a null key, a null vector, or a null or non-finite component
    take no part, nor do vectors of another length than most, nor, with
    ``nonzero``, those of length zero.
    """
    rows = vectors.select(vectors[key].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("v")).dropna()
    rows = rows.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    if nonzero:
        rows = rows.where(F.exists("v", lambda x: x != 0))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (length.n if length else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, as rows of a matrix."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


class Best:
    """The ``k`` best candidates of each query so far: highest score first, ties to the smaller id."""

    def __init__(self, queries: int, k: int, dtype: type):
        low = np.iinfo(dtype).min if np.issubdtype(dtype, np.integer) else -np.inf
        self.k, self.score = k, np.full((queries, k), low, dtype=dtype)
        self.id, self.found = np.full((queries, k), np.iinfo(np.int64).max), np.zeros(queries, dtype=np.int64)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in candidates of one query."""
        n = self.found[query]
        ids, scores = np.concatenate([self.id[query, :n], ids]), np.concatenate([self.score[query, :n], scores])
        if len(scores) > self.k:
            least = np.partition(scores, len(scores) - self.k)[len(scores) - self.k]
            kept = scores >= least
            ids, scores = ids[kept], scores[kept]
        order = np.lexsort((ids, -scores))[: self.k]
        self.found[query] = n = len(order)
        self.id[query, :n], self.score[query, :n] = ids[order], scores[order]

    def rows(self, queries: np.ndarray) -> pa.RecordBatch:
        kept = np.arange(self.k) < self.found[:, None]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(queries, self.found)), pa.array(self.id[kept]), pa.array(self.score[kept])], names=["query_id", "id", "score"])


def search(candidates: DataFrame, queries: DataFrame, k: int, kind: str,
           task: Callable[[Iterator[pa.RecordBatch], np.ndarray, np.ndarray], Best], wave_queries: int = WAVE_QUERIES) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` best candidates.

    ``task`` gets the batches of one task and the ids and vectors of a wave's
    queries.  Of queries with the same id the smallest vector counts.
    """
    spark = candidates.sparkSession
    queries = queries.groupBy("id").agg(F.min("v").alias("v"))
    waves = -(-queries.count() // wave_queries)
    schema, parts = f"query_id long, id long, score {kind}", []
    for wave in range(waves):
        # A wave holds about wave_queries rows, whatever the size of the table.
        asked = queries.where(F.pmod(F.xxhash64("id"), F.lit(waves)) == wave).toArrow().combine_chunks().sort_by("id")
        sent = spark.sparkContext.broadcast((np.asarray(asked["id"]), matrix(asked["v"].combine_chunks()) if len(asked) else np.zeros((0, 0))))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, wanted = sent.value
            if len(ids):
                yield task(batches, ids, wanted).rows(ids)

        parts.append(candidates.mapInArrow(run, schema))
    if not parts:
        return spark.createDataFrame([], f"query_id long, rank int, id long, score {kind}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionAll, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
