"""Ranked lexical search, turned round: documents stream past the questions.

A search index over all documents would be as large as the corpus.  Here the
index is over the items' terms and is sent to every task; each document's term
counts pass through it once and update a bounded list of best documents for
each item, and the tasks' lists are merged at the end.

A term is a run of ASCII letters and digits and of any characters outside
ASCII; only A-Z are lower-cased.  Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftstats.llm.arrow_text import byte_bounded, flat_bytes, row_of, word_hashes, words
from riftstats.sources.store import cut_lineage

BATCH_BYTES = 2 << 20
#: Pairs of item and term sent to the tasks at a time; more items take more passes.
WAVE_POSTINGS = 4_000_000
#: Scores of document and item that a task holds at a time.
CELLS = 4_000_000
_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and hashes of all terms; a single long text comes in pieces that end between two terms."""
    start, whole = 0, len(offsets) > 2
    while start < len(data) or whole:
        stop = len(data) if whole else min(start + BATCH_BYTES, len(data))
        while stop < len(data) and not _GAP[data[stop]]:
            stop += 1
        part, edges = data[start:stop], offsets if whole else np.array([0, stop - start])
        first, end, rows = words(part, edges, _GAP)
        yield row_of(rows), word_hashes(part, first, end, lower=True)
        start, whole = stop, False


def item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item`` and ``term`` (its hash), once for every different term of an item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bounded(batches, "text", BATCH_BYTES):
            for rows, hashes in _pieces(*flat_bytes(batch.column("text"))):
                yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(rows)), pa.array(hashes.view(np.int64))], names=["item", "term"])

    rows = items.select(items[key].alias("item"), items[text].alias("text")).dropna()
    return rows.mapInArrow(run, f"item {dict(items.dtypes)[key]}, term long").distinct()


def term_counts(documents: DataFrame, key: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """``id``, ``n`` (all terms), and ``terms`` and ``tf``: places in the sorted ``vocabulary`` and their counts."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in byte_bounded(batches, "text", BATCH_BYTES):
            n, found, times = np.zeros(batch.num_rows, dtype=np.int64), [], []
            for rows, hashes in _pieces(*flat_bytes(batch.column("text"))):
                n += np.bincount(rows, minlength=batch.num_rows)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[place] == hashes
                cell, count = np.unique(rows[hit] * len(known) + place[hit], return_counts=True)
                found.append(cell)
                times.append(count)
            cell, group = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *found]), return_inverse=True)
            tf = np.bincount(group, np.concatenate([np.zeros(0), *times]), minlength=len(cell)).astype(np.int64)
            edges = pa.array(np.searchsorted(cell, np.arange(batch.num_rows + 1) * len(known)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n), pa.ListArray.from_arrays(edges, pa.array((cell % len(known)).astype(np.int32))),
                 pa.ListArray.from_arrays(edges, pa.array(tf))], names=["id", "n", "terms", "tf"])

    rows = documents.select(documents[key].cast("long").alias("id"), documents[text].alias("text")).dropna(subset=["id"])
    return rows.mapInArrow(run, "id long, n long, terms array<int>, tf array<long>")


class BestDocuments:
    """The ``k`` best documents of each item so far: highest score first, ties to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, dtype=np.int64)
        self.item, self.id, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, item: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        item, ids, scores = np.append(self.item, item), np.append(self.id, ids), np.append(self.score, scores)
        order = np.lexsort((ids, -scores, item))
        item = item[order]
        kept = np.arange(len(item)) - np.searchsorted(item, item) < self.k
        self.item, self.id, self.score = item[kept], ids[order][kept], scores[order][kept]
        full = np.bincount(self.item, minlength=len(self.least)) == self.k
        last = np.searchsorted(self.item, np.flatnonzero(full), side="right") - 1
        self.least[full] = self.score[last]


def _search(counts: DataFrame, postings: pa.Table, vocabulary: np.ndarray, k: int) -> DataFrame | None:
    """Each task's ``k`` best documents of every item: ``item`` (its place), ``id`` and ``score``."""
    total = counts.agg(F.count_if(F.col("n") > 0).alias("n"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    if not total.terms:
        return None
    # One row for each term of the items at most.
    held = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary), dtype=np.int64)
    df[np.asarray(held["term"])] = np.asarray(held["count"])
    weight = np.array([math.floor(1000 * math.log((2 * total.n + 2) / (2 * d + 1))) for d in df.tolist()], dtype=np.int64)
    term = np.searchsorted(vocabulary, np.asarray(postings["term"]).view(np.uint64))
    order = np.argsort(term, kind="stable")
    holders = np.asarray(postings["place"])[order]
    first = np.searchsorted(term[order], np.arange(len(vocabulary) + 1))
    items = int(holders.max()) + 1
    sent = counts.sparkSession.sparkContext.broadcast((weight, holders, first))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, holders, first = sent.value
        best, step = BestDocuments(items, k), max(1, CELLS // items)
        for batch in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
            ids, n = np.asarray(batch.column("id")), np.asarray(batch.column("n"))
            terms, tf = batch.column("terms"), np.asarray(batch.column("tf").flatten())
            doc, terms = np.repeat(np.arange(len(ids)), np.diff(np.asarray(terms.offsets))), np.asarray(terms.flatten())
            m = 10 + 90 * n * total.n // total.terms
            gain = weight[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
            wide = first[terms + 1] - first[terms]
            run_start = np.cumsum(wide) - wide
            at = np.arange(wide.sum()) + np.repeat(first[terms] - run_start, wide)
            # Sums stay below 2^53, so they are exact as doubles.
            scores = np.bincount(np.repeat(doc, wide) * items + holders[at], np.repeat(gain, wide), len(ids) * items).astype(np.int64).reshape(-1, items)
            row, item = np.nonzero(scores >= best.least)
            best.add(item, ids[row], scores[row, item])
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.id), pa.array(best.score)], names=["place", "id", "score"])

    return counts.mapInArrow(run, "place long, id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_key``, ``rank`` (from 1), ``key`` and ``score`` of the ``k`` best documents for each item.

    A document scores the sum over the item's different terms of
    ``w * (10^9 tf div (1000 tf + 8 m))``: ``w`` falls with the number of
    documents that hold the term, ``m`` grows with the document's length.
    Documents that score 0 are left out, so an item may get fewer than ``k``
    or none.  Equal scores go by ascending key.  Null and empty texts hold no
    terms.  Rows with a null key take no part.  Documents with equal keys are
    ranked each for itself; items with equal keys count as one with the terms
    of all.  Other columns are not read.
    """
    spark, kind = documents.sparkSession, dict(items.dtypes)[item_key]
    postings = cut_lineage(item_terms(items, item_key, item_text))
    waves = -(-postings.count() // WAVE_POSTINGS)
    found = []
    for wave in range(waves):
        # A wave holds about WAVE_POSTINGS rows, whatever the number of items.
        rows = postings.where(F.pmod(F.xxhash64("item"), F.lit(waves)) == wave).toArrow().combine_chunks()
        if not len(rows):
            continue
        names = rows["item"].combine_chunks().dictionary_encode()
        vocabulary = np.unique(np.asarray(rows["term"]).view(np.uint64))
        placed = pa.table({"place": names.indices.cast(pa.int64()), "term": rows["term"]})
        counts = cut_lineage(term_counts(documents, key, text, vocabulary))
        best = _search(counts, placed, vocabulary, k)
        if best is not None:
            listed = spark.createDataFrame(pa.table({"place": pa.array(range(len(names.dictionary)), pa.int64()), "item": names.dictionary}))
            found.append(best.join(listed, "place").select("item", "id", "score"))
    if not found:
        return spark.createDataFrame([], f"`{item_key}` {kind}, rank int, `{key}` long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_key), "rank", F.col("id").alias(key), "score")
