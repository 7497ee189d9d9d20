"""Removal of long passages that repeat across documents, by recompression.

Texts are compressed in rounds: a run of two equal names, then pairs of
neighbouring names, get a new name each.  A name is a hash of what it stands
for, so every task gives equal pairs the same name, and whether two names
join depends on these names alone.  Equal passages therefore hold the same
high-level names, except near their ends.  The number of rounds is chosen so
that every window of words holds at least one such name with its
surroundings.

The lowest name in a window is its anchor.  Windows meet by anchor: only those
with equal anchors are compared, and a window is a repeat if the same one
occurs in a document with a smaller key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riftstats.llm.arrow_text import byte_bounded, flat_bytes, mix, pair_names, rest_of, row_of, span_hashes, word_hashes, words
from riftstats.sources.store import cut_lineage

BATCH_BYTES = 2 << 20
#: An anchor with more rows than this, and more than this share of all rows, is split over tasks.
HOT_ROWS = 10_000
HOT_SHARE = 1e-4
#: Distances at which equal windows of one document are recognised as periodic text.
PERIODS = 8
_TOP = np.uint64(2**64 - 1)


def compress(names: np.ndarray, document: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Start and name of the symbols after the last round, their greatest length and their reach.

    Whether a symbol starts at a word depends on no more than ``reach`` words
    before and after it.
    """
    start, longest, reach, kind = np.arange(len(names)), 1, 0, "run"
    while True:
        further = reach + longest * (2 if kind == "run" else 1)
        if window < 4 * longest + 2 * further:
            return start, names, longest, reach
        inner = document[start[1:]] == document[start[:-1]]
        if kind == "run":
            equal = np.concatenate([[False], inner & (names[1:] == names[:-1]), [False]])
            joined = equal[1:-1] & ~equal[:-2] & ~equal[2:]
        else:
            right = (names & np.uint64(1)).astype(bool)
            joined = inner & ~right[:-1] & right[1:]
        made = names.copy()
        made[:-1][joined] = pair_names(names[:-1][joined], names[1:][joined])
        keep = np.concatenate([[True], ~joined])[: len(names)]
        start, names, longest, reach, kind = start[keep], made[keep], 2 * longest, further, "pair"


def _first_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each position the first lowest value among it and the ``width - 1`` after it."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        lower = values[step:] < values[:-step]
        at = np.where(lower, at[step:], at[:-step])
        values = np.minimum(values[step:], values[:-step])
        span += step
    return at


class Windows:
    """The windows of all texts of a column: their hashes and documents."""

    def __init__(self, column: pa.Array, window: int):
        self.data, offsets = flat_bytes(column)
        self.offsets = offsets
        self.first, self.end, self.rows = words(self.data, offsets)
        self.names = word_hashes(self.data, self.first, self.end)
        self.document = row_of(self.rows)
        self.start = np.flatnonzero(np.arange(len(self.names)) + window <= self.rows[1:][self.document]) if len(self.names) else np.zeros(0, np.int64)
        self.hash = span_hashes(self.names, self.start, self.start + window)
        # Tells texts apart that come under one key.
        self.text = (span_hashes(self.names, self.rows[:-1], self.rows[1:]) >> np.uint64(33)).astype(np.int64)


def anchored_windows(column: pa.Array, window: int) -> tuple[Windows, dict[str, np.ndarray]]:
    """Stretches of windows that follow each other and share an anchor.

    Windows of periodic text that equal one just before them are left out.
    """
    w = Windows(column, window)
    if not len(w.start):
        return w, {k: np.zeros(0, np.int64) for k in ("anchor", "document", "at", "lead", "from", "to")}
    begin, names, longest, reach = compress(w.names, w.document, window)
    order = np.full(len(w.names), _TOP)
    order[begin] = np.minimum(mix(names), _TOP - np.uint64(1))
    lowest = _first_lowest(order, window - longest - 2 * reach + 1)
    anchor = lowest[w.start + reach]
    fresh = np.ones(len(w.start), dtype=bool)
    for lag in range(1, PERIODS + 1):
        fresh[lag:] &= (w.hash[lag:] != w.hash[:-lag]) | (w.document[w.start[lag:]] != w.document[w.start[:-lag]])
    kept = np.flatnonzero(fresh)
    cut = np.concatenate([[True], (np.diff(kept) != 1) | (anchor[kept[1:]] != anchor[kept[:-1]])])
    heads = np.flatnonzero(cut)
    tails = np.append(heads[1:], len(kept)) - 1
    at, bound = w.start[kept[heads]], anchor[kept[heads]]
    around = span_hashes(w.names, bound - reach, bound + longest + reach)
    return w, {"anchor": pair_names(order[bound], around).view(np.int64), "document": w.document[at],
               "at": at - w.rows[w.document[at]], "lead": bound - at, "from": kept[heads], "to": kept[tails] + 1}


def _repeats(rows: pa.Table, hot: np.ndarray) -> pa.RecordBatch:
    """Repeated windows of whole anchor groups, as stretches; for split anchors also what is still open."""
    anchor, key = np.asarray(rows["anchor"]), np.asarray(rows["key"])
    group = np.cumsum(np.concatenate([[0], (anchor[1:] != anchor[:-1]) | (np.asarray(rows["part"])[1:] != np.asarray(rows["part"])[:-1])]))
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    split = np.isin(anchor, hot)
    shared = (np.minimum.reduceat(key, starts) != np.maximum.reduceat(key, starts))[group] | split
    rows, anchor, key, split = rows.filter(pa.array(shared)), anchor[shared], key[shared], split[shared]
    column = rows["windows"].combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    hashes = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].view(np.uint64)
    counts = np.diff(offsets) // 8
    row = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    lead = np.asarray(rows["lead"])[row] - inside
    name = pair_names(anchor.view(np.uint64)[row] + lead.astype(np.uint64), hashes)
    order = np.argsort(name)
    heads = np.flatnonzero(np.concatenate([[True], name[order][1:] != name[order][:-1]])) if len(name) else np.zeros(0, np.int64)
    least = np.zeros(len(name), np.int64)
    if len(name):
        least[order] = np.repeat(np.minimum.reduceat(key[row][order], heads), np.diff(np.append(heads, len(name))))
    repeated = key[row] > least
    at = np.flatnonzero(repeated)
    cut = np.concatenate([[True], (np.diff(at) != 1) | (row[at[1:]] != row[at[:-1]])])[: len(at)]
    first = at[cut]
    n = np.diff(np.append(np.flatnonzero(cut), len(at)))
    left = np.flatnonzero(~repeated & split[row])
    chosen = np.concatenate([first, left])
    return pa.RecordBatch.from_arrays(
        [pa.array(key[row[chosen]]), pa.array(np.asarray(rows["text"])[row[chosen]]), pa.array((np.asarray(rows["at"])[row[chosen]] + inside[chosen]).astype(np.int32)),
         pa.array(np.concatenate([n, np.ones(len(left), np.int64)]).astype(np.int32)),
         pa.array(name.view(np.int64)[chosen], mask=np.arange(len(chosen)) < len(first))],
        names=["key", "text", "at", "n", "open"])


def repeated_windows(documents: DataFrame, window: int, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Stretches of repeated windows: ``key``, ``text`` (a hash), ``at`` (word number) and ``n`` (windows).

    ``documents`` has a long ``key`` and a string ``body``.  Windows of one
    document that follow in the same period are reported once.
    """
    known = documents.where(F.col("key").isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bounded(batches, "body", BATCH_BYTES):
            _, found = anchored_windows(batch.column("body"), window)
            anchors, n = np.unique(found["anchor"], return_counts=True)
            many = n > 1  # an anchor that never comes twice in a batch has few rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(anchors[many], 0), mask=np.append(np.zeros(many.sum(), bool), True)), pa.array(np.append(n[many], n.sum()))], names=["anchor", "n"])

    counts = cut_lineage(known.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where(f"anchor is null or n > {hot_rows}"))
    total = counts.where("anchor is null").first()
    # Each of these holds over HOT_SHARE of all rows, so there are at most 1 / HOT_SHARE.
    limit = max(hot_rows, HOT_SHARE * total.n) if total else 0
    heavy = {r.anchor: -(-r.n // int(limit)) for r in counts.where(F.col("anchor").isNotNull() & (F.col("n") > limit)).collect()}
    hot = np.array(sorted(heavy), dtype=np.int64)
    parts = np.array([heavy[a] for a in hot.tolist()] + [1], dtype=np.uint64)

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bounded(batches, "body", BATCH_BYTES):
            w, found = anchored_windows(batch.column("body"), window)
            key = np.asarray(batch.column("key"))[found["document"]]
            place = np.searchsorted(hot, found["anchor"])
            if len(hot):
                place = np.where(hot[np.minimum(place, len(hot) - 1)] == found["anchor"], place, len(hot))
            sizes = 8 * (found["to"] - found["from"])
            ends = np.concatenate([[0], np.cumsum(sizes)])
            kept = np.repeat(found["from"] - ends[:-1] // 8, sizes // 8) + np.arange(ends[-1] // 8)
            flat = pa.py_buffer(w.hash[kept].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["anchor"]), pa.array((mix(key.view(np.uint64)) % parts[place]).astype(np.int32)), pa.array(key), pa.array(w.text[found["document"]].astype(np.int32)),
                 pa.array(found["at"].astype(np.int32)), pa.array(found["lead"].astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), flat])],
                names=["anchor", "part", "key", "text", "at", "lead", "windows"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last group of a batch may go on in the next
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, part = np.asarray(batch.column("anchor")), np.asarray(batch.column("part"))
            last = int(np.flatnonzero((anchor != anchor[-1]) | (part != part[-1]))[-1]) + 1 if (anchor[0], part[0]) != (anchor[-1], part[-1]) else 0
            if last or (held and (held[-1]["anchor"][0].as_py(), held[-1]["part"][0].as_py()) != (anchor[0], part[0])):
                yield _repeats(pa.Table.from_batches([*held, batch.slice(0, last)]), hot)
                held = []
            held.append(batch.slice(last))
        if held:
            yield _repeats(pa.Table.from_batches(held), hot)

    rows = known.mapInArrow(anchored, "anchor long, part int, key long, text int, at int, lead int, windows binary")
    found = rows.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(compare, "key long, text int, at int, n int, open long")
    if not len(hot):
        return found.drop("open")
    # What the parts of a split anchor left open is settled between them: a few rows for each window.
    found = cut_lineage(found)
    open_ = found.where("open is not null")
    least = open_.groupBy("open").agg(F.min("key").alias("least"))
    return found.where("open is null").drop("open").unionByName(open_.join(least, "open").where("key > least").drop("open", "least"))


def remove_repeats(documents: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text", hot_rows: int = HOT_ROWS,
                   whole: bool = False) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``text`` without repeated passages, for every row.

    A word goes if a window of ``window`` words that covers it also occurs in
    a row with a smaller key.  Windows are judged on the given texts, not on
    what is left.  Kept words keep the white space after them; a text that
    loses nothing stays as it is.  Of rows with equal texts the one with the
    smallest key keeps its text.  Rows that share a key are not compared with
    each other.  A row with a null key is neither changed nor compared; a null
    text has no words and stays null.  With ``whole`` the result also has
    ``row``, all other columns; otherwise they are not read.
    """
    rows = documents.select(documents[key].cast("long").alias("key"), documents[text].alias("body"), *[rest_of(documents, text)] * whole)
    stretches = repeated_windows(rows.select("key", "body"), window, hot_rows).groupBy("key").agg(F.collect_list(F.struct("text", "at", "n")).alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bounded(batches, "body", BATCH_BYTES):
            w = Windows(batch.column("body"), window)
            removed, texts = np.zeros(batch.num_rows, np.int64), batch.column("body").to_pylist()
            repeats = batch.column("repeats")
            bounds = np.searchsorted(w.start, w.rows)
            for row in np.flatnonzero(np.asarray(repeats.is_valid())):
                own = w.hash[bounds[row] : bounds[row + 1]]
                flags = np.zeros(len(own) + 1, np.int64)
                for r in repeats[row].as_py():
                    if r["text"] == w.text[row]:
                        flags[r["at"]] += 1
                        flags[r["at"] + r["n"]] -= 1
                flagged = np.cumsum(flags)[:-1] > 0
                flagged |= np.isin(own, own[flagged])  # periodic windows are reported once
                cover = np.zeros(w.rows[row + 1] - w.rows[row] + 1, np.int64)
                at = np.flatnonzero(flagged)
                cover[at] += 1
                np.add.at(cover, at + window, -1)
                kept = np.cumsum(cover)[:-1] == 0
                removed[row] = len(kept) - kept.sum()
                if removed[row]:
                    first = w.first[w.rows[row] : w.rows[row + 1]]
                    ends = np.append(first[1:], w.offsets[row + 1])
                    texts[row] = w.data[first[0] : ends[-1]][np.repeat(kept, ends - first)].tobytes().decode()
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.diff(w.rows)), pa.array(removed), pa.array(texts, pa.string()), *([batch.column("row")] if whole else [])],
                names=out.fieldNames())

    out = StructType().add(key, "long").add("n_words", "long").add("n_removed", "long").add(text, "string")
    if whole:
        out = out.add(rows.schema["row"])
    return rows.join(stretches, "key", "left").mapInArrow(cut, out)
