"""Fill-in-the-middle training texts: prefix, middle and suffix in a new order.

Cuts are numbers of characters, while texts are UTF-8 bytes.  A rank index over
each batch turns one into the other: straight segments are fitted to the byte
offsets of all characters so that no offset lies further than ``MAX_ERROR``
from its segment, and each character keeps that distance in one byte.  A cut is
predicted from its segment and put right by the stored distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftstats.llm.arrow_text import byte_bounded, flat_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BATCH_BYTES = 4 << 20
#: Largest distance of a character's offset from its segment; it fits in one signed byte.
MAX_ERROR = 127
#: Segments are fitted to the characters of so many bytes at a time.
FIT_BYTES = 1 << 20


def _on_line(base: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return base + np.rint(slope * steps).astype(np.int64)


class RankIndex:
    """Byte offset of the n-th character of ``data``, for any n."""

    def __init__(self, data: np.ndarray, max_error: int = MAX_ERROR):
        fitted, self.length, self.size = [], 0, len(data)
        for start in range(0, len(data), FIT_BYTES):
            offsets = np.flatnonzero((data[start : start + FIT_BYTES] & 0xC0) != 0x80) + start
            if len(offsets):
                fitted.append(self._fit(offsets, max_error))
                self.length += len(offsets)
        self.first, self.base, self.slope, self.error = (
            [np.concatenate(part) for part in zip(*fitted, strict=True)] if fitted else [np.zeros(0)] * 4)

    def _fit(self, offsets: np.ndarray, max_error: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Halve segments until every offset is near enough to the line between its segment's ends."""
        first = np.zeros(1, dtype=np.int64)
        while True:
            sizes = np.diff(np.append(first, len(offsets)))
            base = offsets[first]
            slope = (offsets[first + sizes - 1] - base) / np.maximum(sizes - 1, 1)
            steps = np.arange(len(offsets)) - np.repeat(first, sizes)
            error = offsets - _on_line(np.repeat(base, sizes), np.repeat(slope, sizes), steps)
            far = np.maximum.reduceat(np.abs(error), first) > max_error
            if not far.any():
                return first + self.length, base, slope, error.astype(np.int8)
            first = np.sort(np.concatenate([first, (first + sizes // 2)[far]]))

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Byte offsets of the characters ``ranks``; the rank after the last one gives the end."""
        inside = ranks < self.length
        known, out = ranks[inside], np.full(len(ranks), self.size, dtype=np.int64)
        segment = np.searchsorted(self.first, known, side="right") - 1
        out[inside] = _on_line(self.base[segment], self.slope[segment], known - self.first[segment]) + self.error[known]
        return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each text after the smaller and the larger of two numbers of characters."""
    for batch in byte_bounded(batches, "text", BATCH_BYTES):
        data, offsets = flat_bytes(batch.column("text"))
        starts = (data & 0xC0) != 0x80
        n = np.array([np.count_nonzero(starts[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], dtype=np.int64)
        one, other = (np.asarray(batch.column(c)) % (n + 1) for c in ("one", "other"))
        low, high = np.minimum(one, other), np.maximum(one, other)
        index, before = RankIndex(data), np.cumsum(n) - n
        cuts = zip(offsets[:-1], index.offsets(before + low), index.offsets(before + high), offsets[1:], strict=True)
        raw = data.tobytes()
        parts = [(raw[a:b], raw[b:c], raw[c:d]) for a, b, c, d in cuts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(n), batch.column("form"), pa.array(low), pa.array(high - low),
             *(pa.array([p[i] for p in parts], pa.binary()).cast(pa.string()) for i in range(3))],
            names=["key", "n", "form", "prefix_chars", "middle_chars", "prefix", "middle", "suffix"])


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``key``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) for ``suffix_first`` percent of the cut texts, or ``plain`` for
    ``plain`` percent of all: the text as it is.  Texts that are empty or hold
    one of the three marks stay plain too, so that every output can be turned
    back (``restore_text``).  Form and cuts depend on ``seed`` and the key
    alone; rows with equal keys share them, and a null key counts as an empty
    one.  A null text counts as empty.  Other columns are not read.
    """
    body = F.coalesce(documents[text], F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(documents[key].cast("string"), F.lit(""))), 256)
    rows = documents.select(documents[key].alias("key"), body.alias("text"), digest.alias("digest"))
    one, other, plainness, order = (F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (F.when((F.col("text") == "") | marked | (plainness % 100 >= 100 - plain), "plain")
            .when(order % 100 < suffix_first, "spm").otherwise("psm"))
    kind = dict(documents.dtypes)[key]
    cut = rows.select("key", "text", form.alias("form"), one.alias("one"), other.alias("other")).mapInArrow(
        _cut, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, prefix string, middle string, suffix string")
    output = (F.when(F.col("form") == "plain", F.concat("prefix", "middle", "suffix"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .otherwise(F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle")))
    parted = F.col("form") != "plain"
    return cut.select(F.col("key").alias(key), "n", "form", F.when(parted, F.col("prefix_chars")).alias("prefix_chars"),
                      F.when(parted, F.col("middle_chars")).alias("middle_chars"), output.alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))
