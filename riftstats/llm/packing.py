"""Sharding as vector bin packing.

Texts are gathered into a fixed number of bundles, equal texts together.
Every bundle has a size in bytes, words and rows.  Bundles are placed one at
a time, the largest first, each into the shard where the dot product of its
size and the shard's residual capacity is highest.  Only the bundles' sizes
reach the driver, and there are as many of them for a small table as for a
large one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftstats.sources.store import cut_lineage

BUNDLES = 4096
#: Parts of a bundle that are numbered on their own.
CELLS = 32
_SIZES = ["size", "words", "rows"]


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; ``sizes`` has a row for each item and a column for each measure."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1)
    residual = np.full((shards, sizes.shape[1]), 1 / shards)
    chosen = np.zeros(len(sizes), dtype=np.int64)
    for item in np.lexsort((np.arange(len(sizes)), -share.max(axis=1))):
        chosen[item] = np.argmax(residual @ share[item])
        residual[chosen[item]] -= share[item]
    return chosen


def pack_shards(documents: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus 1.  Slots number a shard's rows
    from 0 without gaps.  Rows with equal texts share a shard, unless they do
    not fit in one, holding more than its share of all bytes, words or rows: then
    they are dealt out by key.  A null text counts as empty; null and repeated keys
    are kept; other columns are not read.
    """
    body = F.coalesce(documents[text], F.lit(""))
    rows = cut_lineage(documents.select(
        documents[key].alias("key"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.regexp_count(body, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"), F.lit(1).cast("long").alias("rows"),
        F.xxhash64(body, F.octet_length(body)).alias("group"), F.xxhash64(documents[key].cast("string")).alias("deal")))
    total = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _SIZES]).first()
    # Fewer groups than shards can pass this for each of the three measures.
    large = F.lit(False)
    for c in _SIZES:
        large = large | (F.sum(c) > total[c] / shards)
    groups = [r.group for r in rows.groupBy("group").agg(large.alias("large")).where("large").select("group").collect()]
    bundle = F.pmod(F.when(F.col("group").isin(groups), F.xxhash64("group", "deal")).otherwise(F.col("group")), F.lit(BUNDLES))
    rows = rows.withColumn("bundle", bundle.cast("int")).withColumn("cell", F.pmod("deal", F.lit(CELLS)).cast("int"))
    cells = rows.groupBy("bundle", "cell").agg(*[F.sum(c).alias(c) for c in _SIZES]).toPandas().sort_values(["bundle", "cell"], ignore_index=True)
    sizes = cells.groupby("bundle")[_SIZES].sum()
    cells["shard"] = cells["bundle"].map(dict(zip(sizes.index, place(sizes.to_numpy(dtype=float), shards), strict=True))).astype("int64")
    cells["offset"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    places = documents.sparkSession.createDataFrame(
        cells[["bundle", "cell", "shard", "offset"]].astype("int64").values.tolist(), "bundle int, cell int, shard int, offset long")
    inside = Window.partitionBy("bundle", "cell").orderBy("key", "size", "text_crc32")
    # BUNDLES * CELLS rows at most.
    placed = rows.withColumn("position", F.row_number().over(inside)).join(F.broadcast(places), ["bundle", "cell"])
    return placed.select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("offset") + F.col("position") - 1).alias("slot"))
