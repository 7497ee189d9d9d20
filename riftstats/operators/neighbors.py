"""Exact k nearest neighbours within groups, without comparing all pairs.

Equal vectors count as one point that carries its lowest ids.  Each group's
points are split at medians, along the coordinate that varies most, until no
block holds more than ``BLOCK_POINTS``.

1. Each point is compared with its own block, one block at a time, and only
   its nearest few there are kept: no sort ever sees all pairs of a block.  The distance of its last
   neighbour there bounds how far away a nearer one can be.
2. Each point is then compared with the other blocks whose bounding box lies
   within that distance, and with no others.

A box is never farther than the points in it, in floating point as well,
because both distances add the same coordinates in the same order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riftstats.sources.store import cut_lineage

#: Distinct points in a block at most.
BLOCK_POINTS = 256


def _length(gaps: list[Column]) -> Column:
    total = F.lit(0.0)
    for gap in gaps:
        total = total + gap * gap
    return F.sqrt(total)


def _apart(low: str, high: str, other_low: str, other_high: str, dims: int) -> Column:
    """The distance between two boxes; a point is a box without extent."""
    return _length([F.greatest(F.col(low)[i] - F.col(other_high)[i], F.col(other_low)[i] - F.col(high)[i], F.lit(0.0)) for i in range(dims)])


def split_blocks(points: DataFrame, group: list[str], dims: int) -> DataFrame:
    """``points`` (distinct vectors ``v`` of each group) with the ``block`` of each."""
    placed = points.withColumn("block", F.lit(""))
    axes = range(dims)
    while True:
        extent = F.array(*[F.struct(F.var_pop(F.col("v")[i]).alias("spread"), F.lit(i).alias("axis"), F.max(F.col("v")[i]).alias("top"),
                                    F.percentile_approx(F.col("v")[i], 0.5).alias("middle")) for i in axes])
        cuts = cut_lineage(placed.groupBy(*group, "block").agg(F.count("*").alias("n"), F.array_max(extent).alias("cut")).where(F.col("n") > BLOCK_POINTS))
        if cuts.isEmpty():
            return placed
        # Vectors differ, so both sides of a cut hold some.
        at = F.element_at("v", F.col("cut.axis") + 1)
        right = F.when(F.col("cut.middle") < F.col("cut.top"), at > F.col("cut.middle")).otherwise(at >= F.col("cut.top"))
        placed = cut_lineage(placed.join(cuts.drop("n"), [*group, "block"], "left").withColumn(
            "block", F.when(F.col("cut").isNull(), F.col("block")).otherwise(F.concat("block", F.when(right, "1").otherwise("0")))).drop("cut"))


def nearest_in_block(placed: DataFrame, group: list[str], k: int) -> DataFrame:
    """Each point of ``placed`` with its ``k`` nearest members of the same block, itself included, as ``distance, other``."""
    kept = [*group, "block", "point", "v"]
    schema = StructType([*[placed.schema[c] for c in kept], StructField("distance", DoubleType()),
                         StructField("other", placed.schema["ids"].dataType.elementType)])

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(block["v"])
        total = np.zeros((len(block), len(block)))
        for x in vectors.T:
            gap = x[:, None] - x[None, :]
            total = total + gap * gap
        members = sorted((member, i) for i, ids in enumerate(block["ids"]) for member in ids)
        distance = np.sqrt(total)[:, [i for _, i in members]]
        # Members are in order of their ids, and a stable sort keeps that order among equal distances.
        order = np.argsort(distance, axis=1, kind="stable")[:, :k]
        found = block[kept].loc[block.index.repeat(order.shape[1])].reset_index(drop=True)
        return found.assign(distance=np.take_along_axis(distance, order, axis=1).ravel(), other=[members[i][0] for i in order.ravel()])

    return placed.groupBy(*group, "block").applyInPandas(compare, schema)


def _nearest(pairs: DataFrame, group: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*group, "point").orderBy("distance", "other")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbors(points: DataFrame, group: list[str], id_col: str, vec_col: str, k: int) -> DataFrame:
    """``group..., <id_col>, rank, other, distance`` for the ``k`` nearest others of each point.

    Vectors have the same length and finite components.  Distance is
    Euclidean; ties are broken by the other point's id.  Groups with fewer
    than ``k + 1`` points give fewer rows.
    """
    # Adding 0.0 turns a negative zero into zero, which it equals.
    members = points.select(*group, F.col(id_col).alias("id"), F.transform(vec_col, lambda x: x + F.lit(0.0)).alias("v"))
    # A point is named by the lowest id of its vector.  The lowest k + 1 ids are enough: one of them may be the asking one.
    same = Window.partitionBy(*group, "v").orderBy("id")
    members = cut_lineage(members.withColumn("place", F.row_number().over(same)).withColumn("point", F.first("id").over(same)))
    first = members.select(F.size("v")).first()
    dims = first[0] if first else 1
    distinct = members.where(F.col("place") <= k + 1).groupBy(*group, "point").agg(F.first("v").alias("v"), F.collect_list("id").alias("ids"))
    placed = split_blocks(cut_lineage(distinct), group, dims)
    targets = placed.select(*group, "block", F.col("v").alias("w"), "ids")

    def compared(probes: DataFrame) -> DataFrame:
        distance = _length([F.col("v")[i] - F.col("w")[i] for i in range(dims)])
        return probes.join(targets, [*group, "block"]).select(*probes.columns, "ids", distance.alias("distance"))

    own = cut_lineage(nearest_in_block(placed, group, k + 1))
    reach = own.groupBy(*group, "block", "point").agg(F.first("v").alias("v"), F.when(F.count("*") > k, F.max("distance")).otherwise(F.lit(float("inf"))).alias("reach"))

    low, high = (F.array(*[pick(F.col("v")[i]) for i in range(dims)]) for pick in (F.min, F.max))
    boxes = cut_lineage(reach.groupBy(*group, "block").agg(F.max("reach").alias("reach"), low.alias("low"), high.alias("high")))
    others = boxes.select(*group, F.col("block").alias("near"), F.col("low").alias("near_low"), F.col("high").alias("near_high"))
    close = boxes.join(others, group).where((F.col("block") != F.col("near")) & (_apart("low", "high", "near_low", "near_high", dims) <= F.col("reach")))
    probes = reach.join(close.drop("reach", "low", "high"), [*group, "block"]).where(_apart("v", "v", "near_low", "near_high", dims) <= F.col("reach"))
    further = compared(probes.select(*group, F.col("near").alias("block"), "point", "v", "reach")).where(F.col("distance") <= F.col("reach"))

    columns = [*group, "point", "distance", "other"]
    found = _nearest(own.select(*columns).unionByName(further.withColumn("other", F.explode("ids")).select(*columns)), group, k + 1)
    nearest = found.groupBy(*group, "point").agg(F.sort_array(F.collect_list(F.struct("distance", "other"))).alias("nearest"))
    rest = F.slice(F.filter("nearest", lambda x: x["other"] != F.col("id")), 1, k)
    ranked = members.join(nearest, [*group, "point"]).select(*group, "id", F.posexplode(rest).alias("at", "found"))
    return ranked.select(*group, F.col("id").alias(id_col), (F.col("at") + 1).cast("int").alias("rank"), "found.other", "found.distance")
