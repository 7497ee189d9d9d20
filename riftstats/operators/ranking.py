"""Ranks and short rolling windows that stay exact when one group is huge.

A window partitioned by a key sends each group to one task; a group holding
a third of all rows would then run alone.  ``global_rank`` numbers rows
within groups without that:

1. range-partition the rows by (group, order), so a large group spans many
   consecutive partitions;
2. number the rows of each group inside each partition;
3. add, per (partition, group), the count of the group's rows in earlier
   partitions (a table of at most partitions x groups rows).

``rolling_sums`` turns a window of the current row and the ``n`` before it
into an equi-join: every row contributes to the ranks ``rank .. rank + n`` of
its group, and sums are grouped by (group, target rank), a key that spreads
any large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftstats.sources.store import cut_lineage


def global_rank(df: DataFrame, group: list[str], order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row within its group by ``order``.

    ``order`` must be unique within a group for the rank to be stable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group]
    order_names = [f"_o{i}" for i in range(len(order))]
    prepared = df.select("*", *[o.alias(a) for o, a in zip(order, order_names)])
    ranged = prepared.repartitionByRange(n, *keys, *[F.col(a) for a in order_names])
    local = Window.partitionBy("_pid", *group).orderBy(*order_names)
    numbered = cut_lineage(ranged.withColumn("_pid", F.spark_partition_id())
                           .withColumn("_local", F.row_number().over(local)))
    counts = numbered.groupBy("_pid", *group).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    renamed = {c: f"_k_{i}" for i, c in enumerate(["_pid", *group])}
    offsets = counts.select(*[F.col(c).alias(a) for c, a in renamed.items()],
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    on = None
    for c, a in renamed.items():
        part = F.col(c).eqNullSafe(F.col(a))
        on = part if on is None else on & part
    joined = numbered.join(offsets, on)
    return joined.select(*df.columns, (F.col("_off") + F.col("_local")).cast("long").alias(name))


def rolling_sums(ranked: DataFrame, group: list[str], rank: str, values: list[str], previous: int) -> DataFrame:
    """Sums of ``values`` and the row count over each row and the ``previous`` rows before it.

    ``ranked`` must carry a 1-based ``rank`` within ``group``.  Returns
    ``group..., rank, n`` and ``sum_<value>`` for each value.
    """
    spread = ranked.select(*group, *values, rank, F.explode(F.sequence(F.lit(0), F.lit(previous))).alias("_k"))
    spread = spread.select(*group, *values, (F.col(rank) + F.col("_k")).alias(rank))
    return spread.groupBy(*group, rank).agg(
        F.count("*").alias("n"), *[F.sum(v).alias(f"sum_{v}") for v in values]
    )
