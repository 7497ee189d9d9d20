"""Distributed ranks and rolling sums equal plain windows, with one group holding most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from riftstats.operators.ranking import global_rank, rolling_sums


def test_rank_and_rolling_sums_with_a_hot_group(spark):
    rows = [("hot" if i % 10 else f"g{i % 7}", i, (i * 37) % 11) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    ranked = global_rank(df, ["g"], [F.col("t")], "rank", partitions=16)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("t")).cast("long"))
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, want.collect()))

    sums = rolling_sums(ranked, ["g"], "rank", ["v"], 4).join(ranked.select("g", "rank"), ["g", "rank"])
    w = Window.partitionBy("g").orderBy("t").rowsBetween(-4, 0)
    plain = want.select("g", "rank", F.count("*").over(w).alias("n"), F.sum("v").over(w).alias("sum_v"))
    assert sorted(map(tuple, sums.select("g", "rank", "n", "sum_v").collect())) == \
        sorted(map(tuple, plain.collect()))
