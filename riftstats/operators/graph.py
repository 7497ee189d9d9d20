"""Team ratings over the graph of decided series.

* ``elo_ratings``: Elo is sequential by nature (each series moves the
  ratings the next one starts from), so months are replayed one after the
  other and the ratings between them are a table.  Within a month, each
  connected set of teams is replayed in order in its own ``applyInPandas``
  group.
* ``random_walk_scores``: a damped random walk (PageRank) over the
  loser -> winner graph, by power iteration with joins and aggregates.  The
  lineage is cut with reliable checkpoints every few iterations.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftstats.sources.store import cut_lineage

# Tasks receive this module's code by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELO_START = 1500.0
ELO_K = 32.0
ELO_SCALE = 400.0
DAMPING = 0.85


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``node, component``: the smallest node reachable from each node (undirected).

    Each round merges every node into its smallest neighbour, and that into
    its own, and keeps only the edges between different groups, so the graph
    at least halves until none is left.  Edges with a null end are ignored.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    links = cut_lineage(pairs.select(*ordered).distinct())
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node"))
    links = links.where("a <> b")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("child"), F.least("a", "b").alias("parent")))
        while True:  # follow each chain of parents to its end, twice as far each time
            ends = parents.select(F.col("child").alias("parent"), F.col("parent").alias("end"))
            jumped = cut_lineage(parents.join(ends, "parent").select("child", F.col("end").alias("parent")))
            settled = jumped.join(parents, ["child", "parent"], "left_anti").isEmpty()
            parents = jumped
            if settled:
                break
        labels = cut_lineage(labels.join(parents, F.col("component") == F.col("child"), "left").select(
            "node", F.coalesce("parent", "component").alias("component")))
        for end in ("a", "b"):
            links = links.join(parents, F.col(end) == F.col("child")).withColumn(end, F.col("parent")).select("a", "b")
        links = cut_lineage(links.where("a <> b").select(*ordered).distinct())
    return labels


def _replay_elo(series: pd.DataFrame) -> pd.DataFrame:
    """Ratings after some series, from those that ``winner_rating`` and ``loser_rating`` give before them."""
    series = series.sort_values(["date", "match_url", "tournament_name", "match_name"], kind="mergesort")
    rating = dict(zip(series["winner"], series["winner_rating"])) | dict(zip(series["loser"], series["loser_rating"]))
    for winner, loser in zip(series["winner"], series["loser"]):
        expected = 1.0 / (1.0 + 10.0 ** ((rating[loser] - rating[winner]) / ELO_SCALE))
        delta = ELO_K * (1.0 - expected)
        rating[winner] += delta
        rating[loser] -= delta
    played = pd.concat([series["winner"], series["loser"]]).value_counts()
    return pd.DataFrame({"team": list(rating), "after": list(rating.values()), "more": [played[t] for t in rating]})


def elo_ratings(decided: DataFrame) -> DataFrame:
    """``team, rating, series`` from decided series (``winner, loser, date, match_url, tournament_name, match_name``).

    Series without a date come last.
    """
    spark = decided.sparkSession
    dated = decided.withColumn("month", F.coalesce(F.trunc("date", "month"), F.lit("9999-12-01").cast("date")))
    # A node is a team in one month, so one search finds the connected sets of every month.
    ends = dated.select(*[F.struct("month", F.col(side).alias("team")).alias(side) for side in ("winner", "loser")])
    sets = connected_components(ends, "winner", "loser").select("node.month", F.col("node.team").alias("winner"), F.col("component.team").alias("connected"))
    series = cut_lineage(dated.join(sets, ["month", "winner"]))
    ratings = spark.createDataFrame([], "team string, rating double, series long")
    for (month,) in series.select("month").distinct().orderBy("month").collect():
        current = series.where(F.col("month") == F.lit(month))
        for side in ("winner", "loser"):
            before = ratings.select(F.col("team").alias(side), F.col("rating").alias(f"{side}_rating"))
            current = current.join(before, side, "left").fillna(ELO_START, [f"{side}_rating"])
        moved = current.groupBy("connected").applyInPandas(_replay_elo, "team string, after double, more long")
        ratings = cut_lineage(ratings.join(moved, "team", "full").select(
            "team", F.coalesce("after", "rating").alias("rating"), (F.coalesce("series", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("series")))
    return ratings


def random_walk_scores(decided: DataFrame, tolerance: float = 1e-12, check_every: int = 10) -> DataFrame:
    """``team, score``: stationary scores of the damped walk from loser to winner.

    Edge weight is the number of series ``loser`` lost to ``winner``; teams
    without losses spread their score evenly over all teams.  That share is
    the same for every team, so the walk runs without it and the scores are
    scaled to sum to 1 at the end.  Each step joins the edges to the scores;
    every ``check_every`` steps the scores are checkpointed and compared with
    the previous checkpoint, until they stay as they are.
    """
    spark = decided.sparkSession
    edges = decided.groupBy(F.col("loser").alias("src"), F.col("winner").alias("dst")).agg(
        F.count("*").cast("double").alias("w"))
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    teams = edges.select(F.col("src").alias("team")).unionByName(edges.select(F.col("dst").alias("team"))).distinct()
    walk = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    # A zero-weight self edge keeps every team in each step's output.
    keep = teams.select(F.col("team").alias("src"), F.col("team").alias("dst"), F.lit(0.0).alias("p"))
    steps = cut_lineage(walk.unionByName(keep))
    n = teams.count()
    if n == 0:
        return spark.createDataFrame([], "team string, score double")
    scores = before = cut_lineage(teams.select("team", F.lit(1.0 / n).alias("score")))
    while True:
        for _ in range(check_every):
            scores = steps.join(scores.withColumnRenamed("team", "src"), "src").groupBy("dst").agg(
                (F.lit((1 - DAMPING) / n) + DAMPING * F.sum(F.col("p") * F.col("score"))).alias("score")
            ).withColumnRenamed("dst", "team")
        scores = cut_lineage(scores)
        total, moved = scores.join(before.withColumnRenamed("score", "_old"), "team").agg(
            F.sum("score"), F.sum(F.abs(F.col("score") - F.col("_old")))).first()
        if moved <= tolerance * total:
            return scores.select("team", (F.col("score") / total).alias("score"))
        before = scores
