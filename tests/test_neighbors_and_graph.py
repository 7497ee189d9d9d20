"""Exact neighbours against brute force; ratings against plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from riftstats.operators.graph import elo_ratings, random_walk_scores
from riftstats.operators.neighbors import nearest_neighbors


def brute_force(points, k):
    out = []
    for g, name, v in points:
        others = []
        for g2, name2, v2 in points:
            if g2 == g and name2 != name:
                d = math.sqrt(sum((a - b) * (a - b) for a, b in zip(v, v2)))
                others.append((d, name2))
        others.sort()
        out += [(g, name, rank + 1, o, d) for rank, (d, o) in enumerate(others[:k])]
    return out


def test_nearest_neighbors_exact(spark):
    rng = random.Random(3)
    points = []
    for g in ("s1", "s2", "tiny"):
        n = 3 if g == "tiny" else 60
        for i in range(n):
            v = [rng.gauss(0, 1) for _ in range(8)]
            if i % 10 == 0:
                v = [x * 6 for x in v]  # far-out points need the coarser levels
            points.append((g, f"p{i:02d}", v))
    points.append(("s1", "dup", list(points[1][2])))  # an exact tie
    df = spark.createDataFrame(points, "g string, name string, z array<double>")
    got = nearest_neighbors(df, ["g"], "name", "z", 5).collect()
    got = sorted((r.g, r.name, r.rank, r.other, round(r.distance, 9)) for r in got)
    want = sorted((g, n, rk, o, round(d, 9)) for g, n, rk, o, d in brute_force(points, 5))
    assert got == want


def test_neighbors_over_many_blocks(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(1500, 8)), 1)
    vectors[:, 3] = 0  # a coordinate that splits nothing
    names = [f"p{i:04d}" for i in range(len(vectors))]
    df = spark.createDataFrame([("s", n, v.tolist()) for n, v in zip(names, vectors)], "g string, name string, z array<double>")
    got = {(r.name, r["rank"]): (r.other, round(r.distance, 9)) for r in nearest_neighbors(df, ["g"], "name", "z", 5).collect()}
    want = {}
    for i, v in enumerate(vectors):
        far = np.round(np.sqrt(((vectors - v) ** 2).sum(axis=1)), 9)
        far[i] = np.inf
        for rank, j in enumerate(np.lexsort((np.arange(len(far)), far))[:5]):
            want[names[i], rank + 1] = far[j]
    assert {key: distance for key, (_, distance) in got.items()} == want


def test_identical_profiles_are_one_point(spark):
    same = [("s", f"p{i:05d}", [0.0, -0.0, 1.0]) for i in range(5000)]
    df = spark.createDataFrame([*same, ("s", "z", [1.0, 0.0, 1.0])], "g string, name string, z array<double>")
    got = nearest_neighbors(df, ["g"], "name", "z", 2)
    assert got.count() == 2 * 5001
    rows = {(r.name, r["rank"]): (r.other, r.distance) for r in got.where("name in ('p00000', 'p00001', 'p04000', 'z')").collect()}
    assert rows == {("p00000", 1): ("p00001", 0.0), ("p00000", 2): ("p00002", 0.0), ("p00001", 1): ("p00000", 0.0), ("p00001", 2): ("p00002", 0.0),
                    ("p04000", 1): ("p00000", 0.0), ("p04000", 2): ("p00001", 0.0), ("z", 1): ("p00000", 1.0), ("z", 2): ("p00001", 1.0)}


def python_elo(series):
    rating, played = {}, {}
    for _, winner, loser in sorted(series):
        ra, rb = rating.get(winner, 1500.0), rating.get(loser, 1500.0)
        e = 1 / (1 + 10 ** ((rb - ra) / 400))
        rating[winner], rating[loser] = ra + 32 * (1 - e), rb - 32 * (1 - e)
        played[winner] = played.get(winner, 0) + 1
        played[loser] = played.get(loser, 0) + 1
    return rating, played


def decided(spark, series):
    rows = [(w, l, f"2024-01-{d:02d}", f"u{i}", "t", f"m{i}") for i, (d, w, l) in enumerate(series)]
    return spark.createDataFrame(rows, "winner string, loser string, date string, match_url string, "
                                       "tournament_name string, match_name string").withColumn("date", F.col("date").cast("date"))


SERIES = [(1, "A", "B"), (2, "B", "C"), (3, "A", "C"), (4, "C", "A"), (5, "X", "Y"), (6, "Y", "X"), (7, "A", "B")]


def test_elo_matches_sequential_replay(spark):
    rating, played = python_elo(SERIES)
    got = {r.team: (round(r.rating, 9), r.series) for r in elo_ratings(decided(spark, SERIES)).collect()}
    assert got == {t: (round(rating[t], 9), played[t]) for t in rating}


def test_elo_carries_ratings_over_months(spark):
    months = decided(spark, SERIES).withColumn("date", F.expr("CASE WHEN day(date) = 7 THEN NULL ELSE add_months(date, day(date) DIV 3) END"))
    rating, played = python_elo(SERIES)
    got = {r.team: (round(r.rating, 9), r.series) for r in elo_ratings(months).collect()}
    assert got == {t: (round(rating[t], 9), played[t]) for t in rating}


def test_random_walk_matches_power_iteration(spark):
    teams = sorted({t for _, w, l in SERIES for t in (w, l)})
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for _, winner, loser in SERIES:
        w[idx[loser], idx[winner]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        flow = np.array([sum(r[u] * w[u, v] / out[u] for u in range(n) if out[u] > 0) for v in range(n)])
        dangling = sum(r[u] for u in range(n) if out[u] == 0)
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {row.team: row.score for row in random_walk_scores(decided(spark, SERIES)).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for t in teams:
        assert abs(got[t] - r[idx[t]]) < 1e-9


def test_a_block_gives_only_the_nearest_of_each_point(spark):
    from riftstats.operators.neighbors import nearest_in_block

    points = [("s", "", f"p{i:03d}", [float(i // 2), 0.0], [f"p{i:03d}"]) for i in range(200)]
    placed = spark.createDataFrame(points, "sheet string, block string, point string, v array<double>, ids array<string>")
    found = nearest_in_block(placed, ["sheet"], 3).collect()
    assert len(found) == 600
    # Equal distances go by id.
    assert [(r.other, r.distance) for r in found if r.point == "p100"] == [("p100", 0.0), ("p101", 0.0), ("p098", 1.0)]
