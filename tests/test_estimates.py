"""Jobs without reference SQL, checked against exact answers and quality bounds on the tables."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from riftstats.plans import players, reports
from riftstats.plans import state as ST


def test_distinct_player_estimates(spark, sf001):
    got = {r.champion: r.players for r in reports.approx_champion_players(spark, sf001).collect()}
    lines = ST.staged_player_games(spark, sf001)
    exact = {r.champion: r.n for r in lines.groupBy("champion").agg(F.count_distinct("player_name").alias("n")).collect()}
    assert set(got) == set(exact)
    for champion, n in exact.items():
        if n < 100:
            assert got[champion] == n
        else:
            assert abs(got[champion] - n) <= 0.05 * n


def test_kill_quantiles_are_within_rank_bounds(spark, sf001):
    got = {r.p: r.kills for r in reports.approx_game_kill_quantiles(spark, sf001).collect()}
    sides = ST.staged_team_games(spark, sf001)
    totals = sorted(r.t for r in sides.groupBy("game_url").agg(F.coalesce(F.sum("kills"), F.lit(0)).alias("t")).collect())
    n = len(totals)
    for p, kills in got.items():
        ranks = [i + 1 for i, v in enumerate(totals) if v == kills]
        assert ranks, p
        assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_similarity_against_brute_force(spark, sf001):
    profiles = players.radar_profiles(ST.staged_players(spark, sf001)).collect()
    by_sheet = {}
    for r in profiles:
        by_sheet.setdefault((r.season, r.split), []).append((r.name, r.z))
    want = set()
    for (season, split), pts in by_sheet.items():
        for name, z in pts:
            others = sorted((math.sqrt(sum((a - b) ** 2 for a, b in zip(z, z2))), o) for o, z2 in pts if o != name)
            for rank, (d, o) in enumerate(others[:5], start=1):
                want.add((season, split, name, rank, o, round(d, 9)))
    got = {(r.season, r.split, r.name, r.rank, r.other, round(r.distance, 9))
           for r in players.player_similarity(spark, sf001).collect()}
    assert got == want


def test_win_model_quality(spark, sf001):
    scored = reports.win_probability_model(spark, sf001)
    labels = ST.staged_team_games(spark, sf001).select(
        "game_url", "team", (F.col("result") == "WIN").cast("double").alias("label"))
    joined = scored.join(labels, ["game_url", "team"])
    assert joined.count() > 0
    assert joined.filter((F.col("p_win") < 0) | (F.col("p_win") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_win", labelCol="label").evaluate(joined)
    assert auc >= 0.9


def test_role_clusters_name_five_roles(spark, sf001):
    rows = reports.player_role_clusters(spark, sf001).collect()
    names = [r.player_name for r in rows]
    assert len(names) == len(set(names))
    assert {r.role for r in rows} <= {"Top", "Jungle", "Mid", "ADC", "Support"}
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r.cluster, set()).add(r.role)
    assert all(len(roles) == 1 for roles in by_cluster.values())
    assert len({next(iter(v)) for v in by_cluster.values()}) == len(by_cluster)
