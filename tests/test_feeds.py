"""Staging tables fed by several runs and sources, on small made-up records."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riftstats.operators import records as R
from riftstats.plans import feeds, history, landing, staging


def land(spark, folder, table, rows):
    """Add ``(row_id, day, record)`` rows to a landed table."""
    df = spark.createDataFrame([(i, datetime(2025, 1, day), json.dumps(record)) for i, day, record in rows], "row_id long, landed_at timestamp, record string")
    df.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def player(name, games, csm="5"):
    return {"name": name, "season": "S15", "split": "ALL", "games": games, "csm": csm}


def test_each_run_merges_only_what_is_new(spark, scratch_dir):
    land(spark, scratch_dir, "player_rows", [(1, 1, player("Ana", "1", "7")), (2, 2, player("Bo", "2")), (3, 2, player(None, "9"))])
    assert {(r.name, r.games) for r in staging.player_stats_refresh(spark, scratch_dir).collect()} == {("Ana", 1), ("Bo", 2)}
    feed = feeds.Feed(spark, scratch_dir, feeds.PLAYERS, "player_rows")
    first = feed.latest()
    staging.player_stats_refresh(spark, scratch_dir)
    assert feed.latest() == first  # nothing new, nothing written
    # One record at the mark's own time, one later.
    land(spark, scratch_dir, "player_rows", [(4, 2, player("Cy", "3")), (5, 3, player("Ana", "8", "1"))])
    read = []
    version = feed.merge(spark.read.parquet(f"{scratch_dir}/player_rows.parquet"), lambda rows: read.append(rows.count()) or R.type_player_records(rows))
    assert read == [4]  # not the record of the first day
    got = {(r.name, r.games, r.csm) for r in feed.state.read(version).collect()}
    assert got == {("Ana", 8, 7.0), ("Bo", 2, 5.0), ("Cy", 3, 5.0)}
    assert [(r.row_id, r.reason) for r in feed.rejects().collect()] == [(3, "null name")]


def test_daily_refresh_counts_changes(spark, scratch_dir):
    land(spark, scratch_dir, "player_rows", [(1, 1, player("Ana", "1")), (2, 1, player("Bo", "2")), (3, 5, player("Ana", "4")), (4, 5, player("Cy", "1")), (5, 6, player(None, "1"))])
    land(spark, scratch_dir, "team_rows", [(1, 1, {"name": "T", "region": "EU", "season": "S15", "split": "All", "games": "3"}), (2, 5, {"name": "U", "games": "n/a", "GPM": "x"})])
    series = {"match_name": "A vs B", "tournament": "Cup", "date": "2025-01-01", "score": "0 - 0"}
    land(spark, scratch_dir, "match_rows", [(1, 1, series), (2, 5, series | {"score": "2 - 0"})])
    docs = spark.sql("SELECT 1L AS doc_id, timestamp_ntz'2025-01-05 00:00:00' AS landed_at, 'S15' AS season, '[{\"trname\": \"Cup\"}, {}]' AS body")
    docs.write.parquet(f"{scratch_dir}/tournament_docs.parquet")
    for table, columns in (("team_game_rows", "team string, result string, kills int, towers int, dragons int, barons int, gold string, first_blood boolean, first_tower boolean, "
                                              "dragon_types array<string>, bans array<string>, picks array<string>, game_url string, side string"),
                           ("player_game_rows", "game_url string, game_number int, player_name string, team_side string, champion string, kills int, deaths int, assists int, cs int")):
        spark.createDataFrame([], f"row_id long, landed_at timestamp_ntz, {columns}").write.parquet(f"{scratch_dir}/{table}.parquet")
    want = [("tournament_staging", 1, 0, 0, 1), ("players_staging", 1, 1, 1, 1), ("teams_staging", 0, 0, 1, 1), ("matches_staging", 0, 0, 1, 0),
            ("games_staging", 0, 0, 0, 0), ("players_data_staging", 0, 0, 0, 0)]
    for _ in range(2):
        assert [tuple(r) for r in history.daily_refresh(spark, scratch_dir, "2025-01-03 00:00:00").collect()] == want
    stored = staging.staging_table(spark, scratch_dir, "players_staging").read()
    assert {(r.name, r.games) for r in stored.collect()} == {("Ana", 4), ("Bo", 2), ("Cy", 1)}


@pytest.mark.parametrize("upsert,refresh", [
    (staging.upsert_tournaments, staging.tournament_refresh), (staging.upsert_players, staging.player_stats_refresh),
    (staging.upsert_teams, staging.team_stats_refresh), (staging.insert_new_matches, staging.match_list_refresh),
    (staging.upsert_team_games, staging.team_game_refresh), (staging.upsert_player_games, staging.player_game_refresh)])
def test_a_state_merged_in_two_runs_equals_one_refresh(spark, sf0001, monkeypatch, upsert, refresh, scratch_dir):
    want = {str(r) for r in refresh(spark, sf0001).collect()}
    monkeypatch.setattr(feeds, "workspace", lambda spark, folder: scratch_dir)  # nothing stored yet
    monkeypatch.setattr(staging, "workspace", lambda spark, folder: scratch_dir)
    assert {str(r) for r in upsert(spark, sf0001, "2023-06-01 00:00:00").collect()} == want


def test_landing_duplicates_keep_column_borders(spark, scratch_dir):
    # Made-up drafts: the same names in other columns, elements or with nulls are not repeats.
    day = datetime(2025, 1, 1)
    drafts = [(["Kano"], []), ([], ["Kano"]), (["Kano", None], []), (["Kano"], []), (["Ka", "no"], []), (None, ["Kano"]), (["Kano"], [])]
    rows = [(i, day, "u", bans, picks) for i, (bans, picks) in enumerate(drafts)]
    df = spark.createDataFrame(rows, "row_id long, landed_at timestamp, game_url string, bans array<string>, picks array<string>")
    for table in landing.LANDED_TABLES:
        (df if table == "team_game_rows" else df.limit(0)).write.parquet(f"{scratch_dir}/{table}.parquet")
    assert [tuple(r) for r in landing.landing_duplicates(spark, scratch_dir).collect()] == [("team_game_rows", 0, 3)]
