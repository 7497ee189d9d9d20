"""Lazy staging state built straight from the landed tables.

Reports and warehouse loads need "the staged rows".  These builders return
the merged state as a lazy DataFrame (typing plus one keyed aggregation),
so Catalyst plans it together with the query that uses it.  The refresh jobs
in ``plans.staging`` publish the same state as table versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftstats.operators import records as R
from riftstats.operators import staging as S
from riftstats.sources.tables import read_table

LANDED = ("row_id", "landed_at", "record")


def cut_before(column: str, cut: str):
    """``column < cut`` for a timestamp column without time zone."""
    return F.col(column) < F.lit(cut).cast("timestamp_ntz")


def typed_players(spark: SparkSession, folder: str) -> DataFrame:
    return R.type_player_records(read_table(spark, folder, "player_rows", *LANDED))


def typed_teams(spark: SparkSession, folder: str) -> DataFrame:
    return R.type_team_records(read_table(spark, folder, "team_rows", *LANDED))


def typed_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "tournament_docs", "doc_id", "landed_at", "season", "body")
    return R.type_tournament_elements(R.tournament_elements(docs))


def typed_matches(spark: SparkSession, folder: str) -> DataFrame:
    return R.type_match_records(read_table(spark, folder, "match_rows", *LANDED))


def team_game_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "team_game_rows", "row_id", "landed_at", *R.TEAM_GAME_COLUMNS)


def player_game_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "player_game_rows", "row_id", "landed_at", *R.PLAYER_GAME_COLUMNS)


def staged_players(spark: SparkSession, folder: str) -> DataFrame:
    return S.merge_players(typed_players(spark, folder))


def staged_teams(spark: SparkSession, folder: str) -> DataFrame:
    return S.merge_teams(typed_teams(spark, folder))


def staged_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    return S.merge_tournaments(typed_tournaments(spark, folder))


def staged_matches(spark: SparkSession, folder: str) -> DataFrame:
    return S.insert_matches(typed_matches(spark, folder))


def staged_team_games(spark: SparkSession, folder: str) -> DataFrame:
    return S.merge_team_games(team_game_rows(spark, folder))


def staged_player_games(spark: SparkSession, folder: str) -> DataFrame:
    return S.merge_player_games(player_game_rows(spark, folder))
