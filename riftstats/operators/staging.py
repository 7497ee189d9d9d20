"""Staging merges: typed records -> one row per natural key.

Each function takes typed records (and optionally a previous state) and
returns the merged state with its ``_first_seq``/``_last_seq`` bookkeeping, so
states can be merged again later with the same result as one big merge.
Records apply in landing order: ``(landed_at, source, row_id)``, or
``(landed_at, source, doc_id, pos)`` for tournament list elements.  ``source``
is the place of the record's source among those that feed the table, so states
built from different sources merge in one order too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftstats.operators import records as R
from riftstats.operators.merge import merge_by_key


def _landing(source: int, *record: str):
    """When a record landed, and its place among those that landed at that time."""
    return F.struct("landed_at", F.lit(source).alias("source"), *record)


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def merge_tournaments(typed: DataFrame, state: DataFrame | None = None, source: int = 0) -> DataFrame:
    """Tournament state by name: region, first game and season keep their first value."""
    ok = R.accepted_tournaments(typed)
    return merge_by_key(
        ok, R.TOURNAMENT_KEY, R.TOURNAMENT_UPDATED, R.TOURNAMENT_FROZEN,
        _landing(source, "doc_id", "pos"), state,
    )


def merge_players(typed: DataFrame, state: DataFrame | None = None, source: int = 0) -> DataFrame:
    """Player season lines by (name, season, split): ten columns take the latest value."""
    ok = typed.filter(_not_null(*R.PLAYER_KEY))
    return merge_by_key(
        ok, R.PLAYER_KEY, R.PLAYER_UPDATED, R.PLAYER_FROZEN, _landing(source, "row_id"), state
    )


def merge_teams(typed: DataFrame, state: DataFrame | None = None, source: int = 0) -> DataFrame:
    """Team season lines by (name, region, season, split): every metric takes the latest value.

    Only records that passed strict typing are merged.
    """
    ok = R.accepted_team_records(typed)
    return merge_by_key(ok, R.TEAM_KEY, R.TEAM_METRICS, [], _landing(source, "row_id"), state)


def insert_matches(typed: DataFrame, state: DataFrame | None = None, source: int = 0) -> DataFrame:
    """Series by (match_name, tournament_name, date): the first record wins whole.

    A stored series never changes, so one first landed unfinished keeps its
    ``0 - 0``.  Records with a NULL key part are rejected.
    """
    ok = typed.filter(_not_null(*R.MATCH_KEY))
    frozen = [c for c in R.MATCH_COLUMNS if c not in R.MATCH_KEY]
    return merge_by_key(ok, R.MATCH_KEY, [], frozen, _landing(source, "row_id"), state)


def merge_team_games(rows: DataFrame, state: DataFrame | None = None, source: int = 0) -> DataFrame:
    """Team-in-game rows by (team, game_url)."""
    ok = rows.filter(_not_null(*R.TEAM_GAME_KEY))
    return merge_by_key(
        ok, R.TEAM_GAME_KEY, R.TEAM_GAME_UPDATED, R.TEAM_GAME_FROZEN,
        _landing(source, "row_id"), state,
    )


def merge_player_games(rows: DataFrame, state: DataFrame | None = None, source: int = 0) -> DataFrame:
    """Player-in-game lines by (game_url, player_name, champion)."""
    ok = rows.filter(_not_null(*R.PLAYER_GAME_KEY))
    return merge_by_key(
        ok, R.PLAYER_GAME_KEY, R.PLAYER_GAME_UPDATED, R.PLAYER_GAME_FROZEN,
        _landing(source, "row_id"), state,
    )


def rejected_keys(rows: DataFrame, key: list[str], id_column: str = "row_id") -> DataFrame:
    """Records that cannot be stored because a key part is NULL, with the reason."""
    reason = F.concat_ws(
        ", ", *[F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in key]
    )
    return rows.filter(~_not_null(*key)).select(id_column, "landed_at", reason.alias("reason"))
