"""The six staging tables and the sources that feed them.

A staging table gets records from several sources: landed files, the page
archive, later crawls.  Each source keeps a stored state of its own with a
mark, the landing time up to which its records are merged.  A run reads only
records from the mark on and merges them into that state; the staging table is
the merge of its sources' states.  Merges keep the sequence of each key's first
and last record (see ``operators.merge``), so the table is the same whichever
source is loaded first, and no source removes another's keys.

Records land in order of ``landed_at``.  Those that share the mark's own time
are read again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftstats.operators import records as R
from riftstats.operators import staging as S
from riftstats.operators.merge import FIRST_SEQ, LAST_SEQ, combine_states
from riftstats.sources import marks
from riftstats.sources.store import VersionedTable, workspace

#: Sources in the order in which records of the same time apply.
PAGE_SOURCES = ["web_archive", "list_pages"]


@dataclass(frozen=True)
class StagingTable:
    """Rules of one staging table: its key, what merges update, and what is set aside."""

    name: str
    landed: str
    key: list[str]
    columns: list[str]
    updated: list[str]
    frozen: list[str]
    merge: Callable[..., DataFrame]
    rejects: Callable[[DataFrame], DataFrame]

    def sources(self) -> list[str]:
        return [self.landed, *PAGE_SOURCES]


def _null_keys(key: list[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda typed: S.rejected_keys(typed, key)


TOURNAMENTS = StagingTable("tournament_staging", "tournament_docs", R.TOURNAMENT_KEY, R.TOURNAMENT_COLUMNS, R.TOURNAMENT_UPDATED,
                           R.TOURNAMENT_FROZEN, S.merge_tournaments, R.tournament_rejects)
PLAYERS = StagingTable("players_staging", "player_rows", R.PLAYER_KEY, R.PLAYER_KEYS, R.PLAYER_UPDATED, R.PLAYER_FROZEN,
                       S.merge_players, _null_keys(R.PLAYER_KEY))
TEAMS = StagingTable("teams_staging", "team_rows", R.TEAM_KEY, R.TEAM_COLUMNS, R.TEAM_METRICS, [], S.merge_teams, R.team_record_rejects)
MATCHES = StagingTable("matches_staging", "match_rows", R.MATCH_KEY, R.MATCH_COLUMNS, [], [c for c in R.MATCH_COLUMNS if c not in R.MATCH_KEY],
                       S.insert_matches, _null_keys(R.MATCH_KEY))
TEAM_GAMES = StagingTable("games_staging", "team_game_rows", R.TEAM_GAME_KEY, R.TEAM_GAME_COLUMNS, R.TEAM_GAME_UPDATED, R.TEAM_GAME_FROZEN,
                          S.merge_team_games, _null_keys(R.TEAM_GAME_KEY))
PLAYER_GAMES = StagingTable("players_data_staging", "player_game_rows", R.PLAYER_GAME_KEY, R.PLAYER_GAME_COLUMNS, R.PLAYER_GAME_UPDATED,
                            R.PLAYER_GAME_FROZEN, S.merge_player_games, _null_keys(R.PLAYER_GAME_KEY))


class Feed:
    """What one source has brought to one staging table."""

    def __init__(self, spark: SparkSession, folder: str, table: StagingTable, source: str):
        self.spark, self.folder, self.table, self.source = spark, folder, table, source
        self.state = VersionedTable(spark, workspace(spark, folder), f"{table.name}_from_{source}")
        self.set_aside = VersionedTable(spark, workspace(spark, folder), f"{table.name}_rejects_from_{source}")

    def _marks(self) -> list[tuple[tuple[str, int], int]]:
        """Mark and version of every stored state, oldest mark first."""
        return sorted((marks.read(self.state.note_of(v)), v) for v in self.state.versions())

    def merge(self, landed: DataFrame, typed: Callable[[DataFrame], DataFrame] | None, until: str | None = None) -> int:
        """Merge what is new among ``landed`` records, typed by ``typed`` if they need it; the version that holds the result.

        With ``until``, the state before that time: only records that landed
        earlier count.  Nothing is read but landing times if nothing is new.
        """
        limit = until and (until if "." in until else f"{until}.000000", 0)
        stored = [m for m in self._marks() if limit is None or m[0] <= limit]
        mark, version = stored[-1] if stored else (marks.NOTHING, None)
        new = marks.since(landed, "landed_at", mark)
        if limit:
            latest = limit
            new = new.where(F.coalesce(F.col("landed_at") < F.lit(until).cast("timestamp_ntz"), F.lit(True)))
        else:
            latest = marks.newest(new, "landed_at")
        if version is not None and latest in (mark, marks.NOTHING):
            return version
        before = None if version is None else self.state.read(version)
        place = self.table.sources().index(self.source)
        # Two writes read the new records, so they are typed once and kept meanwhile.
        records = typed(new).persist(StorageLevel.MEMORY_AND_DISK) if typed else new
        try:
            self.set_aside.publish(self.table.rejects(records))
            return self.state.publish(self.table.merge(records, before, source=place), note=marks.written(latest))
        finally:
            if typed:
                records.unpersist()

    def latest(self) -> int | None:
        """The version that holds everything merged so far."""
        stored = self._marks()
        return stored[-1][1] if stored else None

    def rejects(self) -> DataFrame:
        """Records set aside so far, with the reason; once each, however often they were read."""
        return self.set_aside.read_all().distinct()


def publish_merged(spark: SparkSession, folder: str, table: StagingTable) -> DataFrame:
    """Publish ``table`` as the merge of all its sources' states and read it back."""
    feeds = [Feed(spark, folder, table, source) for source in table.sources()]
    paths = [f.state.path_of(v) for f in feeds if (v := f.latest()) is not None]
    target, made_of = VersionedTable(spark, workspace(spark, folder), table.name), ",".join(paths)
    current = target.current_version()
    if current is None or target.note_of(current) != made_of:
        if len(paths) == 1:
            current = target.publish_link(paths[0], note=made_of)
        else:
            states = [spark.read.parquet(p) for p in paths]
            current = target.publish(combine_states(states, table.key, table.updated, table.frozen), note=made_of)
    return target.read(current)


def long_form(merged: DataFrame, table: StagingTable, metrics: list[str]) -> DataFrame:
    """One row per key and metric of a merged state: its value, and source and time of the record it came from."""
    sources = F.array(*[F.lit(s) for s in table.sources()])

    def row(metric: str):
        seq = FIRST_SEQ if metric in table.frozen else LAST_SEQ
        return F.struct(F.lit(metric).alias("metric"), F.col(metric).cast("double").alias("value"),
                        F.get(sources, F.col(f"{seq}.source")).alias("source"), F.col(f"{seq}.landed_at").alias("as_of"))

    region = F.col("region") if "region" in table.key else F.lit("").alias("region")
    return merged.select(F.lit(table.name).alias("table"), "name", region, "season", "split", F.inline(F.array(*[row(m) for m in metrics])))
