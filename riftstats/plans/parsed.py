"""Parsed pages, kept as tables.

Parsing HTML is the expensive part of every extractor.  Each kind of page has a
stored table of outlines; a job first adds the pages fetched since the last
time, parsing them where they are read, and then works on outlines alone.  So a
page is parsed once, however many extractors read it, and bodies never cross a
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riftstats.operators import html as H
from riftstats.sources import archive as A
from riftstats.sources import marks
from riftstats.sources.store import VersionedTable, workspace
from riftstats.sources.tables import read_table

_PLAYER_LISTS, _ALL = "/players/list/season-", "/tournament-ALL/"

#: For each kind of page: which URLs it has, and its outline.
KINDS: dict[str, tuple[Callable[[Column], Column], Callable, str]] = {
    "index": (lambda u: u.endswith("/players/list/"), H.index_outline, H.INDEX_TYPE),
    "player_grid": (lambda u: u.contains(_PLAYER_LISTS) & u.endswith(_ALL), H.stats_table_outline, H.GRID_TYPE),
    "team_grid": (lambda u: u.contains("/teams/list/season-") & u.endswith(_ALL), H.stats_table_outline, H.GRID_TYPE),
    "tournament_players": (lambda u: u.contains(_PLAYER_LISTS) & u.rlike(r"/split-[^/]*/tournament-.+/$") & ~u.endswith(_ALL),
                           H.stats_table_outline, H.GRID_TYPE),
    "match_list": (lambda u: u.contains("/tournament/tournament-matchlist/"), H.match_table_outline, H.GRID_TYPE),
    "summary": (lambda u: u.endswith("/page-summary/"), H.summary_outline, H.SUMMARY_TYPE),
    "game": (lambda u: u.endswith("/page-game/"), H.game_outline, H.GAME_TYPE),
}


def outlines(spark: SparkSession, folder: str, kind: str, archive: str = A.ARCHIVE) -> DataFrame:
    """``page_id, url, fetched_at, part, outline`` of every good fetch of ``kind`` in ``archive``.

    Pages fetched at the very time of the last mark may come twice.
    """
    of_kind, outline, outline_type = KINDS[kind]
    stored = VersionedTable(spark, workspace(spark, folder), f"outlines_{archive}_{kind}")
    version = stored.current_version()
    mark = marks.NOTHING if version is None else marks.read(stored.note_of(version))
    fetches = read_table(spark, folder, archive, "page_id", "url", "status", "body", "fetched_at")
    new = marks.since(fetches.where(of_kind(F.col("url")) & (F.col("status") == 200)), "fetched_at", mark)
    latest = marks.newest(new, "fetched_at")
    if version is None or latest not in (mark, marks.NOTHING):
        good = new.where(A.is_good(F.col("status"), F.col("body")))
        stored.publish(H.outline_pages(good, outline, outline_type, keep=("page_id", "url", "fetched_at")), note=marks.written(latest))
    return stored.read_all()


def latest_outlines(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Outlines of the latest good fetch of every URL of ``kind`` in the page archive."""
    return A.latest_outline(outlines(spark, folder, kind))
