"""The page archive: one row per fetch of one URL.

A fetch is *good* when its status is 200 and its body is neither NULL nor
empty.  For each URL the page to use is its latest good fetch (ties: larger
``page_id``).

Bodies are the heavy column.  Extractors work on stored outlines (see
``plans.parsed``), and pages are chosen on the light columns, so a body that
nobody asked for never leaves the scan that reads it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riftstats.functions.scores import DEFAULT_BASE_URL
from riftstats.sources.store import cut_lineage
from riftstats.sources.tables import read_table

ARCHIVE = "web_archive"
#: Ids of chosen pages that one scan gets: 8 bytes each and their URL.
CHOSEN_AT_ONCE = 500_000

GAME = "game"
SUMMARY = "summary"
MATCH_LIST = "match_list"
PLAYER_LIST = "player_list"
TEAM_LIST = "team_list"
INDEX = "index"
OTHER = "other"


def page_kind(url: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Kind of page by URL path."""
    index_url = base_url.rstrip("/") + "/players/list/"
    return (
        F.when(url.endswith("/page-game/"), F.lit(GAME))
        .when(url.contains("/page-summary/"), F.lit(SUMMARY))
        .when(url.contains("/tournament-matchlist/"), F.lit(MATCH_LIST))
        .when(url.contains("/players/list/season-"), F.lit(PLAYER_LIST))
        .when(url.contains("/teams/list/"), F.lit(TEAM_LIST))
        .when(url == index_url, F.lit(INDEX))
        .otherwise(F.lit(OTHER))
    )


def is_good(status: Column, body: Column) -> Column:
    return (status == 200) & body.isNotNull() & (body != "")


def latest_outline(outlined: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, outline`` of the latest fetch of each URL among outlined good fetches.

    An outline has a row for each of its parts.
    """
    latest = outlined.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("at")).select("url", "at.page_id")
    # A page may have been outlined twice.
    once = outlined.join(latest, ["url", "page_id"], "left_semi").groupBy("url", "page_id", "part").agg(
        F.max_by(F.struct("fetched_at", "outline"), "fetched_at").alias("_l"))
    return once.select("page_id", "url", "_l.fetched_at", "_l.outline")


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch outcomes of the archive per kind of page.

    fetches, distinct urls, ok (good fetches), failed (status other than
    200), empty (status 200 with no body), refetched (URLs fetched more than
    once) and never_ok (URLs with no good fetch).
    """
    pages = read_table(spark, folder, ARCHIVE, "url", "status", "body")
    fetch = pages.select(
        page_kind(F.col("url")).alias("kind"),
        "url",
        is_good(F.col("status"), F.col("body")).alias("ok"),
        (F.col("status") != 200).alias("failed"),
        ((F.col("status") == 200) & (F.col("body").isNull() | (F.col("body") == ""))).alias("empty"),
    )
    per_url = fetch.groupBy("kind", "url").agg(
        F.count("*").alias("n"),
        F.count_if("ok").alias("n_ok"),
        F.count_if("failed").alias("n_failed"),
        F.count_if("empty").alias("n_empty"),
    )
    return per_url.groupBy("kind").agg(
        F.sum("n").alias("fetches"),
        F.count("*").alias("urls"),
        F.sum("n_ok").alias("ok"),
        F.sum("n_failed").alias("failed"),
        F.sum("n_empty").alias("empty"),
        F.count_if(F.col("n") > 1).alias("refetched"),
        F.count_if(F.col("n_ok") == 0).alias("never_ok"),
    )


def page_states(spark: SparkSession, wanted: DataFrame, folder: str) -> DataFrame:
    """``url, state, page_id`` of every wanted URL: ok (with its latest good fetch), failed or missing.

    Bodies are looked at where they are read and left there.
    """
    pages = read_table(spark, folder, ARCHIVE, "page_id", "url", "status", "body", "fetched_at")
    fetches = pages.select("url", F.when(is_good(F.col("status"), F.col("body")), F.struct("fetched_at", "page_id")).alias("good"))
    fetched = fetches.groupBy("url").agg(F.max("good.page_id").isNotNull().alias("ok"), F.max("good").alias("good"))
    state = F.when(F.col("ok"), "ok").when(F.col("ok").isNotNull(), "failed").otherwise("missing")
    return wanted.select("url").distinct().join(fetched, "url", "left").select("url", state.alias("state"), F.col("good.page_id").alias("page_id"))


def with_bodies(spark: SparkSession, chosen: DataFrame, folder: str, at_once: int = CHOSEN_AT_ONCE) -> DataFrame:
    """``chosen`` rows with the ``body`` of their ``page_id``.

    Only bodies of chosen pages leave the scan.  The ids are sent to it in
    ranges of about ``at_once``; page ids grow with the archive, so each range
    reads its own part of the files.
    """
    ids = cut_lineage(chosen.where("page_id is not null"))
    parts = -(-ids.count() // at_once)
    bounds = ids.approxQuantile("page_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    edges = [None, *sorted({int(b) for b in bounds}), None]
    pages, found = read_table(spark, folder, ARCHIVE, "page_id", "body"), []
    for low, high in zip(edges, edges[1:]):
        inside = F.lit(True)
        if low is not None:
            inside &= F.col("page_id") > low
        if high is not None:
            inside &= F.col("page_id") <= high
        found.append(pages.where(inside).join(F.broadcast(ids.where(inside)), "page_id"))
    bodies = reduce(DataFrame.unionByName, found).select(*chosen.columns, "body")
    return bodies.unionByName(chosen.where("page_id is null").withColumn("body", F.lit(None).cast("string")))


def resolve_pages(spark: SparkSession, wanted: DataFrame, folder: str) -> DataFrame:
    """``url, state, page_id, body`` of every wanted URL; only an ok one has a page, its latest good copy."""
    return with_bodies(spark, page_states(spark, wanted, folder), folder)
