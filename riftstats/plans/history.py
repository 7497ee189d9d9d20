"""Jobs over successive landings: histories, identities, daily loads and standings."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riftstats.functions.text import blank_to_null
from riftstats.operators import records as R
from riftstats.operators.ranking import global_rank
from riftstats.plans import feeds
from riftstats.plans import pages as PG
from riftstats.plans import staging as P
from riftstats.plans import state as ST
from riftstats.plans import warehouse as W
from riftstats.plans.staging import GAME_SERIES_SQL, PLAYER_GAME_STATE_SQL, TEAM_GAME_STATE_SQL
from riftstats.sources import archive as A
from riftstats.sources.tables import read_table

DEFAULT_RUN_START = "2025-01-01 00:00:00"


def player_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each player's season line with the time span in which it held.

    Landings that change nothing add no version; a value that comes back later
    starts a new one.  The current version has no ``valid_to``.
    """
    values = [c for c in R.PLAYER_KEYS if c not in R.PLAYER_KEY]
    lines = ST.typed_players(spark, folder).dropna(subset=R.PLAYER_KEY)
    landed = lines.groupBy(*R.PLAYER_KEY, "landed_at").agg(F.max_by(F.struct(*values), "row_id").alias("v"))
    line = Window.partitionBy(*R.PLAYER_KEY).orderBy("landed_at")
    before = F.lag(F.struct("v")).over(line)
    versions = landed.withColumn("_new", ~before.eqNullSafe(F.struct("v"))).where("_new")
    return versions.select(*R.PLAYER_KEY, F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(line).alias("valid_to"), "v.*")


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form."""
    return names.str.normalize("NFC")


def player_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Per site player id: latest name, number of spellings, and other ids that bear one of its names."""
    rows = read_table(spark, folder, "player_rows", *ST.LANDED)
    bearer = rows.select("row_id", "landed_at", F.nullif(F.regexp_extract(F.get_json_object("record", "$.link"), r"player-stats/([0-9]+)", 1), F.lit("")).alias("player_id"),
                         blank_to_null(F.get_json_object("record", "$.name")).alias("name")).where("player_id is not null")
    named = F.when(F.col("name").isNotNull(), F.struct("landed_at", "row_id"))
    players = bearer.groupBy("player_id").agg(F.max_by("name", named).alias("name"), F.count_distinct("name").alias("spellings"))
    names = bearer.where("name is not null").select("player_id", "name").distinct().select("player_id", composed("name").alias("form")).distinct()
    shared = names.groupBy("form").agg((F.count("*") - 1).alias("others")).where("others > 0")
    borne = names.join(shared, "form")
    # Two players can meet only once under one name, so only players with several
    # shared names can count each other more than once.
    several = borne.join(borne.groupBy("player_id").count().where("count > 1"), "player_id").select("player_id", "form")
    again = several.join(several.select(F.col("player_id").alias("other"), "form"), "form").where("player_id <> other")
    twice = again.groupBy("player_id", "other").agg((F.count("*") - 1).alias("n")).groupBy("player_id").agg(F.sum("n").alias("twice"))
    counted = borne.groupBy("player_id").agg(F.sum("others").alias("others"))
    zero = F.lit(0).cast("long")
    return players.join(counted, "player_id", "left").join(twice, "player_id", "left").select(
        "player_id", "name", "spellings", (F.coalesce("others", zero) - F.coalesce("twice", zero)).alias("namesakes"))


def tournament_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Final table of every tournament: series and games won and lost by each team, and its place."""
    series = ST.staged_matches(spark, folder).where(~F.col("team1").eqNullSafe(F.col("team2")) & (
        F.col("winner").eqNullSafe(F.col("team1")) | F.col("winner").eqNullSafe(F.col("team2"))) & F.col("winner").isNotNull())
    sides = F.array(*[F.struct(F.col(a).alias("team"), F.col(f"{a}_score").alias("own"), F.col(f"{b}_score").alias("other"))
                      for a, b in (("team1", "team2"), ("team2", "team1"))])
    each = series.select("tournament_name", "winner", F.inline(sides)).where("team <> ''")
    won = (F.col("team") == F.col("winner")).cast("long")
    table = each.groupBy("tournament_name", "team").agg(
        F.sum(won).alias("series_won"), F.sum(1 - won).alias("series_lost"),
        F.sum(F.col("own").cast("long")).alias("games_won"), F.sum(F.col("other").cast("long")).alias("games_lost"))
    order = Window.partitionBy("tournament_name").orderBy(F.desc("series_won"), (F.col("games_won") - F.col("games_lost")).desc())
    return table.withColumn("place", F.rank().over(order).cast("long"))


def roster_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's unbroken spells with a team, in order, with first and last date and games played.

    In a spell, a line's rank among all lines of its player and its rank among
    those with the same team grow together, so their difference names it.
    """
    games = W.game_series(ST.staged_matches(spark, folder)).select("game_url", "match_date", "match_url")
    stats = W.player_game_stats_fact(ST.staged_player_games(spark, folder), ST.staged_team_games(spark, folder), keep=("game_number",))
    lines = stats.where("team <> ''").join(games, "game_url").select("player_name", "team", "match_date", "match_url", "game_number", "game_url", "champion")
    order = [F.col(c) for c in ("match_date", "match_url", "game_number", "game_url", "champion")]
    ranked = global_rank(global_rank(lines, ["player_name"], order, "place"), ["player_name", "team"], order, "with_team")
    spells = ranked.groupBy("player_name", "team", (F.col("place") - F.col("with_team")).alias("run")).agg(
        F.min("place").alias("place"), F.min("match_date").alias("first_date"), F.max("match_date").alias("last_date"), F.count_distinct("game_url").alias("games"))
    return global_rank(spells, ["player_name"], [F.col("place")], "spell").select("player_name", "spell", "team", "first_date", "last_date", "games")


def fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that the crawls want but the archive does not hold: the work list of the next crawl."""
    matches = PG.extract_matches(spark, folder)
    wanted = {
        "player_list": PG.player_page_grid(spark, folder).select("url"),
        "team_list": PG.team_page_grid(spark, folder).select("url"),
        "match_list": P.tournament_page_urls(spark, folder).select("url"),
        "summary": matches.select(F.col("match_url").alias("url")),
        "game": matches.select(F.explode("game_urls").alias("url")),
    }
    urls = reduce(DataFrame.unionByName, [df.select(F.lit(kind).alias("kind"), "url") for kind, df in wanted.items()]).dropna().distinct()
    fetched = read_table(spark, folder, A.ARCHIVE, "page_id", "url", "status", "body", "fetched_at").groupBy("url").agg(
        F.count("*").alias("fetches"), F.max_by("status", F.struct("fetched_at", "page_id")).cast("int").alias("last_status"),
        F.count_if(A.is_good(F.col("status"), F.col("body"))).alias("good"))
    return urls.join(fetched, "url", "left").where("coalesce(good, 0) = 0").select(
        "kind", "url", F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"), "last_status")


def _changes(name: str, key: list[str], columns: list[str], before: DataFrame, after: DataFrame, rejected: DataFrame) -> DataFrame:
    """One report row: keys inserted, updated and unchanged between two states, and records rejected."""
    values = F.struct(*[c for c in columns if c not in key]).alias("v")
    old = before.select(*[F.col(c).alias(f"_{c}") for c in key], values, F.lit(True).alias("_known")).withColumnRenamed("v", "_v")
    same: Column = reduce(Column.__and__, [F.col(c) == F.col(f"_{c}") for c in key])
    both = after.select(*key, values).join(old, same, "left")
    known = F.coalesce("_known", F.lit(False))
    counts = both.agg(F.count_if(~known).alias("inserted"), F.count_if(known & ~F.col("v").eqNullSafe(F.col("_v"))).alias("updated"),
                      F.count_if(known & F.col("v").eqNullSafe(F.col("_v"))).alias("unchanged"))
    # Both sides are a single row.
    return counts.crossJoin(rejected.agg(F.count("*").alias("rejected"))).select(F.lit(name).alias("table"), "inserted", "updated", "unchanged", "rejected")


def daily_refresh(spark: SparkSession, folder: str, start: str = DEFAULT_RUN_START) -> DataFrame:
    """Merge everything that landed since the last run into the six staging tables and report what changed since ``start``.

    Only new records are read; the state at ``start`` is kept, or built once
    if no run ended there.  Rejected records are kept with their reason.
    """
    report = []
    for name, (table, _, _) in P.LANDED.items():
        before = P.merge_landed(spark, folder, name, until=start)
        after = P.merge_landed(spark, folder, name)
        feeds.publish_merged(spark, folder, table)
        rejected = feeds.Feed(spark, folder, table, table.landed).rejects().where(~ST.cut_before("landed_at", start))
        if table is feeds.TEAMS:  # one row for each unreadable column
            rejected = rejected.select("row_id").distinct()
        report.append(_changes(name, table.key, table.columns, before, after, rejected))
    return reduce(DataFrame.unionByName, report)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what one of these jobs returns.

# Spells of each player with a team: runs of neighbouring lines with the same team.
ROSTER_HISTORY_SQL = f"""
WITH lines AS ({PLAYER_GAME_STATE_SQL}), series AS ({GAME_SERIES_SQL}), teams AS (
  SELECT game_url, side AS team_side, min(team) AS team FROM ({TEAM_GAME_STATE_SQL}) GROUP BY ALL
), l AS (
  SELECT player_name, team, game_url, series.s.date AS day,
    row_number() OVER (PARTITION BY player_name ORDER BY series.s.date, series.s.match_url, game_number, game_url, champion) AS i
  FROM lines JOIN series USING (game_url) JOIN teams USING (game_url, team_side) WHERE team <> ''
), marked AS (
  SELECT *, CASE WHEN lag(team) OVER (PARTITION BY player_name ORDER BY i) = team THEN 0 ELSE 1 END AS starts FROM l
), numbered AS (SELECT *, sum(starts) OVER (PARTITION BY player_name ORDER BY i) AS spell FROM marked)
SELECT player_name, CAST(spell AS BIGINT) AS spell, min(team) AS team, arg_min(day, i) AS first_date, arg_max(day, i) AS last_date, count(DISTINCT game_url) AS games
FROM numbered GROUP BY player_name, spell
"""
