"""What the stored data lacks: stale series, incomplete tournaments, damaged pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riftstats.operators import records as R
from riftstats.plans import feeds
from riftstats.plans import staging as P
from riftstats.plans import state as ST
from riftstats.plans.landing import TOURNAMENT_STATE_SQL
from riftstats.plans.staging import MATCH_STATE_SQL, PLAYER_GAME_STATE_SQL, TEAM_GAME_STATE_SQL, TYPED_MATCHES_SQL
from riftstats.sources import archive as A
from riftstats.sources.tables import has_table, read_table

#: A game's player lines are complete with so many on each side.
SIDE_PLAYERS = 5
#: Columns of a stored series that a later landing can contradict.
CORRECTABLE = [c for c in R.MATCH_COLUMNS if c not in (*R.MATCH_KEY, "match_url")]


def match_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Stored series that their latest landing contradicts, with the columns that differ.

    A series keeps what it landed with first, often before it was played.
    Records of the same teams on the same day under another URL are another
    series and correct nothing.
    """
    same = [*R.MATCH_KEY, "match_url"]
    typed = ST.typed_matches(spark, folder).dropna(subset=R.MATCH_KEY)
    latest = typed.groupBy(*same).agg(F.max_by(F.struct(*CORRECTABLE, "landed_at"), F.struct("landed_at", "row_id")).alias("latest"))
    stored = P.merge_landed(spark, folder, P.MATCHES_TABLE).select(*same, F.struct(*CORRECTABLE).alias("stored"))
    on = reduce(Column.__and__, [stored[c].eqNullSafe(latest[c]) for c in same])
    both = stored.join(latest, on).select(*[stored[c] for c in R.MATCH_KEY], "stored", "latest")
    differs = [F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"latest.{c}")), F.lit(c)) for c in CORRECTABLE]
    return both.withColumn("changed", F.array_compact(F.array(*differs))).where(F.size("changed") > 0).select(
        *R.MATCH_KEY, "changed", F.col("stored.score").alias("stored_score"), F.col("latest.score").alias("latest_score"),
        F.col("stored.winner").alias("stored_winner"), F.col("latest.winner").alias("latest_winner"), F.col("latest.landed_at").alias("landed_at"))


def tournament_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many games of every tournament reached each staging table."""
    listed = P.merge_landed(spark, folder, P.TOURNAMENTS_TABLE).select("tournament_name", F.col("number_of_games").alias("listed_games"))
    matches = P.merge_landed(spark, folder, P.MATCHES_TABLE)
    series = matches.groupBy("tournament_name").agg(F.count("*").alias("series"))

    def complete(name: str, side: str, least: int, found: str) -> DataFrame:
        sides = [F.count_if(F.col(side) == s) >= least for s in ("blue", "red")]
        return P.merge_landed(spark, folder, name).groupBy("game_url").agg((sides[0] & sides[1]).alias(found))

    games = matches.select("tournament_name", F.explode("game_urls").alias("game_url")).distinct()
    games = games.join(complete(P.TEAM_GAMES_TABLE, "side", 1, "teams"), "game_url", "left").join(
        complete(P.PLAYER_GAMES_TABLE, "team_side", SIDE_PLAYERS, "players"), "game_url", "left")
    counts = games.groupBy("tournament_name").agg(F.count("*").alias("games"), F.count_if("teams").alias("with_teams"), F.count_if("players").alias("with_players"))
    zero = F.lit(0).cast("long")
    return listed.join(series, "tournament_name", "full").join(counts, "tournament_name", "left").select(
        "tournament_name", "listed_games", *[F.coalesce(c, zero).alias(c) for c in ("series", "games", "with_teams", "with_players")])


def _start_tags(tag: str, classes: str) -> str:
    """Pattern of a complete start tag that has all of ``classes``, in their order."""
    inside = r"\s+(?:[^\"'>]*\s)?".join(classes.split())
    return rf"""(?i)<{tag}\s(?:[^>]*\s)?class\s*=\s*["'](?:[^"'>]*\s)?{inside}(?:\s[^"'>]*)?["'][^>]*>"""


#: For each kind of page, the start tags that its extractor needs and how many.
NEEDED_PARTS = {
    A.INDEX: (_start_tags("table", "region_filter"), 3),
    A.PLAYER_LIST: (_start_tags("table", "table_list playerslist tablesaw trhover"), 1),
    A.TEAM_LIST: (_start_tags("table", "table_list playerslist tablesaw trhover"), 1),
    A.MATCH_LIST: (_start_tags("table", "table_list"), 1),
    A.GAME: (_start_tags("table", "playersInfosLine"), 2),
    A.SUMMARY: (r"(?i)<h1(?:\s[^>]*)?>", 1),
}


def damaged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose latest good fetch is cut off or lacks what its extractor reads: one row per page and fault.

    Bodies are judged where they are read; only the verdicts are shuffled.
    """
    kind = A.page_kind(F.col("url"))
    cut_off = ~F.col("body").rlike(r"(?i)</html>\s*\z")
    missing = reduce(lambda rest, part: F.when(F.col("kind") == part[0], F.regexp_count("body", F.lit(part[1][0])) < part[1][1]).otherwise(rest),
                     NEEDED_PARTS.items(), F.lit(False))
    judged = []
    for place, archive in enumerate(a for a in feeds.PAGE_SOURCES if has_table(spark, folder, a)):
        pages = read_table(spark, folder, archive, "page_id", "url", "status", "body", "fetched_at").where(A.is_good(F.col("status"), F.col("body")))
        judged.append(pages.withColumn("kind", kind).where(F.col("kind") != A.OTHER).select(
            "url", "kind", F.struct("fetched_at", F.lit(place).alias("place"), "page_id").alias("seq"), cut_off.alias("cut_off"), missing.alias("missing_part")))
    latest = reduce(DataFrame.unionByName, judged).groupBy("url", "kind").agg(F.max_by(F.struct("cut_off", "missing_part"), "seq").alias("v"))
    faults = F.array_compact(F.array(*[F.when(F.col(f"v.{f}"), F.lit(f)) for f in ("cut_off", "missing_part")]))
    return latest.select("url", "kind", F.explode(faults).alias("fault"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what some of these jobs return.

# Stored series whose latest record under the same URL differs.
MATCH_CORRECTIONS_SQL = f"""
WITH stored AS ({MATCH_STATE_SQL}), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_name, tournament_name, date, match_url ORDER BY landed_at DESC, row_id DESC) AS n
  FROM ({TYPED_MATCHES_SQL}) WHERE match_name IS NOT NULL AND tournament_name IS NOT NULL AND date IS NOT NULL
), pairs AS (
  SELECT s.match_name, s.tournament_name, s.date, list_filter([{', '.join(f"CASE WHEN s.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in CORRECTABLE)}], lambda c: c IS NOT NULL) AS changed,
    s.score AS stored_score, l.score AS latest_score, s.winner AS stored_winner, l.winner AS latest_winner, l.landed_at AS landed_at
  FROM stored s JOIN ranked l ON l.n = 1 AND s.match_name = l.match_name AND s.tournament_name = l.tournament_name AND s.date = l.date
    AND s.match_url IS NOT DISTINCT FROM l.match_url
)
SELECT * FROM pairs WHERE len(changed) > 0
"""

# Games of each tournament that reached the team and the player staging tables.
TOURNAMENT_COVERAGE_SQL = f"""
WITH listed AS ({TOURNAMENT_STATE_SQL}), matches AS ({MATCH_STATE_SQL}), games AS (
  SELECT DISTINCT tournament_name, unnest(game_urls) AS game_url FROM matches
), teams AS (
  SELECT game_url FROM ({TEAM_GAME_STATE_SQL}) GROUP BY game_url HAVING count_if(side = 'blue') > 0 AND count_if(side = 'red') > 0
), players AS (
  SELECT game_url FROM ({PLAYER_GAME_STATE_SQL}) GROUP BY game_url HAVING count_if(team_side = 'blue') >= 5 AND count_if(team_side = 'red') >= 5
), names AS (SELECT tournament_name FROM listed UNION SELECT tournament_name FROM matches)
SELECT tournament_name, (SELECT max(number_of_games) FROM listed l WHERE l.tournament_name = n.tournament_name) AS listed_games,
  (SELECT count(*) FROM matches m WHERE m.tournament_name = n.tournament_name) AS series,
  (SELECT count(*) FROM games g WHERE g.tournament_name = n.tournament_name) AS games,
  (SELECT count(*) FROM games g JOIN teams USING (game_url) WHERE g.tournament_name = n.tournament_name) AS with_teams,
  (SELECT count(*) FROM games g JOIN players USING (game_url) WHERE g.tournament_name = n.tournament_name) AS with_players
FROM names n
"""
