"""Player and team views: sheets, lookups, radar points, comparisons, similarity.

The viewer computed these in the browser for one selection; here they run
over every staged player, and a selection is only a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riftstats.operators import records as R
from riftstats.operators.neighbors import nearest_neighbors
from riftstats.operators.ranking import global_rank
from riftstats.plans import state as ST
from riftstats.plans.landing import PLAYER_STATE_SQL, SQL_WHITESPACE, TEAM_STATE_SQL
from riftstats.sources.store import cut_lineage

# Radar subjects and the staging column each reads, in display order.
RADAR_SUBJECTS = [
    ("KDA", "kda"), ("CSM", "csm"), ("GPM", "gpm"), ("KP", "kp"), ("DPM", "dpm"),
    ("GD15", "gd15"), ("CSD15", "csd15"), ("FB", "fb_pct"),
]
# Subjects capped on their absolute value (the others are capped from above only).
RADAR_ABSOLUTE = {"GD15", "CSD15", "FB"}
RADAR_CAP = 100.0
SHEET = ["season", "split"]


def _typed_keyed(spark: SparkSession, folder: str) -> DataFrame:
    return ST.typed_players(spark, folder).filter(
        F.col("name").isNotNull() & F.col("season").isNotNull() & F.col("split").isNotNull()
    )


def distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct players of each (season, split) sheet in order of first appearance."""
    first = _typed_keyed(spark, folder).groupBy(*SHEET, "name").agg(
        F.min(F.struct("landed_at", "row_id")).alias("_first")
    )
    # A sheet can hold a large share of all players: rank without one task per sheet.
    ranked = global_rank(first, SHEET, [F.col("_first")], "ord")
    return ranked.select(
        *SHEET, "name", F.col("_first.landed_at").alias("first_seen"), F.col("ord").cast("int").alias("ord"),
    )


def player_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """For every sheet and player name, the first matching line with its games and KDA."""
    first = _typed_keyed(spark, folder).groupBy(*SHEET, "name").agg(
        F.min_by(F.struct("row_id", "games", "kda"), F.struct("landed_at", "row_id")).alias("r")
    )
    return first.select(*SHEET, "name", "r.row_id", "r.games", "r.kda")


def display_text(c: Column, numeric: bool) -> Column:
    """A number with exactly two decimals (half away from zero), text unchanged, NULL kept.

    A negative zero prints as ``0.00``: its decimal value is zero.
    """
    if not numeric:
        return c
    value = c.cast("double")
    value = F.when(value == 0, F.lit(0.0)).otherwise(value)
    return F.when(c.isNotNull(), F.format_string("%.2f", value))


def player_stat_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Every statistic of each staged player as display text (numbers with two decimals)."""
    staged = ST.staged_players(spark, folder)
    stats = [c for c in R.PLAYER_KEYS if c not in ("name", "country")]
    pairs = F.array(*[
        F.struct(F.lit(c).alias("stat"), display_text(F.col(c), c not in R.PLAYER_TEXT).alias("value"))
        for c in stats
    ])
    return staged.select(*SHEET, "name", F.explode(pairs).alias("p")).select(*SHEET, "name", "p.stat", "p.value")


def radar_points(staged: DataFrame) -> DataFrame:
    """``season, split, name, subject, value, original`` for staged player rows."""
    def point(subject: str, column: str) -> Column:
        original = F.coalesce(F.nanvl(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0))
        shown = F.abs(original) if subject in RADAR_ABSOLUTE else original
        return F.struct(F.lit(subject).alias("subject"), F.least(shown, F.lit(RADAR_CAP)).alias("value"),
                        original.alias("original"))

    pts = F.array(*[point(s, c) for s, c in RADAR_SUBJECTS])
    return staged.select(*SHEET, "name", F.explode(pts).alias("p")).select(
        *SHEET, "name", "p.subject", "p.value", "p.original"
    )


def player_radar(spark: SparkSession, folder: str) -> DataFrame:
    """The eight capped radar points of each staged player (capped, not normalised)."""
    return radar_points(ST.staged_players(spark, folder))


def _default_pair(staged: DataFrame, key: list[str]) -> tuple[tuple, tuple]:
    """The first two keys in key order: a stable default selection for a comparison."""
    rows = staged.select(*key).orderBy(*key).limit(2).collect()
    if not rows:
        return (None,) * len(key), (None,) * len(key)
    return tuple(rows[0]), tuple(rows[-1])


def compare_players(
    spark: SparkSession,
    folder: str,
    player_a: tuple[str, str, str] | None = None,
    player_b: tuple[str, str, str] | None = None,
) -> DataFrame:
    """Two players' radar points side by side; each is ``(name, season, split)``.

    No rows unless both players are staged.  Without a selection the first
    two staged players in key order are compared.
    """
    staged = ST.staged_players(spark, folder)
    if player_a is None or player_b is None:
        a, b = _default_pair(staged, ["name", "season", "split"])
        player_a, player_b = player_a or a, player_b or b
    radar = radar_points(staged)

    def side(sel: tuple[str, str, str], tag: str) -> DataFrame:
        name, season, split = sel
        chosen = radar.filter((F.col("name") == name) & (F.col("season") == season) & (F.col("split") == split))
        return chosen.select("subject", F.col("value").alias(f"value_{tag}"), F.col("original").alias(f"original_{tag}"))

    both = side(player_a, "a").join(side(player_b, "b"), "subject")
    return both.select("subject", "value_a", "value_b", "original_a", "original_b")


def compare_teams(
    spark: SparkSession,
    folder: str,
    team_a: str | None = None,
    team_b: str | None = None,
    season: str | None = None,
    split: str | None = None,
) -> DataFrame:
    """Two teams' season statistics side by side with their differences.

    Each side is the staged line with that name, season and split (the
    smallest region if several).  No rows if either is missing.  Without a
    selection, the first two teams of the first staged sheet are compared.
    """
    # The staged lines are computed once: a short plan instead of the whole typing pipeline.
    staged = cut_lineage(ST.staged_teams(spark, folder))
    if team_a is None or team_b is None or season is None or split is None:
        first = staged.select("season", "split").orderBy("season", "split").limit(1).collect()
        if first:
            season, split = season or first[0][0], split or first[0][1]
            names = (staged.filter((F.col("season") == season) & (F.col("split") == split))
                     .select("name").distinct().orderBy("name").limit(2).collect())
            if names:
                team_a, team_b = team_a or names[0][0], team_b or names[-1][0]
    sheet = staged.filter((F.col("season") == season) & (F.col("split") == split))

    def side(name: str, tag: str) -> DataFrame:
        one = sheet.filter(F.col("name") == name).groupBy().agg(
            F.min_by(F.struct(*R.TEAM_METRICS), F.col("region")).alias("m"), F.count("*").alias("n")
        ).filter(F.col("n") > 0)
        pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"m.{c}").cast("double").alias(tag))
                          for c in R.TEAM_METRICS])
        return one.select(F.explode(pairs).alias("p")).select("p.metric", f"p.{tag}")

    both = side(team_a, "a").join(side(team_b, "b"), "metric")
    return both.select("metric", "a", "b", (F.col("a") - F.col("b")).alias("difference"))


def radar_profiles(staged: DataFrame) -> DataFrame:
    """``season, split, name, z``: radar originals standardised within each sheet.

    Each of the eight values has its sheet mean subtracted and is divided by
    the sheet's population standard deviation (a zero deviation gives 0).
    """
    originals = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(s)
                 for s, c in RADAR_SUBJECTS]
    o = staged.select(*SHEET, "name", *originals)
    subjects = [s for s, _ in RADAR_SUBJECTS]
    stats = o.groupBy(*SHEET).agg(
        *[F.avg(s).alias(f"_m_{s}") for s in subjects], *[F.stddev_pop(s).alias(f"_s_{s}") for s in subjects]
    )
    z = [F.when(F.col(f"_s_{s}") > 0, (F.col(s) - F.col(f"_m_{s}")) / F.col(f"_s_{s}")).otherwise(F.lit(0.0))
         for s in subjects]
    return o.join(stats, SHEET).select(*SHEET, "name", F.array(*z).alias("z"))


def player_similarity(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each staged player, the ``k`` most similar players of the same sheet by radar profile.

    Distance is Euclidean over standardised radar originals; ties go by
    name.  The search is exact without comparing all pairs (see
    ``operators.neighbors``).
    """
    profiles = radar_profiles(ST.staged_players(spark, folder))
    return nearest_neighbors(profiles, SHEET, "name", "z", k).select(
        *SHEET, "name", "rank", "other", "distance"
    )


# Player records with their key, games and KDA typed by the cleaning rules (null keys dropped).
_KEYED_PLAYERS_SQL = f"""
WITH r AS (
  SELECT row_id, landed_at, record,
    CASE WHEN json_exists(record, '$.games') THEN json_extract_string(record, '$.games') ELSE '0' END AS g,
    CASE WHEN json_exists(record, '$.kda') THEN json_extract_string(record, '$.kda') ELSE '0' END AS k
  FROM player_rows
), t AS (
  SELECT row_id, landed_at,
    trim(json_extract_string(record, '$.name'), {SQL_WHITESPACE}) AS name,
    trim(json_extract_string(record, '$.season'), {SQL_WHITESPACE}) AS season,
    trim(json_extract_string(record, '$.split'), {SQL_WHITESPACE}) AS split,
    trim(g, {SQL_WHITESPACE}) AS g, trim(k, {SQL_WHITESPACE}) AS k
  FROM r
), c AS (
  SELECT row_id, landed_at,
    CASE WHEN name NOT IN ('', '-') THEN name END AS name,
    CASE WHEN season NOT IN ('', '-') THEN season END AS season,
    CASE WHEN split NOT IN ('', '-') THEN split END AS split,
    CASE WHEN g NOT IN ('', '-') AND length(g) - length(replace(g, ':', '')) <= 1 THEN replace(g, ':', '') END AS g,
    CASE WHEN k NOT IN ('', '-') AND length(k) - length(replace(k, ':', '')) <= 1 THEN replace(k, ':', '') END AS k
  FROM t
)
SELECT row_id, landed_at, name, season, split,
  CASE WHEN regexp_full_match(g, '[+-]?[0-9]+') THEN TRY_CAST(g AS INTEGER) END AS games,
  CASE WHEN regexp_full_match(k, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(k AS DOUBLE) END AS kda
FROM c WHERE name IS NOT NULL AND season IS NOT NULL AND split IS NOT NULL
"""

# Distinct players of each sheet with their first landing and order of appearance.
FIRST_APPEARANCES_SQL = f"""
WITH p AS ({_KEYED_PLAYERS_SQL}), f AS (
  SELECT season, split, name, min({{'l': landed_at, 'r': row_id}}) AS first FROM p GROUP BY season, split, name
)
SELECT season, split, name, first.l AS first_seen,
  CAST(row_number() OVER (PARTITION BY season, split ORDER BY first.l, first.r) AS INTEGER) AS ord
FROM f
"""

# For every sheet and name, the first record with its games and KDA.
FIRST_LINES_SQL = f"""
WITH p AS ({_KEYED_PLAYERS_SQL})
SELECT season, split, name, x.row_id AS row_id, x.games AS games, x.kda AS kda
FROM (SELECT season, split, name,
        arg_min({{'row_id': row_id, 'games': games, 'kda': kda}}, {{'l': landed_at, 'r': row_id}}) AS x
      FROM p GROUP BY season, split, name)
"""

# The eight capped radar points of each staged player.
RADAR_POINTS_SQL = (
    f"WITH staged AS ({PLAYER_STATE_SQL}) "
    + " UNION ALL ".join(
        f"SELECT season, split, name, '{subject}' AS subject, "
        f"least({'abs(' if subject in RADAR_ABSOLUTE else '('}coalesce(CAST({column} AS DOUBLE), 0.0)), {RADAR_CAP}) AS value, "
        f"coalesce(CAST({column} AS DOUBLE), 0.0) AS original FROM staged"
        for subject, column in RADAR_SUBJECTS
    )
)

# Every statistic of each staged player as display text, numbers with two decimals.
STAT_SHEET_SQL = (
    f"WITH staged AS ({PLAYER_STATE_SQL}) "
    + " UNION ALL ".join(
        f"SELECT season, split, name, '{c}' AS stat, "
        + (f"{c} AS value" if c in R.PLAYER_TEXT else f"printf('%.2f', CAST({c} AS DOUBLE)) AS value")
        + " FROM staged"
        for c in R.PLAYER_KEYS if c not in ("name", "country")
    )
)

# Two players' radar points side by side: by default the first two staged players in key order.
COMPARED_PLAYERS_SQL = f"""
WITH radar AS ({RADAR_POINTS_SQL}), keys AS (
  SELECT name, season, split, row_number() OVER (ORDER BY name, season, split) AS k
  FROM (SELECT DISTINCT name, season, split FROM radar)
), chosen AS (
  SELECT * FROM keys WHERE k <= 2
), picked AS (
  SELECT (SELECT min(k) FROM chosen) AS a, (SELECT max(k) FROM chosen) AS b
), side_a AS (
  SELECT subject, value, original FROM radar JOIN keys USING (name, season, split)
  WHERE k = (SELECT a FROM picked)
), side_b AS (
  SELECT subject, value, original FROM radar JOIN keys USING (name, season, split)
  WHERE k = (SELECT b FROM picked)
)
SELECT side_a.subject AS subject, side_a.value AS value_a, side_b.value AS value_b,
  side_a.original AS original_a, side_b.original AS original_b
FROM side_a JOIN side_b ON side_a.subject = side_b.subject
"""

# Two teams' season statistics side by side: by default the first two teams of the first sheet.
COMPARED_TEAMS_SQL = (
    f"WITH staged AS ({TEAM_STATE_SQL}), sheet AS ("
    "SELECT season, split FROM staged ORDER BY season, split LIMIT 1), "
    "names AS (SELECT DISTINCT name FROM staged JOIN sheet USING (season, split) ORDER BY name LIMIT 2), "
    "picked AS (SELECT min(name) AS a, max(name) AS b FROM names), "
    "rows AS (SELECT staged.* FROM staged JOIN sheet USING (season, split)), "
    "side AS (SELECT name, arg_min({" + ", ".join(f"'{c}': {c}" for c in R.TEAM_METRICS) + "}, region) AS m "
    "FROM rows GROUP BY name), "
    "a AS (SELECT m FROM side WHERE name = (SELECT a FROM picked)), "
    "b AS (SELECT m FROM side WHERE name = (SELECT b FROM picked)) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS metric, CAST(a.m.{c} AS DOUBLE) AS a, CAST(b.m.{c} AS DOUBLE) AS b, "
        f"CAST(a.m.{c} AS DOUBLE) - CAST(b.m.{c} AS DOUBLE) AS difference FROM a, b"
        for c in R.TEAM_METRICS
    )
)
