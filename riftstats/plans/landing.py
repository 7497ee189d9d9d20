"""Jobs over the landed records: cleaning, typing views and quality reports.

Each job reads only the columns it needs from the landed tables and returns
a DataFrame; none of them writes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riftstats.functions.numbers import clean_double, read_double
from riftstats.functions.scores import (
    DEFAULT_BASE_URL,
    best_of_from_score,
    flat_game_urls,
    score_pair,
    series_game_urls as game_urls_of,
)
from riftstats.functions.text import clean_text as strip_to_words
from riftstats.functions.text import first_word, sanitize_file_name, strip_percent_ends, trim_ws
from riftstats.operators import records as R
from riftstats.plans import state as ST
from riftstats.plans.staging import TYPED_MATCHES_SQL
from riftstats.sources.tables import read_table

# Leagues kept by ``filter_leagues``: the first word of the tournament name, any case.
MAIN_LEAGUES = ["LCK", "LPL", "LEC", "NLC"]


# ---------------------------------------------------------------------------
# Raw reads and value cleaning


def raw_json_read(spark: SparkSession, folder: str) -> DataFrame:
    """Landed player records read with a fixed schema that tells missing keys from nulls."""
    return R.raw_player_fields(read_table(spark, folder, "player_rows", *ST.LANDED))


def clean_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every printed player record value as text, integer and double readings."""
    return R.player_value_readings(read_table(spark, folder, "player_rows", "row_id", "record"))


def clean_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage texts of team records read in the player style and the team style.

    Player style trims and strips ``%`` and spaces from both ends before the
    usual cleaning; team style removes every ``%``.  Values stay on the
    0-100 scale.
    """
    rows = R.parse_records(read_table(spark, folder, "team_rows", "row_id", "record"),
                           R.TEAM_PCT_KEYS, "row_id")
    per_key = rows.select(
        "row_id",
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("key"), F.col(f"_r.{k}").alias("raw"),
                     F.array_contains("_keys", F.lit(k)).alias("present"))
            for k in R.TEAM_PCT_KEYS
        ])).alias("kv"),
    ).filter(F.col("kv.present")).select("row_id", "kv.key", "kv.raw")
    t = trim_ws(F.col("raw"))
    team = F.when(F.col("raw").isNotNull() & ~t.isin("", "-"),
                  read_double(trim_ws(F.regexp_replace(t, "%", ""))))
    return per_key.select(
        "row_id", "key", "raw",
        clean_double(strip_percent_ends(F.col("raw"))).alias("player_style"),
        team.alias("team_style"),
    )


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Player names stripped of everything but letters, digits, ``_``, ``.`` and white space."""
    rows = read_table(spark, folder, "player_rows", "row_id", "record")
    named = rows.select("row_id", R._text_record(F.col("record"), ["name"])["name"].alias("name"))
    return named.filter(F.col("name").isNotNull()).select(
        "row_id", "name", strip_to_words(F.col("name")).alias("cleaned")
    )


def _tournament_names(spark: SparkSession, folder: str) -> DataFrame:
    el = R.tournament_elements(
        read_table(spark, folder, "tournament_docs", "doc_id", "landed_at", "season", "body")
    )
    return el.select(F.col("trname_text").alias("trname")).filter(F.col("trname").isNotNull()).distinct()


def sanitize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed tournament name made safe as a file name."""
    return _tournament_names(spark, folder).select("trname", sanitize_file_name(F.col("trname")).alias("safe"))


def filter_leagues(spark: SparkSession, folder: str, leagues: list[str] = MAIN_LEAGUES) -> DataFrame:
    """Tournaments of the main leagues, by the first word of their name in any case."""
    names = _tournament_names(spark, folder)
    keep = F.upper(first_word(F.col("trname"))).isin([x.upper() for x in leagues])
    return names.filter(keep).select(F.col("trname").alias("tournament_name"))


# ---------------------------------------------------------------------------
# Tournament lists


def flatten_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tournament of each landed list, carrying the doc's season."""
    el = R.tournament_elements(
        read_table(spark, folder, "tournament_docs", "doc_id", "landed_at", "season", "body")
    )
    return el.select(
        "doc_id", "landed_at", "season", "pos",
        *[F.col(f"{f}_text").alias(f) for f in R.TOURNAMENT_FIELDS],
    )


def format_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Mean game lengths in seconds as ``m:ss`` text and the stored ``mmss`` integer."""
    el = R.tournament_elements(
        read_table(spark, folder, "tournament_docs", "doc_id", "landed_at", "season", "body")
    )
    seconds = el.select("doc_id", "pos", R.mean_seconds(F.col("avgtime_json"), F.col("avgtime_text")).alias("s"))
    return seconds.select(
        "doc_id", "pos", R.duration_text(F.col("s")).alias("text"), R.duration_mmss(F.col("s")).alias("mmss")
    )


def type_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed tournament element typed into the seven staging columns, unmerged."""
    return ST.typed_tournaments(spark, folder).select("doc_id", "pos", *R.TOURNAMENT_COLUMNS)


# ---------------------------------------------------------------------------
# Series records


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "match_rows", "row_id", "record")
    v = F.try_parse_json("record")
    return rows.select(
        "row_id",
        F.try_variant_get(v, "$.score", "string").alias("score"),
        F.try_variant_get(v, "$.match_url", "string").alias("match_url"),
        F.try_variant_get(v, "$.game_urls", "variant").alias("game_urls"),
    )


def parse_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed series score split into two team scores; unreadable scores read as zero."""
    s = _scores(spark, folder).select("row_id", score_pair(F.col("score")).alias("p"))
    return s.select("row_id", "p.team1_score", "p.team2_score")


def infer_best_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed series' best-of count inferred from its score."""
    return _scores(spark, folder).select("row_id", best_of_from_score(F.col("score")).alias("bo"))


def series_game_urls(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Each landed series' game page URLs from its summary link and score."""
    s = _scores(spark, folder)
    return s.select("row_id", game_urls_of(F.col("match_url"), F.col("score"), base_url).alias("urls"))


def flatten_game_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The landed game URL value of each series, whatever its form, as one row per URL."""
    s = _scores(spark, folder).select("row_id", flat_game_urls(F.col("game_urls")).alias("urls"))
    return s.select("row_id", F.posexplode("urls").alias("pos", "url")).select(
        "row_id", F.col("pos").cast("int").alias("pos"), "url"
    )


def type_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed series record typed into the 15 staging columns, unmerged."""
    return ST.typed_matches(spark, folder).select("row_id", *R.MATCH_COLUMNS)


def late_landings(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Series records that landed more than ``days`` days after the series date."""
    typed = ST.typed_matches(spark, folder).filter(F.col("date").isNotNull())
    late = typed.select(
        "row_id", "match_name", "date", "landed_at",
        F.datediff(F.to_date("landed_at"), F.col("date")).alias("days_late"),
    )
    return late.filter(F.col("days_late") > days)


# Expected JSON type of each series field, in validation order.
MATCH_FIELD_TYPES = [
    ("match_name", "str"), ("tournament", "str"), ("match_url", "str"), ("team1", "str"),
    ("team2", "str"), ("winner", "str"), ("loser", "str"), ("score", "str"),
    ("match_type", "str"), ("patch", "str"), ("date", "str"), ("BO", "int"), ("game_urls", "list"),
]


def json_type_name(v: Column) -> Column:
    """Type name of a VARIANT value as JSON decoding names it (str, int, float, bool, list, dict)."""
    t = F.schema_of_variant(v)
    return (
        F.when(t == "STRING", F.lit("str"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("int"))
        .when(t.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("int"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("float"))
        .when(t == "BOOLEAN", F.lit("bool"))
        .when(t.startswith("ARRAY"), F.lit("list"))
        .when(t.startswith("OBJECT"), F.lit("dict"))
    )


def validate_types(spark: SparkSession, folder: str) -> DataFrame:
    """Landed series records whose JSON values have the wrong type for the match schema.

    NULL and missing values pass; a boolean passes as an integer.  ``first``
    marks the earliest bad record by (landed_at, row_id).
    """
    rows = read_table(spark, folder, "match_rows", *ST.LANDED)
    v = rows.select("row_id", "landed_at", "record", F.try_parse_json("record").alias("_v"))
    errors = []
    for field, expected in MATCH_FIELD_TYPES:
        got = json_type_name(F.try_variant_get("_v", f"$.{field}", "variant"))
        if expected == "int":  # a parsed 3.0 looks like 3, its text does not
            got = F.when((got == "int") & F.get_json_object("record", f"$.{field}").rlike("[.eE]"), F.lit("float")).otherwise(got)
        ok = got.isNull() | (got == expected)
        if expected == "int":
            ok = ok | (got == "bool")
        errors.append(F.when(~ok, F.format_string(f"{field} should be {expected}, got %s", got)))
    checked = v.select("row_id", "landed_at", F.filter(F.array(*errors), lambda e: e.isNotNull()).alias("errors"))
    bad = checked.filter(F.size("errors") > 0).withColumn("_seq", F.struct("landed_at", "row_id"))
    earliest = bad.agg(F.min("_seq").alias("_seq")).withColumn("_first", F.lit(True))
    return bad.join(earliest, "_seq", "left").select(
        "row_id", "errors", F.coalesce("_first", F.lit(False)).alias("first")
    )


# ---------------------------------------------------------------------------
# Typing views


def type_players(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed player record typed into the 27 staging columns, unmerged."""
    return ST.typed_players(spark, folder).select("row_id", *R.PLAYER_KEYS)


def type_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed team record typed strictly, with the columns that did not read."""
    return ST.typed_teams(spark, folder).select("row_id", *R.TEAM_COLUMNS, "bad_columns")


def type_games(spark: SparkSession, folder: str) -> DataFrame:
    """Team game rows rendered for a text sink: the three lists become JSON text."""
    rows = ST.team_game_rows(spark, folder)
    return rows.select(
        "row_id", "team", "side", "result", "kills", "towers", "dragons", "barons", "gold",
        "first_blood", "first_tower",
        F.to_json("dragon_types").alias("dragon_types"),
        F.to_json("bans").alias("bans"),
        F.to_json("picks").alias("picks"),
        "game_url",
    )


# ---------------------------------------------------------------------------
# Quality reports

LANDED_TABLES = ["player_rows", "team_rows", "match_rows", "team_game_rows", "player_game_rows"]


def landing_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records that arrived more than once unchanged at the same landing time.

    Records are first counted by a hash; only those whose hash repeats are
    grouped by their values.
    """
    parts = []
    for name in LANDED_TABLES:
        df = read_table(spark, folder, name)
        same = [f for f in df.schema if f.name != "row_id"]
        # A hash takes list elements one by one and skips nulls, so lists go in as text and nulls are told apart.
        values = [F.to_json(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name) for f in same]
        hashed = df.withColumn("_hash", F.xxhash64(*values, F.array(*[F.col(f.name).isNull() for f in same])))
        repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
        groups = hashed.join(repeated, "_hash", "left_semi").groupBy(*[f.name for f in same]).agg(F.min("row_id").alias("first_id"), F.count("*").alias("copies"))
        parts.append(groups.filter(F.col("copies") > 1).select(F.lit(name).alias("source"), "first_id", "copies"))
    return reduce(DataFrame.unionByName, parts)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation of the staging column rules in typed tournament and team records.

    Names must be present and at most 255 characters; region, season and
    split at most 10 (a NULL passes a length rule).  A team key held by more
    than one record of the same landing violates the unique key.
    """
    tour = ST.typed_tournaments(spark, folder).select(
        F.lit("tournament").alias("source"),
        (F.col("doc_id") * 100000 + F.col("pos")).alias("id"),
        F.col("tournament_name").alias("name"), "region", "season", F.lit(None).cast("string").alias("split"),
    )
    teams = ST.typed_teams(spark, folder)
    team = teams.select(F.lit("team").alias("source"), F.col("row_id").alias("id"), "name", "region", "season", "split")
    name_col = {"tournament": "tournament_name", "team": "name"}

    def rules(df: DataFrame, source: str) -> DataFrame:
        checks = [
            F.when(F.col("name").isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(name_col[source]).alias("column"))),
            F.when(F.length("name") > R.MAX_NAME_LENGTH,
                   F.struct(F.lit("max_length").alias("rule"), F.lit(name_col[source]).alias("column"))),
        ]
        for c in ["region", "season"] + (["split"] if source == "team" else []):
            checks.append(F.when(F.length(c) > R.MAX_CODE_LENGTH,
                                 F.struct(F.lit("max_length").alias("rule"), F.lit(c).alias("column"))))
        v = df.select("source", "id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
        return v.select("source", F.col("id").cast("long").alias("id"), "v.rule", "v.column")

    dup_keys = teams.groupBy("landed_at", *R.TEAM_KEY).agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    unique = teams.join(dup_keys, ["landed_at", *R.TEAM_KEY], "left_semi").select(
        F.lit("team").alias("source"), F.col("row_id").cast("long").alias("id"),
        F.lit("unique_key").alias("rule"), F.lit(",".join(R.TEAM_KEY)).alias("column"),
    )
    return rules(tour, "tournament").unionByName(rules(team, "team")).unionByName(unique)


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Game records whose game is unknown to the level above them.

    ``player_game``: a player line whose game URL has no team game row.
    ``team_game``: a team game row whose URL is in no landed series' game
    list.  A NULL reference passes; one row per orphan value with its count.
    """
    pg = read_table(spark, folder, "player_game_rows", "game_url").filter(F.col("game_url").isNotNull())
    tg = read_table(spark, folder, "team_game_rows", "game_url").filter(F.col("game_url").isNotNull())
    series_urls = flatten_game_urls(spark, folder).select(F.col("url").alias("game_url"))
    orphans_pg = pg.join(tg.distinct(), "game_url", "left_anti")
    orphans_tg = tg.join(series_urls.distinct(), "game_url", "left_anti")

    def count(df: DataFrame, check: str) -> DataFrame:
        return df.groupBy("game_url").agg(F.count("*").alias("rows")).select(
            F.lit(check).alias("check"), "game_url", "rows"
        )

    return count(orphans_pg, "player_game").unionByName(count(orphans_tg, "team_game"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what some of these jobs return.

# Team scores of each series: parts of the score split on '-', trimmed.
SCORE_PAIRS_SQL = """
WITH s AS (
  SELECT row_id, string_split(coalesce(json_extract_string(record, '$.score'), ''), '-') AS parts
  FROM match_rows
), v AS (
  SELECT row_id, trim(parts[1]) AS a, trim(parts[2]) AS b FROM s
), r AS (
  SELECT row_id,
    CASE WHEN a IS NULL OR a = '' THEN 0
         WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS INTEGER) END AS x,
    CASE WHEN b IS NULL OR b = '' THEN 0
         WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS INTEGER) END AS y
  FROM v
)
SELECT row_id,
  CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN x ELSE 0 END AS team1_score,
  CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN y ELSE 0 END AS team2_score
FROM r
"""

# Best-of count of each series: 2 * (largest part) - 1 when every part is an integer.
BEST_OF_SQL = """
WITH s AS (
  SELECT row_id, json_extract_string(record, '$.score') AS score FROM match_rows
), p AS (
  SELECT row_id, score,
    list_transform(string_split(score, '-'), lambda x: trim(x)) AS parts
  FROM s
)
SELECT row_id,
  CASE WHEN score IS NULL OR NOT contains(score, '-') THEN NULL
       WHEN list_bool_and(list_transform(parts, lambda x: regexp_full_match(x, '[+-]?[0-9]+')
                                                       AND TRY_CAST(x AS INTEGER) IS NOT NULL))
       THEN 2 * list_max(list_transform(parts, lambda x: TRY_CAST(x AS INTEGER))) - 1
  END AS bo
FROM p
"""

# Distinct landed tournament names (string content, or a number's spelling).
_TOURNAMENT_NAMES_SQL = """
WITH docs AS (
  SELECT body FROM tournament_docs WHERE json_valid(body)
), elems AS (
  SELECT unnest(from_json(body, '["JSON"]')) AS el FROM docs WHERE json_type(body) = 'ARRAY'
)
SELECT DISTINCT json_extract_string(el, '$.trname') AS trname
FROM elems WHERE json_extract_string(el, '$.trname') IS NOT NULL
"""

# Every landed tournament name with the characters unsafe in file names replaced.
SAFE_NAMES_SQL = f"""
WITH names AS ({_TOURNAMENT_NAMES_SQL})
SELECT trname, translate(trname, '\\/*?:"<>|', '_________') AS safe FROM names
"""

# Tournament names whose first word is one of the main leagues, any case.
MAIN_LEAGUE_NAMES_SQL = f"""
WITH names AS ({_TOURNAMENT_NAMES_SQL})
SELECT trname AS tournament_name FROM names
WHERE upper(regexp_extract(trname, '^\\s*(\\S+)', 1)) IN ('LCK', 'LPL', 'LEC', 'NLC')
"""

# Series records landed more than 30 days after their date.
LATE_SERIES_SQL = """
WITH t AS (
  SELECT row_id, landed_at,
    CASE WHEN json_exists(record, '$.match_name') THEN json_extract_string(record, '$.match_name')
         ELSE '' END AS match_name,
    json_extract_string(record, '$.date') AS d
  FROM match_rows
), typed AS (
  SELECT row_id, landed_at, match_name,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(strptime(d, '%Y-%m-%d') AS DATE) END AS date
  FROM t
)
SELECT row_id, match_name, date, landed_at,
  CAST(date_diff('day', date, CAST(landed_at AS DATE)) AS INTEGER) AS days_late
FROM typed
WHERE date IS NOT NULL AND date_diff('day', date, CAST(landed_at AS DATE)) > 30
"""

# Landed records that arrived more than once, equal in every column but row_id.
REPEATED_LANDINGS_SQL = """
SELECT 'player_rows' AS source, min(row_id) AS first_id, count(*) AS copies
FROM player_rows GROUP BY landed_at, record HAVING count(*) > 1
UNION ALL
SELECT 'team_rows', min(row_id), count(*) FROM team_rows GROUP BY landed_at, record HAVING count(*) > 1
UNION ALL
SELECT 'match_rows', min(row_id), count(*) FROM match_rows GROUP BY landed_at, record HAVING count(*) > 1
UNION ALL
SELECT 'team_game_rows', min(row_id), count(*) FROM team_game_rows
GROUP BY landed_at, game_url, team, side, result, kills, towers, dragons, barons, gold,
         first_blood, first_tower, dragon_types, bans, picks
HAVING count(*) > 1
UNION ALL
SELECT 'player_game_rows', min(row_id), count(*) FROM player_game_rows
GROUP BY landed_at, game_url, game_number, player_name, team_side, champion, kills, deaths, assists, cs
HAVING count(*) > 1
"""

# Game URLs unknown to the level above: player lines without a team game row,
# team game rows in no landed series' game list.
ORPHAN_GAMES_SQL = """
WITH v AS (
  SELECT json_extract(record, '$.game_urls') AS g FROM match_rows
), w AS (
  SELECT CASE WHEN json_type(g) = 'VARCHAR' AND json_valid(g ->> '$')
                   AND json_type(TRY_CAST(g ->> '$' AS JSON)) = 'ARRAY'
              THEN TRY_CAST(g ->> '$' AS JSON) ELSE g END AS g
  FROM v
), elems AS (
  SELECT unnest(from_json(g, '["JSON"]')) AS e FROM w WHERE json_type(g) = 'ARRAY'
), urls AS (
  SELECT unnest(from_json(e, '["VARCHAR"]')) AS url FROM elems WHERE json_type(e) = 'ARRAY'
  UNION ALL
  SELECT e ->> '$' FROM elems WHERE json_type(e) = 'VARCHAR'
  UNION ALL
  SELECT g ->> '$' FROM w
  WHERE json_type(g) = 'VARCHAR' AND (g ->> '$') <> 'None'
    AND NOT coalesce(json_valid(g ->> '$') AND json_type(TRY_CAST(g ->> '$' AS JSON)) = 'ARRAY', false)
), known AS (
  SELECT DISTINCT url FROM urls WHERE url IS NOT NULL
), tg AS (
  SELECT game_url FROM team_game_rows WHERE game_url IS NOT NULL
), pg AS (
  SELECT game_url FROM player_game_rows WHERE game_url IS NOT NULL
)
SELECT 'player_game' AS "check", game_url, count(*) AS rows
FROM pg WHERE game_url NOT IN (SELECT game_url FROM tg) GROUP BY game_url
UNION ALL
SELECT 'team_game' AS "check", game_url, count(*) AS rows
FROM tg WHERE game_url NOT IN (SELECT url FROM known) GROUP BY game_url
"""

# The white-space characters trimmed from printed values, spelled for SQL.
SQL_WHITESPACE = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || " \
    "chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || " \
    "chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || " \
    "chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)"

# Text, integer and double readings of every string or null value of every player record.
VALUE_READINGS_SQL = f"""
WITH kv AS (
  SELECT row_id, unnest(json_keys(record)) AS key, record FROM player_rows WHERE json_type(record) = 'OBJECT'
), v AS (
  SELECT row_id, key, json_extract(record, '$."' || key || '"') AS j FROM kv
), raw AS (
  SELECT row_id, key, CASE WHEN json_type(j) = 'VARCHAR' THEN j ->> '$' END AS raw
  FROM v WHERE json_type(j) IN ('VARCHAR', 'NULL')
), t AS (
  SELECT row_id, key, raw, trim(raw, {SQL_WHITESPACE}) AS t FROM raw
), s AS (
  SELECT row_id, key, raw, CASE WHEN t NOT IN ('', '-') THEN t END AS as_string FROM t
), d AS (
  SELECT *, CASE WHEN length(as_string) - length(replace(as_string, ':', '')) <= 1
                 THEN replace(as_string, ':', '') END AS n
  FROM s
)
SELECT row_id, key, raw, as_string,
  CASE WHEN regexp_full_match(n, '[+-]?[0-9]+') THEN TRY_CAST(n AS INTEGER) END AS as_int,
  CASE WHEN regexp_full_match(n, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(n AS DOUBLE) END AS as_double
FROM d
"""

# One row per URL of each landed series' game URL value, with its position.
FLAT_GAME_URLS_SQL = f"""
WITH t AS (SELECT row_id, game_urls FROM ({TYPED_MATCHES_SQL}))
SELECT row_id, CAST(i - 1 AS INTEGER) AS pos, game_urls[i] AS url
FROM (SELECT row_id, game_urls, unnest(range(1, len(game_urls) + 1)) AS i FROM t)
"""

# Each series' game page URLs: consecutive ids from the summary link's id, as many as the score's sum.
SERIES_GAME_URLS_SQL = """
WITH s AS (
  SELECT row_id, json_extract_string(record, '$.match_url') AS u, json_extract_string(record, '$.score') AS score
  FROM match_rows
), p AS (
  SELECT row_id, TRY_CAST(NULLIF(regexp_extract(u, '/game/stats/([0-9]+)/page-summary/', 1), '') AS BIGINT) AS base,
    score, list_transform(string_split(score, '-'), lambda x: trim(x)) AS parts
  FROM s
), n AS (
  SELECT row_id, base,
    CASE WHEN score IS NULL THEN 1
         WHEN list_bool_and(list_transform(parts, lambda x: regexp_full_match(x, '[+-]?[0-9]+')
                                                         AND TRY_CAST(x AS INTEGER) IS NOT NULL))
         THEN CAST(list_sum(list_transform(parts, lambda x: TRY_CAST(x AS BIGINT))) AS BIGINT)
         ELSE 1 END AS n
  FROM p
)
SELECT row_id,
  CASE WHEN base IS NULL OR n <= 0 THEN CAST([] AS VARCHAR[])
       ELSE list_transform(range(CAST(0 AS BIGINT), n), lambda i:
              'https://stats.site.invalid/game/stats/' || CAST(base + i AS VARCHAR) || '/page-game/') END AS urls
FROM n
"""


def _sql_cleaned(value: str) -> str:
    """SQL for the trimmed text of ``value`` with "" and "-" read as NULL."""
    t = f"trim({value}, {SQL_WHITESPACE})"
    return f"CASE WHEN {t} NOT IN ('', '-') THEN {t} END"


def _sql_number(text: str, integer: bool) -> str:
    """SQL reading cleaned ``text`` as an integer or a decimal, one clock colon deleted."""
    n = f"(CASE WHEN length({text}) - length(replace({text}, ':', '')) <= 1 THEN replace({text}, ':', '') END)"
    if integer:
        return f"(CASE WHEN regexp_full_match({n}, '[+-]?[0-9]+') THEN TRY_CAST({n} AS INTEGER) END)"
    pattern = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({n}, '{pattern}') THEN TRY_CAST({n} AS DOUBLE) END)"


def _sql_player_column(key: str) -> str:
    raw = f"json_extract_string(record, '$.{key}')"
    if key in R.PLAYER_TEXT:
        return f"{_sql_cleaned(raw)} AS {key}"
    if key in R.PLAYER_PCT_STRIPPED:
        raw = f"trim(trim({raw}, {SQL_WHITESPACE}), '% ')"
    value = _sql_number(_sql_cleaned(raw), key in R.PLAYER_INTS)
    if key not in R.PLAYER_PCT_STRIPPED:
        zero = "0" if key in R.PLAYER_INTS else "0.0"
        value = f"CASE WHEN json_exists(record, '$.{key}') THEN {value} ELSE {zero} END"
    return f"{value} AS {key}"


# Each landed player record typed into the 27 staging columns, with its landing time.
TYPED_PLAYER_LINES_SQL = (
    "SELECT row_id, landed_at, " + ", ".join(_sql_player_column(k) for k in R.PLAYER_KEYS) + " FROM player_rows"
)

# Each landed player record typed into the 27 staging columns.
TYPED_PLAYERS_SQL = f"SELECT row_id, {', '.join(R.PLAYER_KEYS)} FROM ({TYPED_PLAYER_LINES_SQL})"

# Player staging state: ten columns from the latest record, the others from the first.
PLAYER_STATE_SQL = (
    f"WITH typed AS ({TYPED_PLAYER_LINES_SQL}), m AS (SELECT name, season, split, "
    + "arg_max({" + ", ".join(f"'{c}': {c}" for c in R.PLAYER_UPDATED) + "}, {'l': landed_at, 'r': row_id}) AS u, "
    + "arg_min({" + ", ".join(f"'{c}': {c}" for c in R.PLAYER_FROZEN) + "}, {'l': landed_at, 'r': row_id}) AS f "
    + "FROM typed WHERE name IS NOT NULL AND season IS NOT NULL AND split IS NOT NULL "
    + "GROUP BY name, season, split) SELECT "
    + ", ".join(c if c in R.PLAYER_KEY else (f"u.{c} AS {c}" if c in R.PLAYER_UPDATED else f"f.{c} AS {c}")
                for c in R.PLAYER_KEYS)
    + " FROM m"
)

# Each landed player record's 27 keys as landed text, the missing keys and the record if it is no object.
RAW_PLAYER_FIELDS_SQL = (
    "SELECT row_id, landed_at, "
    + ", ".join(f"CASE WHEN json_type(record) = 'OBJECT' THEN json_extract_string(record, '$.{k}') END AS {k}"
                for k in R.PLAYER_KEYS)
    + ", CASE WHEN json_type(record) = 'OBJECT' THEN list_sort(list_filter(["
    + ", ".join(f"'{k}'" for k in R.PLAYER_KEYS)
    + "], lambda k: NOT json_exists(record, '$.' || k))) END AS missing_keys"
    + ", CASE WHEN json_type(record) <> 'OBJECT' THEN record END AS corrupt FROM player_rows"
)

# Team game rows for a text sink: the three lists as JSON text.
TEAM_GAMES_AS_TEXT_SQL = """
SELECT row_id, team, side, result, kills, towers, dragons, barons, gold, first_blood, first_tower,
  CAST(to_json(dragon_types) AS VARCHAR) AS dragon_types, CAST(to_json(bans) AS VARCHAR) AS bans,
  CAST(to_json(picks) AS VARCHAR) AS picks, game_url
FROM team_game_rows
"""


def _sql_json_text(j: str) -> str:
    """SQL for a JSON value as text: a string's content, another value's JSON spelling, NULL for null."""
    return (f"CASE WHEN {j} IS NULL OR json_type({j}) = 'NULL' THEN NULL "
            f"WHEN json_type({j}) = 'VARCHAR' THEN {j} ->> '$' ELSE CAST({j} AS VARCHAR) END")


def _sql_whole_number(j: str, text: str) -> str:
    """SQL reading a JSON value as an integer: numbers truncated, strings holding an integer."""
    return (f"CASE WHEN json_type({j}) = 'VARCHAR' THEN "
            f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END) "
            f"WHEN json_type({j}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN TRY_CAST(trunc(CAST({j} AS DOUBLE)) AS INTEGER) END")


# One row per element of each landed tournament list, its fields as text.
TOURNAMENT_ELEMENTS_SQL = f"""
WITH docs AS (
  SELECT doc_id, landed_at, season, body FROM tournament_docs
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
), el AS (
  SELECT doc_id, landed_at, season, unnest(from_json(body, '["JSON"]')) AS el,
    unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS pos
  FROM docs
)
SELECT doc_id, landed_at, season, CAST(pos AS INTEGER) AS pos,
  {", ".join(f"{_sql_json_text(f'(el -> {chr(39)}$.{f}{chr(39)})')} AS {f}" for f in R.TOURNAMENT_FIELDS)},
  {", ".join(f"(el -> '$.{f}') AS {f}_json" for f in ("nbgames", "avgtime"))}
FROM el
"""

# Each landed tournament element with its fields as text.
FLAT_TOURNAMENTS_SQL = f"""
SELECT doc_id, landed_at, season, pos, {", ".join(R.TOURNAMENT_FIELDS)} FROM ({TOURNAMENT_ELEMENTS_SQL})
"""

# Mean game length of each tournament element: seconds, m:ss text and the mmss integer.
_DURATIONS_SQL = f"""
WITH e AS ({TOURNAMENT_ELEMENTS_SQL}), s AS (
  SELECT *, {_sql_whole_number("avgtime_json", f"trim(avgtime, {SQL_WHITESPACE})")} AS s FROM e
)
SELECT *, CASE WHEN s IS NOT NULL THEN printf('%d:%02d', CAST(floor(s / 60) AS BIGINT), ((s % 60) + 60) % 60)
  END AS text FROM s
"""

DURATIONS_SQL = f"""
SELECT doc_id, pos, text,
  CASE WHEN regexp_full_match(replace(text, ':', ''), '[+-]?[0-9]+') THEN TRY_CAST(replace(text, ':', '') AS INTEGER) END
    AS mmss
FROM ({_DURATIONS_SQL})
"""

_YMD = "(CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') " \
       "THEN TRY_CAST(strptime({0}, '%Y-%m-%d') AS DATE) END)"


def _sql_tournament_text(f: str) -> str:
    t = f"trim({f}, {SQL_WHITESPACE})"
    return f"(CASE WHEN {t} NOT IN ('', '-') THEN {t} END)"


# Each landed tournament element typed into the seven staging columns, with its landing order.
TYPED_TOURNAMENT_LINES_SQL = f"""
SELECT doc_id, landed_at, pos,
  {_sql_tournament_text("trname")} AS tournament_name,
  {_sql_tournament_text("region")} AS region,
  {_YMD.format(_sql_tournament_text("firstgame"))} AS first_game,
  {_YMD.format(_sql_tournament_text("lastgame"))} AS last_game,
  {_sql_whole_number("nbgames_json", _sql_tournament_text("nbgames"))} AS number_of_games,
  CASE WHEN regexp_full_match(replace(text, ':', ''), '[+-]?[0-9]+') THEN TRY_CAST(replace(text, ':', '') AS INTEGER) END
    AS game_duration,
  season
FROM ({_DURATIONS_SQL})
"""

TYPED_TOURNAMENTS_SQL = f"""
SELECT doc_id, pos, {", ".join(R.TOURNAMENT_COLUMNS)} FROM ({TYPED_TOURNAMENT_LINES_SQL})
"""

# Tournament staging state: region, first game and season first seen; the rest latest.
TOURNAMENT_STATE_SQL = f"""
WITH typed AS ({TYPED_TOURNAMENT_LINES_SQL}), ok AS (
  SELECT * FROM typed
  WHERE tournament_name IS NOT NULL AND coalesce(length(region) <= 10, true) AND coalesce(length(season) <= 10, true)
), m AS (
  SELECT tournament_name,
    arg_min({{'region': region, 'first_game': first_game, 'season': season}},
            {{'l': landed_at, 'd': doc_id, 'p': pos}}) AS f,
    arg_max({{'last_game': last_game, 'number_of_games': number_of_games, 'game_duration': game_duration}},
            {{'l': landed_at, 'd': doc_id, 'p': pos}}) AS u
  FROM ok GROUP BY tournament_name
)
SELECT tournament_name, f.region AS region, f.first_game AS first_game, u.last_game AS last_game,
  u.number_of_games AS number_of_games, u.game_duration AS game_duration, f.season AS season
FROM m
"""

# Distinct staged tournament names, and the match list URL of each.
STAGED_TOURNAMENT_NAMES_SQL = f"SELECT DISTINCT tournament_name FROM ({TOURNAMENT_STATE_SQL})"
TOURNAMENT_PAGE_URLS_SQL = f"""
SELECT tournament_name,
  'https://stats.site.invalid/tournament/tournament-matchlist/' || tournament_name || '/' AS url
FROM ({STAGED_TOURNAMENT_NAMES_SQL})
"""


def _sql_team_metric(key: str, column: str) -> tuple[str, str]:
    """(value, is_bad) SQL of one team metric by the strict reading rules."""
    raw = f"json_extract_string(record, '$.\"{key}\"')"
    t = f"trim({raw}, {SQL_WHITESPACE})"
    blank = f"({raw} IS NULL OR {t} IN ('', '-'))"
    stripped = t
    if key in R.TEAM_PCT_KEYS:
        stripped = f"replace({stripped}, '%', '')"
    if column == "game_duration":
        stripped = f"replace({stripped}, ':', '')"
    stripped = f"trim({stripped}, {SQL_WHITESPACE})"
    if column in R.TEAM_INTS:
        read = f"(CASE WHEN regexp_full_match({stripped}, '[+-]?[0-9]+') THEN TRY_CAST({stripped} AS INTEGER) END)"
    else:
        pattern = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
        read = f"(CASE WHEN regexp_full_match({stripped}, '{pattern}') THEN TRY_CAST({stripped} AS DOUBLE) END)"
    return f"(CASE WHEN NOT {blank} THEN {read} END)", f"(NOT {blank} AND {read} IS NULL)"


def _sql_team_columns() -> str:
    cols, bad = [], []
    for key, column in zip(R.TEAM_SITE_KEYS, R.TEAM_COLUMNS):
        if column in R.TEAM_TEXT:
            cols.append(f"CASE WHEN json_exists(record, '$.{key}') THEN json_extract_string(record, '$.{key}') "
                        f"ELSE '' END AS {column}")
            continue
        value, is_bad = _sql_team_metric(key, column)
        cols.append(f"{value} AS {column}")
        bad.append(f"CASE WHEN {is_bad} THEN '{column}' END")
    cols.append(f"list_filter([{', '.join(bad)}], lambda x: x IS NOT NULL) AS bad_columns")
    return ", ".join(cols)


# Each landed team record typed strictly, with its landing time and the columns that did not read.
TYPED_TEAM_LINES_SQL = f"SELECT row_id, landed_at, {_sql_team_columns()} FROM team_rows"

TYPED_TEAMS_SQL = f"SELECT row_id, {', '.join(R.TEAM_COLUMNS)}, bad_columns FROM ({TYPED_TEAM_LINES_SQL})"

# Team staging state: clean records only, every metric from the latest record.
TEAM_STATE_SQL = (
    f"WITH typed AS ({TYPED_TEAM_LINES_SQL}), m AS (SELECT name, region, season, split, arg_max({{"
    + ", ".join(f"'{c}': {c}" for c in R.TEAM_METRICS)
    + "}, {'l': landed_at, 'r': row_id}) AS u FROM typed "
    + "WHERE len(bad_columns) = 0 AND coalesce(length(region) <= 10, true) "
    + "GROUP BY name, region, season, split) SELECT "
    + ", ".join(c if c in R.TEAM_TEXT else f"u.{c} AS {c}" for c in R.TEAM_COLUMNS)
    + " FROM m"
)

# Percentage texts of team records in the player style and the team style.
PERCENT_READINGS_SQL = " UNION ALL ".join(
    f"""SELECT row_id, '{k}' AS key, json_extract_string(record, '$.{k}') AS raw,
      {_sql_number(_sql_cleaned(f"trim(trim(json_extract_string(record, '$.{k}'), {SQL_WHITESPACE}), '% ')"), False)}
        AS player_style,
      CASE WHEN json_extract_string(record, '$.{k}') IS NOT NULL
                AND trim(json_extract_string(record, '$.{k}'), {SQL_WHITESPACE}) NOT IN ('', '-')
           THEN (CASE WHEN regexp_full_match(trim(replace(trim(json_extract_string(record, '$.{k}'), {SQL_WHITESPACE}),
                                                     '%', ''), {SQL_WHITESPACE}),
                                            '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(trim(replace(trim(json_extract_string(record, '$.{k}'), {SQL_WHITESPACE}), '%', ''),
                                         {SQL_WHITESPACE}) AS DOUBLE) END)
      END AS team_style
    FROM team_rows WHERE json_exists(record, '$.{k}')"""
    for k in R.TEAM_PCT_KEYS
)

# Violations of the staging column rules in typed tournament and team records.
CONSTRAINT_VIOLATIONS_SQL = f"""
WITH t AS (
  SELECT 'tournament' AS source, CAST(doc_id * 100000 + pos AS BIGINT) AS id, tournament_name AS name,
    'tournament_name' AS name_column, region, season, CAST(NULL AS VARCHAR) AS split
  FROM ({TYPED_TOURNAMENT_LINES_SQL})
), m AS (
  SELECT 'team' AS source, row_id AS id, name, 'name' AS name_column, region, season, split, landed_at
  FROM ({TYPED_TEAM_LINES_SQL})
), rules AS (
  SELECT source, id, 'not_null' AS rule, name_column AS "column" FROM t WHERE name IS NULL
  UNION ALL SELECT source, id, 'max_length', name_column FROM t WHERE length(name) > 255
  UNION ALL SELECT source, id, 'max_length', 'region' FROM t WHERE length(region) > 10
  UNION ALL SELECT source, id, 'max_length', 'season' FROM t WHERE length(season) > 10
  UNION ALL SELECT source, id, 'not_null', name_column FROM m WHERE name IS NULL
  UNION ALL SELECT source, id, 'max_length', name_column FROM m WHERE length(name) > 255
  UNION ALL SELECT source, id, 'max_length', 'region' FROM m WHERE length(region) > 10
  UNION ALL SELECT source, id, 'max_length', 'season' FROM m WHERE length(season) > 10
  UNION ALL SELECT source, id, 'max_length', 'split' FROM m WHERE length(split) > 10
), dup AS (
  SELECT landed_at, name, region, season, split FROM m
  GROUP BY landed_at, name, region, season, split HAVING count(*) > 1
)
SELECT * FROM rules
UNION ALL
SELECT 'team', m.id, 'unique_key', 'name,region,season,split'
FROM m JOIN dup ON m.landed_at = dup.landed_at AND m.name IS NOT DISTINCT FROM dup.name
  AND m.region IS NOT DISTINCT FROM dup.region AND m.season IS NOT DISTINCT FROM dup.season
  AND m.split IS NOT DISTINCT FROM dup.split
"""


def _sql_type_name(j: str) -> str:
    return (f"CASE json_type({j}) WHEN 'VARCHAR' THEN 'str' WHEN 'BIGINT' THEN 'int' WHEN 'UBIGINT' THEN 'int' "
            f"WHEN 'HUGEINT' THEN 'int' WHEN 'DOUBLE' THEN 'float' WHEN 'BOOLEAN' THEN 'bool' "
            f"WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'dict' END")


def _sql_type_error(field: str, expected: str) -> str:
    got = _sql_type_name(f"json_extract(record, '$.{field}')")
    ok = f"({got} IS NULL OR {got} = '{expected}'" + (f" OR {got} = 'bool'" if expected == "int" else "") + ")"
    return f"CASE WHEN NOT {ok} THEN '{field} should be {expected}, got ' || {got} END"


# Landed series records whose JSON values have the wrong type, the earliest marked first.
TYPE_ERRORS_SQL = f"""
WITH e AS (
  SELECT row_id, landed_at,
    list_filter([{", ".join(_sql_type_error(f, t) for f, t in MATCH_FIELD_TYPES)}], lambda x: x IS NOT NULL) AS errors
  FROM match_rows
), bad AS (SELECT * FROM e WHERE len(errors) > 0)
SELECT row_id, errors, row_number() OVER (ORDER BY landed_at, row_id) = 1 AS first FROM bad
"""
