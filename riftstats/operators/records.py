"""Typing landed JSON records into staging columns.

Each landed table holds one JSON text per record.  Records are read with a
fixed schema (every field as text, which keeps a number's JSON spelling) and
``json_object_keys`` tells a missing key from a JSON null.  All rules are
Column expressions; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riftstats.functions.numbers import (
    clean_string,
    drop_one_colon,
    int_of_json_value,
    read_double,
    read_int,
)
from riftstats.functions.scores import flat_game_urls, score_pair
from riftstats.functions.text import blank_to_null, strip_percent_ends, trim_ws

# ---------------------------------------------------------------------------
# Players: the 27 keys of a player's season line, in staging order.
PLAYER_KEYS = [
    "name", "link", "country", "games", "winrate", "kda", "avg_kills", "avg_deaths",
    "avg_assists", "csm", "gpm", "kp", "dmg_pct", "dpm", "vspm", "wpm", "wcpm", "vwpm",
    "gd15", "csd15", "xpd15", "fb_pct", "fb_victim_pct", "penta_kills", "solo_kills",
    "season", "split",
]
PLAYER_TEXT = ["name", "link", "country", "season", "split"]
PLAYER_INTS = ["games", "penta_kills", "solo_kills"]
# Percent columns that lose their "%" before reading (dmg_pct deliberately does not).
PLAYER_PCT_STRIPPED = ["winrate", "kp", "fb_pct", "fb_victim_pct"]
PLAYER_KEY = ["name", "season", "split"]
# Columns that take the latest landed value on a merge; the rest keep their first value.
PLAYER_UPDATED = [
    "games", "winrate", "kda", "avg_kills", "avg_deaths", "avg_assists", "gpm", "kp",
    "dmg_pct", "dpm",
]
PLAYER_FROZEN = [c for c in PLAYER_KEYS if c not in PLAYER_KEY and c not in PLAYER_UPDATED]

PLAYER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c in PLAYER_TEXT else
                   (T.IntegerType() if c in PLAYER_INTS else T.DoubleType())) for c in PLAYER_KEYS]
)

# ---------------------------------------------------------------------------
# Teams: the 33 site keys and, by position, the staging column each maps to.
TEAM_SITE_KEYS = [
    "name", "region", "games", "winrate", "k:d", "GPM", "GDM", "gameDuration",
    "killsPerGame", "deathsPerGame", "towersKilled", "towersLost", "FBpercent",
    "FTpercent", "FOSpercent", "dragsPerGame", "dragPercent", "vgPerGame",
    "heraldPercent", "atakPercent", "avgDrags15", "TDat15", "GDat15", "platesPerGame",
    "baronPergame", "baronPercent", "cspm", "dpm", "wpm", "visionWardsPM",
    "wardsClearedPM", "season", "split",
]
TEAM_COLUMNS = [
    "name", "region", "games", "winrate", "kda", "gpm", "gdm", "game_duration",
    "kills_per_game", "deaths_per_game", "towers_killed", "towers_lost", "fb_pct",
    "ft_pct", "fos_pct", "drags_per_game", "drag_pct", "vg_per_game", "herald_pct",
    "atak_pct", "avg_drags15", "td_at15", "gd_at15", "plates_per_game",
    "baron_per_game", "baron_pct", "cspm", "dpm", "wpm", "vision_wards_pm",
    "wards_cleared_pm", "season", "split",
]
TEAM_TEXT = ["name", "region", "season", "split"]
TEAM_INTS = ["games", "gpm", "gdm", "game_duration"]
# Site keys printed as percentages; every "%" is removed before reading.
TEAM_PCT_KEYS = [
    "winrate", "FBpercent", "FTpercent", "FOSpercent", "dragPercent", "heraldPercent",
    "atakPercent", "baronPercent",
]
TEAM_KEY = ["name", "region", "season", "split"]
TEAM_METRICS = [c for c in TEAM_COLUMNS if c not in TEAM_TEXT]
MAX_CODE_LENGTH = 10
MAX_NAME_LENGTH = 255

# ---------------------------------------------------------------------------
# Tournaments.
TOURNAMENT_FIELDS = ["trname", "region", "nbgames", "avgtime", "firstgame", "lastgame"]
TOURNAMENT_COLUMNS = [
    "tournament_name", "region", "first_game", "last_game", "number_of_games",
    "game_duration", "season",
]
TOURNAMENT_KEY = ["tournament_name"]
TOURNAMENT_UPDATED = ["last_game", "number_of_games", "game_duration"]
TOURNAMENT_FROZEN = ["region", "first_game", "season"]

# ---------------------------------------------------------------------------
# Series (matches).
MATCH_TEXT_FIELDS = [
    "match_name", "tournament", "match_url", "team1", "team2", "winner", "loser",
    "score", "match_type", "patch", "date",
]
# Fields that read as "" rather than NULL when their key is missing.
MATCH_EMPTY_WHEN_MISSING = ["match_name", "tournament", "match_url", "team2"]
MATCH_COLUMNS = [
    "match_name", "tournament_name", "match_url", "team1", "team2", "winner", "loser",
    "score", "team1_score", "team2_score", "match_type", "patch", "date", "bo", "game_urls",
]
MATCH_KEY = ["match_name", "tournament_name", "date"]

# ---------------------------------------------------------------------------
# Games.
TEAM_GAME_COLUMNS = [
    "team", "result", "kills", "towers", "dragons", "barons", "gold", "first_blood",
    "first_tower", "dragon_types", "bans", "picks", "game_url", "side",
]
TEAM_GAME_KEY = ["team", "game_url"]
TEAM_GAME_UPDATED = ["kills", "towers", "gold", "result"]
TEAM_GAME_FROZEN = [
    "dragons", "barons", "first_blood", "first_tower", "dragon_types", "bans", "picks", "side",
]
PLAYER_GAME_COLUMNS = [
    "game_url", "game_number", "player_name", "team_side", "champion", "kills", "deaths",
    "assists", "cs",
]
PLAYER_GAME_KEY = ["game_url", "player_name", "champion"]
PLAYER_GAME_UPDATED = ["kills", "deaths", "assists", "cs"]
PLAYER_GAME_FROZEN = ["game_number", "team_side"]


def ymd_date(text: Column) -> Column:
    """``year-month-day`` with one- or two-digit month and day, else NULL."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(text, "yyyy-M-d")
    )


def _text_record(record: Column, keys: list[str]) -> Column:
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    return F.from_json(record, schema)


def parse_records(rows: DataFrame, keys: list[str], *keep: str) -> DataFrame:
    """``rows(record, ...)`` with ``_r`` (every key as text) and ``_keys`` (keys present).

    ``_keys`` is NULL when the record is not a JSON object.
    """
    return rows.select(
        *keep,
        "record",
        _text_record(F.col("record"), keys).alias("_r"),
        F.json_object_keys("record").alias("_keys"),
    )


def _present(key: str) -> Column:
    return F.coalesce(F.array_contains(F.col("_keys"), F.lit(key)), F.lit(False))


# ---------------------------------------------------------------------------
# Player records


def raw_player_fields(player_rows: DataFrame) -> DataFrame:
    """Each of the 27 keys as its landed text, ``missing_keys`` and ``corrupt``."""
    p = parse_records(player_rows, PLAYER_KEYS, "row_id", "landed_at")
    is_object = F.col("_keys").isNotNull()
    return p.select(
        "row_id",
        "landed_at",
        *[F.when(is_object, F.col(f"_r.{k}")).alias(k) for k in PLAYER_KEYS],
        F.when(
            is_object,
            F.array_sort(F.filter(F.array(*[F.lit(k) for k in PLAYER_KEYS]),
                                  lambda k: ~F.array_contains(F.col("_keys"), k))),
        ).alias("missing_keys"),
        F.when(~is_object, F.col("record")).alias("corrupt"),
    )


def player_value_readings(player_rows: DataFrame) -> DataFrame:
    """One row per (record, key) with its text, integer and double readings.

    Keys come from each record itself, so unexpected keys are read too;
    values that are numbers, objects or lists are skipped.
    """
    kv = player_rows.select(
        "row_id",
        F.explode(F.try_variant_get(F.try_parse_json("record"), "$", "map<string,variant>"))
        .alias("key", "_v"),
    )
    kind = F.schema_of_variant("_v")
    raw = kv.filter(kind.isin("STRING", "VOID")).select(
        "row_id", "key", F.when(kind == "STRING", F.try_variant_get("_v", "$", "string")).alias("raw")
    )
    # Staged projections: each intermediate text is computed once.
    text = raw.select("*", clean_string(F.col("raw")).alias("as_string"))
    number = text.select("*", drop_one_colon(F.col("as_string")).alias("_n"))
    return number.select(
        "row_id", "key", "raw", "as_string",
        read_int(F.col("_n")).alias("as_int"),
        read_double(F.col("_n")).alias("as_double"),
    )


def type_player_records(player_rows: DataFrame) -> DataFrame:
    """``row_id, landed_at`` and the 27 typed staging columns of each player record.

    A missing metric key reads as 0, except the four stripped percent
    columns, which read as NULL; a key present with NULL stays NULL.
    """
    p = parse_records(player_rows, PLAYER_KEYS, "row_id", "landed_at")
    metrics = [k for k in PLAYER_KEYS if k not in PLAYER_TEXT]
    # Stage 1: trimmed text with placeholders as NULL (and "%" stripped where it applies).
    stage1 = p.select(
        "row_id", "landed_at",
        *[clean_string(F.col(f"_r.{k}")).alias(k) for k in PLAYER_TEXT],
        *[clean_string(strip_percent_ends(F.col(f"_r.{k}")) if k in PLAYER_PCT_STRIPPED
                       else F.col(f"_r.{k}")).alias(k) for k in metrics],
        *[_present(k).alias(f"_has_{k}") for k in metrics],
    )
    # Stage 2: the clock colon rule.
    stage2 = stage1.select(
        "row_id", "landed_at", *PLAYER_TEXT,
        *[drop_one_colon(F.col(k)).alias(k) for k in metrics],
        *[f"_has_{k}" for k in metrics],
    )
    # Stage 3: the numeric reading and the default for a missing key.
    cols = []
    for k in PLAYER_KEYS:
        if k in PLAYER_TEXT:
            cols.append(F.col(k))
            continue
        value = read_int(F.col(k)) if k in PLAYER_INTS else read_double(F.col(k))
        if k not in PLAYER_PCT_STRIPPED:
            zero = F.lit(0) if k in PLAYER_INTS else F.lit(0.0)
            value = F.when(F.col(f"_has_{k}"), value).otherwise(zero)
        cols.append(value.alias(k))
    return stage2.select("row_id", "landed_at", *cols)


# ---------------------------------------------------------------------------
# Team records


def type_team_records(team_rows: DataFrame, keep_raw: bool = False) -> DataFrame:
    """``row_id, landed_at``, the 33 staging columns and ``bad_columns`` of each team record.

    Key texts are kept exactly ("" when missing).  Metric text that does not
    read is NULL and its staging column name is listed in ``bad_columns``.
    The old key spelling ``win-rate`` is never read.  With ``keep_raw`` the
    landed texts are kept in ``raw_record`` (for quarantine reports).
    """
    p = parse_records(team_rows, TEAM_SITE_KEYS, "row_id", "landed_at")
    raw = [F.col("_r").alias("raw_record")] if keep_raw else []
    pairs = list(zip(TEAM_SITE_KEYS, TEAM_COLUMNS))
    metrics = [(k, c) for k, c in pairs if c not in TEAM_TEXT]
    keys = [
        F.when(_present(k), F.col(f"_r.{k}")).otherwise(F.lit("")).alias(c)
        for k, c in pairs if c in TEAM_TEXT
    ]
    # Stage 1: trimmed text; NULL, "" and "-" are blank.
    stage1 = p.select("row_id", "landed_at", *keys, *[trim_ws(F.col(f"_r.{k}")).alias(c) for k, c in metrics], *raw)
    blank = {c: F.col(c).isNull() | F.col(c).isin("", "-") for _, c in metrics}

    def stripped(k: str, c: str) -> Column:
        t = F.col(c)
        if k in TEAM_PCT_KEYS:
            t = F.regexp_replace(t, "%", "")
        if c == "game_duration":
            t = F.regexp_replace(t, ":", "")
        return F.when(~blank[c], trim_ws(t))

    # Stage 2: percent signs and clock colons removed; blanks become NULL.
    raw = ["raw_record"] if keep_raw else []
    stage2 = stage1.select("row_id", "landed_at", *TEAM_TEXT, *[stripped(k, c).alias(c) for k, c in metrics], *raw)
    # Stage 3: strict reading; text that does not read is flagged.
    values = {c: (read_int(F.col(c)) if c in TEAM_INTS else read_double(F.col(c))) for _, c in metrics}
    stage3 = stage2.select(
        "row_id", "landed_at", *TEAM_TEXT,
        *[values[c].alias(c) for _, c in metrics],
        *[(F.col(c).isNotNull() & values[c].isNull()).alias(f"_bad_{c}") for _, c in metrics],
        *raw,
    )
    bad = F.filter(
        F.array(*[F.when(F.col(f"_bad_{c}"), F.lit(c)) for _, c in metrics]), lambda x: x.isNotNull()
    )
    return stage3.select("row_id", "landed_at", *TEAM_COLUMNS, bad.alias("bad_columns"), *raw)


def team_record_rejects(typed_teams: DataFrame) -> DataFrame:
    """Team records set aside by strict typing: ``row_id, landed_at, column, text``.

    A record is rejected for every metric that did not read and for a region
    longer than ten characters.  ``typed_teams`` must keep ``raw_record``.
    """
    site_key = dict(zip(TEAM_COLUMNS, TEAM_SITE_KEYS))
    bad = typed_teams.select("row_id", "landed_at", "raw_record", F.explode("bad_columns").alias("column"))
    text = F.coalesce(*[F.when(F.col("column") == c, F.col(f"raw_record.{site_key[c]}")) for c in TEAM_METRICS])
    bad_values = bad.select("row_id", "landed_at", "column", text.alias("text"))
    long_region = typed_teams.filter(F.length("region") > MAX_CODE_LENGTH).select(
        "row_id", "landed_at", F.lit("region").alias("column"), F.col("region").alias("text")
    )
    return bad_values.unionByName(long_region)


def accepted_team_records(typed_teams: DataFrame) -> DataFrame:
    """Typed team records that pass strict typing and the region length rule."""
    ok = (F.size("bad_columns") == 0) & F.coalesce(F.length("region") <= MAX_CODE_LENGTH, F.lit(True))
    return typed_teams.filter(ok)


# ---------------------------------------------------------------------------
# Tournament documents


def _json_field(e: Column, field: str) -> tuple[Column, Column]:
    """(JSON spelling, string content) of ``field`` of variant object ``e``."""
    v = F.try_variant_get(e, f"$.{field}", "variant")
    return F.to_json(v), F.try_variant_get(v, "$", "string")


def tournament_elements(tournament_docs: DataFrame) -> DataFrame:
    """One row per element of each doc's body array, with the raw fields.

    For each field ``f`` the element gives ``f_json`` (its JSON spelling) and
    ``f_text`` (a string's content, or a number's spelling).  A body that is
    not a JSON array gives no rows.
    """
    doc = tournament_docs.select(
        "doc_id", "landed_at", "season", F.try_parse_json("body").alias("_v")
    ).filter(F.schema_of_variant("_v").startswith("ARRAY"))
    el = doc.select(
        "doc_id", "landed_at", "season",
        F.posexplode(F.try_variant_get("_v", "$", "array<variant>")).alias("pos", "_e"),
    )
    cols = []
    for f in TOURNAMENT_FIELDS:
        js, txt = _json_field(F.col("_e"), f)
        is_string = js.startswith('"')
        text = F.when(is_string, txt).when(js.isNotNull() & (js != "null"), js)
        cols += [F.when(js != "null", js).alias(f"{f}_json"), text.alias(f"{f}_text")]
    return el.select("doc_id", "landed_at", "season", F.col("pos").cast("int").alias("pos"), *cols)


def mean_seconds(json_text: Column, text: Column) -> Column:
    """Mean game length in seconds: a JSON number truncated, a string that holds an integer."""
    return int_of_json_value(json_text, text)


def duration_text(seconds: Column) -> Column:
    """``m:ss`` with ``m = floor(s / 60)`` and ``ss = s mod 60``."""
    return F.when(
        seconds.isNotNull(),
        F.format_string("%d:%02d", F.floor(seconds / 60), F.pmod(seconds, F.lit(60))),
    )


def duration_mmss(seconds: Column) -> Column:
    """The stored game length: ``m:ss`` read as an integer with its colon deleted (1935 -> 3215)."""
    return read_int(drop_one_colon(duration_text(seconds)))


def type_tournament_elements(elements: DataFrame) -> DataFrame:
    """Typed tournament rows from ``tournament_elements`` output."""
    def text(f: str) -> Column:
        return blank_to_null(F.col(f"{f}_text"))

    def whole(f: str) -> Column:
        js = F.col(f"{f}_json")
        return int_of_json_value(js, text(f))

    seconds = whole("avgtime")
    return elements.select(
        "doc_id",
        "landed_at",
        "pos",
        text("trname").alias("tournament_name"),
        text("region").alias("region"),
        ymd_date(text("firstgame")).alias("first_game"),
        ymd_date(text("lastgame")).alias("last_game"),
        whole("nbgames").alias("number_of_games"),
        duration_mmss(seconds).alias("game_duration"),
        F.col("season"),
    )


def tournament_rejects(typed: DataFrame) -> DataFrame:
    """Tournament rows that may not be stored, with their reason."""
    reason = (
        F.when(F.col("tournament_name").isNull(), F.lit("null tournament_name"))
        .when(F.length("region") > MAX_CODE_LENGTH, F.lit("region longer than 10"))
        .when(F.length("season") > MAX_CODE_LENGTH, F.lit("season longer than 10"))
    )
    return typed.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def accepted_tournaments(typed: DataFrame) -> DataFrame:
    ok = (
        F.col("tournament_name").isNotNull()
        & F.coalesce(F.length("region") <= MAX_CODE_LENGTH, F.lit(True))
        & F.coalesce(F.length("season") <= MAX_CODE_LENGTH, F.lit(True))
    )
    return typed.filter(ok)


# ---------------------------------------------------------------------------
# Series records


def type_match_records(match_rows: DataFrame) -> DataFrame:
    """``row_id, landed_at`` and the 15 staging columns of each landed series record."""
    v = match_rows.select("row_id", "landed_at", F.try_parse_json("record").alias("_v"))
    cols = {}
    for f in MATCH_TEXT_FIELDS:
        present = F.try_variant_get("_v", f"$.{f}", "variant").isNotNull()
        value = F.try_variant_get("_v", f"$.{f}", "string")
        if f in MATCH_EMPTY_WHEN_MISSING:
            value = F.when(present, value).otherwise(F.lit(""))
        cols[f] = value
    scores = score_pair(cols["score"])
    typed = v.select(
        "row_id",
        "landed_at",
        cols["match_name"].alias("match_name"),
        cols["tournament"].alias("tournament_name"),
        cols["match_url"].alias("match_url"),
        cols["team1"].alias("team1"),
        cols["team2"].alias("team2"),
        cols["winner"].alias("winner"),
        cols["loser"].alias("loser"),
        cols["score"].alias("score"),
        scores["team1_score"].alias("team1_score"),
        scores["team2_score"].alias("team2_score"),
        cols["match_type"].alias("match_type"),
        cols["patch"].alias("patch"),
        ymd_date(cols["date"]).alias("date"),
        F.try_variant_get("_v", "$.BO", "int").alias("bo"),
        flat_game_urls(F.try_variant_get("_v", "$.game_urls", "variant")).alias("game_urls"),
    )
    return typed
