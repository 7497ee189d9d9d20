"""Refresh jobs: type landed records and merge them into the stored staging tables.

Every refresh reads what landed since the last one (see ``plans.feeds``),
merges it into the stored state of the landed records and publishes the staging
table.  It returns the state of the landed records alone; the published table
also holds what crawls brought.  Rejected records are kept with their reason,
so they can be inspected and replayed.

The upsert jobs start from a state that holds the records landed before a cut
if none is stored yet.  The result equals one refresh over all records for any
cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftstats.functions.scores import DEFAULT_BASE_URL
from riftstats.operators import records as R
from riftstats.plans import feeds
from riftstats.plans import state as ST
from riftstats.sources.store import VersionedTable, workspace
from riftstats.sources.tables import read_table

DEFAULT_CUT = "2024-01-01 00:00:00"

PLAYERS_TABLE = feeds.PLAYERS.name
TEAMS_TABLE = feeds.TEAMS.name
TOURNAMENTS_TABLE = feeds.TOURNAMENTS.name
MATCHES_TABLE = feeds.MATCHES.name
TEAM_GAMES_TABLE = feeds.TEAM_GAMES.name
PLAYER_GAMES_TABLE = feeds.PLAYER_GAMES.name


def staging_table(spark: SparkSession, folder: str, name: str) -> VersionedTable:
    return VersionedTable(spark, workspace(spark, folder), name)


def publish(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as the next version of staging table ``name`` and read it back."""
    table = staging_table(spark, folder, name)
    return table.read(table.publish(df))


# ---------------------------------------------------------------------------
# Refreshes


def _typed_elements(docs: DataFrame) -> DataFrame:
    return R.type_tournament_elements(R.tournament_elements(docs))


#: How each staging table's landed records are read and typed.
LANDED: dict[str, tuple[feeds.StagingTable, tuple[str, ...], Callable[[DataFrame], DataFrame] | None]] = {
    t.name: (t, columns, typed) for t, columns, typed in [
        (feeds.TOURNAMENTS, ("doc_id", "landed_at", "season", "body"), _typed_elements),
        (feeds.PLAYERS, ST.LANDED, R.type_player_records),
        (feeds.TEAMS, ST.LANDED, lambda rows: R.type_team_records(rows, keep_raw=True)),
        (feeds.MATCHES, ST.LANDED, R.type_match_records),
        (feeds.TEAM_GAMES, ("row_id", "landed_at", *R.TEAM_GAME_COLUMNS), None),
        (feeds.PLAYER_GAMES, ("row_id", "landed_at", *R.PLAYER_GAME_COLUMNS), None),
    ]
}


def merge_landed(spark: SparkSession, folder: str, name: str, until: str | None = None) -> DataFrame:
    """State of all landed records of staging table ``name``, or of those landed before ``until``."""
    table, columns, typed = LANDED[name]
    feed = feeds.Feed(spark, folder, table, table.landed)
    version = feed.merge(read_table(spark, folder, table.landed, *columns), typed, until)
    return feed.state.read(version).select(*table.columns)


def _refresh(spark: SparkSession, folder: str, name: str, cut: str | None = None) -> DataFrame:
    table = LANDED[name][0]
    if cut and feeds.Feed(spark, folder, table, table.landed).latest() is None:
        merge_landed(spark, folder, name, until=cut)
    state = merge_landed(spark, folder, name)
    feeds.publish_merged(spark, folder, table)
    return state


def tournament_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten every landed tournament list, type it and upsert it by tournament name.

    Region, first game and season keep their first value; last game, number
    of games and mean duration take the latest, even NULL.  Elements with a
    NULL name or an over-long region or season are set aside with a reason.
    """
    return _refresh(spark, folder, TOURNAMENTS_TABLE)


def player_stats_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Type every landed player season line and upsert it by (name, season, split)."""
    return _refresh(spark, folder, PLAYERS_TABLE)


def team_stats_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Type every landed team season line strictly and upsert the clean ones.

    Records with a metric that does not read, or a region over ten
    characters, are quarantined with the column and its offending text.
    """
    return _refresh(spark, folder, TEAMS_TABLE)


def match_list_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Type every landed series record and insert only series not yet stored."""
    return _refresh(spark, folder, MATCHES_TABLE)


def team_game_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every landed team-in-game record by (team, game_url)."""
    return _refresh(spark, folder, TEAM_GAMES_TABLE)


def player_game_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every landed player-in-game line by (game_url, player_name, champion)."""
    return _refresh(spark, folder, PLAYER_GAMES_TABLE)


# ---------------------------------------------------------------------------
# Merging a later batch into a stored state


def upsert_tournaments(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Merge new tournaments into the stored ones; without any, first store those landed before ``cut``."""
    return _refresh(spark, folder, TOURNAMENTS_TABLE, cut)


def upsert_players(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Merge new player lines into the stored ones; without any, first store those landed before ``cut``."""
    return _refresh(spark, folder, PLAYERS_TABLE, cut)


def upsert_teams(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Merge new clean team lines into the stored ones; without any, first store those landed before ``cut``."""
    return _refresh(spark, folder, TEAMS_TABLE, cut)


def insert_new_matches(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Add series whose key is not yet stored; without any, first store those landed before ``cut``."""
    return _refresh(spark, folder, MATCHES_TABLE, cut)


def upsert_team_games(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Merge new team game rows into the stored ones; without any, first store those landed before ``cut``."""
    return _refresh(spark, folder, TEAM_GAMES_TABLE, cut)


def upsert_player_games(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Merge new player game lines into the stored ones; without any, first store those landed before ``cut``."""
    return _refresh(spark, folder, PLAYER_GAMES_TABLE, cut)


# ---------------------------------------------------------------------------
# Staging scans and writes


def staging_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tournament names held in the tournament staging table, the match crawl's seed.

    The names are those of the landed docs that the table accepts; nothing is written.
    """
    return R.accepted_tournaments(ST.typed_tournaments(spark, folder)).select("tournament_name").distinct()


def staging_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged player game lines as the ``players_data_staging`` table.

    The table is created on first write; each later write is a new version
    that becomes visible only once fully written.
    """
    return player_game_refresh(spark, folder)


def tournament_page_urls(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The match list URL of every staged tournament, with the name inserted unencoded."""
    names = staging_scan(spark, folder)
    return names.select(
        "tournament_name",
        F.concat(F.lit(base_url.rstrip("/") + "/tournament/tournament-matchlist/"),
                 F.col("tournament_name"), F.lit("/")).alias("url"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what some of these jobs return.

# Team-in-game state: latest kills, towers, gold and result; first of the rest.
TEAM_GAME_STATE_SQL = """
WITH r AS (
  SELECT *, {'l': landed_at, 'r': row_id} AS seq FROM team_game_rows
  WHERE team IS NOT NULL AND game_url IS NOT NULL
), g AS (
  SELECT team, game_url,
    arg_max({'result': result, 'kills': kills, 'towers': towers, 'gold': gold}, seq) AS u,
    arg_min({'dragons': dragons, 'barons': barons, 'first_blood': first_blood,
             'first_tower': first_tower, 'dragon_types': dragon_types, 'bans': bans,
             'picks': picks, 'side': side}, seq) AS f
  FROM r GROUP BY team, game_url
)
SELECT team, u.result AS result, u.kills AS kills, u.towers AS towers, f.dragons AS dragons,
  f.barons AS barons, u.gold AS gold, f.first_blood AS first_blood, f.first_tower AS first_tower,
  f.dragon_types AS dragon_types, f.bans AS bans, f.picks AS picks, game_url, f.side AS side
FROM g
"""

# Player-in-game state: latest kills, deaths, assists and cs; first game number and side.
PLAYER_GAME_STATE_SQL = """
WITH r AS (
  SELECT *, {'l': landed_at, 'r': row_id} AS seq FROM player_game_rows
  WHERE game_url IS NOT NULL AND player_name IS NOT NULL AND champion IS NOT NULL
), g AS (
  SELECT game_url, player_name, champion,
    arg_max({'kills': kills, 'deaths': deaths, 'assists': assists, 'cs': cs}, seq) AS u,
    arg_min({'game_number': game_number, 'team_side': team_side}, seq) AS f
  FROM r GROUP BY game_url, player_name, champion
)
SELECT game_url, f.game_number AS game_number, player_name, f.team_side AS team_side, champion,
  u.kills AS kills, u.deaths AS deaths, u.assists AS assists, u.cs AS cs
FROM g
"""

# Each landed series record typed into the staging columns (values untrimmed).
TYPED_MATCHES_SQL = """
WITH t AS (
  SELECT row_id, landed_at,
    CASE WHEN json_exists(record, '$.match_name') THEN json_extract_string(record, '$.match_name') ELSE '' END
      AS match_name,
    CASE WHEN json_exists(record, '$.tournament') THEN json_extract_string(record, '$.tournament') ELSE '' END
      AS tournament_name,
    CASE WHEN json_exists(record, '$.match_url') THEN json_extract_string(record, '$.match_url') ELSE '' END
      AS match_url,
    json_extract_string(record, '$.team1') AS team1,
    CASE WHEN json_exists(record, '$.team2') THEN json_extract_string(record, '$.team2') ELSE '' END AS team2,
    json_extract_string(record, '$.winner') AS winner,
    json_extract_string(record, '$.loser') AS loser,
    json_extract_string(record, '$.score') AS score,
    json_extract_string(record, '$.match_type') AS match_type,
    json_extract_string(record, '$.patch') AS patch,
    json_extract_string(record, '$.date') AS d,
    TRY_CAST(json_extract_string(record, '$.BO') AS INTEGER) AS bo,
    json_extract(record, '$.game_urls') AS g
  FROM match_rows
), unwrapped AS (
  SELECT *,
    CASE WHEN json_type(g) = 'VARCHAR' AND json_valid(g ->> '$')
              AND json_type(TRY_CAST(g ->> '$' AS JSON)) = 'ARRAY'
         THEN TRY_CAST(g ->> '$' AS JSON) ELSE g END AS g2,
    string_split(coalesce(score, ''), '-') AS parts
  FROM t
), typed AS (
  SELECT row_id, landed_at, match_name, tournament_name, match_url, team1, team2, winner, loser, score,
    trim(parts[1]) AS a, trim(parts[2]) AS b, match_type, patch,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(strptime(d, '%Y-%m-%d') AS DATE) END AS date,
    bo,
    list_filter(
      CASE WHEN json_type(g2) = 'ARRAY' THEN flatten(list_transform(from_json(g2, '["JSON"]'), lambda e:
                  CASE WHEN json_type(e) = 'ARRAY' THEN from_json(e, '["VARCHAR"]')
                       WHEN json_type(e) = 'VARCHAR' THEN [e ->> '$']
                       ELSE CAST([] AS VARCHAR[]) END))
           WHEN json_type(g2) = 'VARCHAR' AND (g2 ->> '$') <> 'None' THEN [g2 ->> '$']
           ELSE CAST([] AS VARCHAR[]) END,
      lambda u: u IS NOT NULL) AS game_urls
  FROM unwrapped
), scored AS (
  SELECT *,
    CASE WHEN a IS NULL OR a = '' THEN 0
         WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS INTEGER) END AS x,
    CASE WHEN b IS NULL OR b = '' THEN 0
         WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS INTEGER) END AS y
  FROM typed
)
SELECT row_id, landed_at, match_name, tournament_name, match_url, team1, team2, winner, loser, score,
  CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN x ELSE 0 END AS team1_score,
  CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN y ELSE 0 END AS team2_score,
  match_type, patch, date, bo, game_urls
FROM scored
"""

# The typed series records as staged rows (landing time left out).
TYPED_MATCH_ROWS_SQL = f"""
SELECT row_id, match_name, tournament_name, match_url, team1, team2, winner, loser, score, team1_score,
  team2_score, match_type, patch, date, bo, game_urls
FROM ({TYPED_MATCHES_SQL})
"""

# Series state: each landed record typed, the first record of each key kept whole.
MATCH_STATE_SQL = f"""
WITH typed AS ({TYPED_MATCHES_SQL}), firsts AS (
  SELECT match_name, tournament_name, date,
    arg_min({{'match_url': match_url, 'team1': team1, 'team2': team2, 'winner': winner, 'loser': loser,
             'score': score, 'team1_score': team1_score, 'team2_score': team2_score,
             'match_type': match_type, 'patch': patch, 'bo': bo, 'game_urls': game_urls}},
            {{'l': landed_at, 'r': row_id}}) AS m
  FROM typed
  WHERE match_name IS NOT NULL AND tournament_name IS NOT NULL AND date IS NOT NULL
  GROUP BY match_name, tournament_name, date
)
SELECT match_name, tournament_name, m.match_url AS match_url, m.team1 AS team1, m.team2 AS team2,
  m.winner AS winner, m.loser AS loser, m.score AS score, m.team1_score AS team1_score,
  m.team2_score AS team2_score, m.match_type AS match_type, m.patch AS patch, date, m.bo AS bo,
  m.game_urls AS game_urls
FROM firsts
"""

# Game URL -> its staged series: the earliest series (date, then name) listing it, first position.
GAME_SERIES_SQL = f"""
WITH staged AS ({MATCH_STATE_SQL}), pos AS (
  SELECT match_name, tournament_name, date, match_url, patch, game_urls,
    unnest(range(1, len(game_urls) + 1)) AS i
  FROM staged
)
SELECT game_urls[i] AS game_url,
  arg_min({{'match_name': match_name, 'tournament_name': tournament_name, 'date': date,
           'match_url': match_url, 'patch': patch, 'game_number': i}},
          {{'d': date, 'n': match_name, 'i': i}}) AS s
FROM pos GROUP BY game_urls[i]
"""
