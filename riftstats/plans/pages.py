"""Jobs over the archived web pages: page grids, extractors and crawls.

Extractors read stored outlines of the pages (see ``plans.parsed``), narrowed
to the latest good fetch of each URL.  Crawls merge what they extract into the
staging tables as sources of their own (see ``plans.feeds``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riftstats.functions.scores import DEFAULT_BASE_URL
from riftstats.operators import extract as X
from riftstats.operators import records as R
from riftstats.plans import feeds
from riftstats.plans import staging as P
from riftstats.plans.parsed import latest_outlines, outlines
from riftstats.sources import archive as A
from riftstats.sources.tables import has_table


def _base(base_url: str) -> str:
    return base_url.rstrip("/")


def _index(spark, folder, base_url):
    return latest_outlines(spark, folder, "index").where(F.col("url") == _base(base_url) + "/players/list/")


def _games(spark, folder):
    return latest_outlines(spark, folder, "game")


def _match_lists(spark, folder):
    return latest_outlines(spark, folder, "match_list")


# ---------------------------------------------------------------------------
# Index page and URL grids


def extract_seasons(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The season list of the player list index page, in page order."""
    return X.season_links(_index(spark, folder, base_url))


def extract_filter_dims(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Seasons, splits and roles offered by the index page's three filter tables."""
    return X.filter_dims(_index(spark, folder, base_url))


def player_grid_from(index: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """``season, split, url`` for every season and split offered by an outlined index page.

    The product is formed inside the index row from its two short lists, so
    no join or aggregation is needed.
    """
    lists = X.filter_lists(index)
    grid = lists.select(F.explode(F.array_distinct("seasons")).alias("season"), F.array_distinct("splits").alias("splits"))
    grid = grid.select("season", F.explode("splits").alias("split"))
    url = F.format_string(_base(base_url) + "/players/list/season-%s/split-%s/tournament-ALL/", "season", "split")
    return grid.select("season", "split", url.alias("url"))


def team_grid_from(index: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """``season, split, pos, url`` for the seasons after the first three shown and four fixed splits."""
    seasons = X.season_links(index).filter(F.col("pos") >= X.SKIPPED_TEAM_SEASONS)
    first = seasons.groupBy("season").agg(F.min("pos").alias("pos"))
    grid = first.select("season", "pos", F.explode(F.array(*[F.lit(s) for s in X.TEAM_SPLITS])).alias("split"))
    url = F.format_string(_base(base_url) + "/teams/list/season-%s/split-%s/tournament-ALL/", "season", "split")
    return grid.select("season", "split", "pos", url.alias("url"))


def player_page_grid(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The player list URL of every season and split offered by the index page's filter tables."""
    return player_grid_from(_index(spark, folder, base_url), base_url)


def team_page_grid(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The team list URL of every season after the first three shown, for four fixed splits."""
    return team_grid_from(_index(spark, folder, base_url), base_url)


# ---------------------------------------------------------------------------
# List tables


def extract_player_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 27 text fields of every player line of the player list grid pages.

    Lines without a link in their first cell are quarantined with their URL
    and row position.
    """
    grid = latest_outlines(spark, folder, "player_grid")
    lines, rejects = X.player_rows(grid)
    P.publish(spark, folder, "player_table_quarantine", rejects)
    return lines


def extract_team_table(spark: SparkSession, folder: str) -> DataFrame:
    """Region and 29 metric texts of every team line of the team list grid pages."""
    grid = latest_outlines(spark, folder, "team_grid")
    lines, rejects = X.team_rows(grid)
    P.publish(spark, folder, "team_table_quarantine", rejects)
    return lines


def _tournament_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Latest per-tournament player list page of each tournament, outlined, with its name."""
    grid = latest_outlines(spark, folder, "tournament_players")
    raw = F.regexp_extract("url", r"/split-[^/]*/tournament-(.+)/$", 1)
    # A name with a stray percent sign does not decode and stays as it is.
    name = F.coalesce(F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw)
    g = grid.withColumn("tournament", name)
    latest = g.groupBy("tournament").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return g.join(latest.select("page_id"), "page_id", "left_semi")


def extract_header_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per-tournament player pages as (label, value) pairs under cleaned column labels."""
    return X.header_cells(_tournament_grids(spark, folder)).select("tournament", "row_pos", "label", "value")


# ---------------------------------------------------------------------------
# Match lists and summaries


def extract_matches(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every series row of the tournament match list pages, with derived fields."""
    return X.match_rows(_match_lists(spark, folder), base_url)


def derive_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Winner and loser of each match list row from the victory mark on the team cells."""
    return X.match_rows(_match_lists(spark, folder)).select(
        "tournament", "row_pos", "team1", "team2", "winner", "loser"
    )


def extract_best_of(spark: SparkSession, folder: str) -> DataFrame:
    """The best-of count printed on each series summary page."""
    s = latest_outlines(spark, folder, "summary")
    return X.best_of_printed(s)


# ---------------------------------------------------------------------------
# Game pages


def extract_team_games(spark: SparkSession, folder: str) -> DataFrame:
    """Side, team, result and score boxes of each side of each game page."""
    return X.team_game_sides(_games(spark, folder))


def extract_objectives(spark: SparkSession, folder: str) -> DataFrame:
    """First blood, first tower and the ordered dragons of each side of each game page."""
    return X.objectives(_games(spark, folder))


def extract_draft(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered bans and picks of each side of each game page."""
    return X.draft(_games(spark, folder))


def _game_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """``game_url, game_number``: position of a game page among its series' game URLs."""
    series = X.match_rows(_match_lists(spark, folder))
    pos = series.select(F.posexplode("game_urls").alias("i", "game_url"))
    return pos.groupBy("game_url").agg((F.min("i") + 1).cast("int").alias("game_number"))


def extract_player_games(spark: SparkSession, folder: str) -> DataFrame:
    """Champion, K/D/A and creep score of each player line of each game page."""
    lines = X.player_lines(_games(spark, folder))
    numbered = lines.join(_game_numbers(spark, folder), "game_url", "left")
    return numbered.select(
        "game_url", "team_side", "row_pos", "game_number", "player_name", "champion",
        "kills", "deaths", "assists", "cs",
    )


def parse_kda_cs(spark: SparkSession, folder: str) -> DataFrame:
    """Kills, deaths, assists and creep score read from the player line cells of game pages."""
    return X.player_lines(_games(spark, folder)).select(
        "game_url", "team_side", "row_pos", "kda_text", "cs_text", "kills", "deaths", "assists", "cs"
    )


def normalize_links(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Match links as absolute summary URLs and player links as player ids."""
    return X.match_links(_match_lists(spark, folder), base_url).unionByName(X.player_links(_games(spark, folder)))


# ---------------------------------------------------------------------------
# Archive health and page resolution


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch outcomes of the page archive per kind of page."""
    return A.fetch_health(spark, folder)


def resolve_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Match list URLs of the staged tournaments joined to the archive: ok, failed or missing.

    Failed and missing URLs are also published as a report table.
    """
    wanted = P.tournament_page_urls(spark, folder).select("url")
    resolved = A.resolve_pages(spark, wanted, folder)
    P.publish(spark, folder, "unresolved_pages", resolved.filter(F.col("state") != "ok").select("url", "state"))
    return resolved.select("url", "state", "page_id", "body")


# ---------------------------------------------------------------------------
# Crawls: archive pages -> staging


def _records_json(columns: list[str], names: list[str]) -> Column:
    """The columns as one JSON object under the given names, as a crawler lands a record."""
    return F.to_json(F.struct(*[F.col(c).alias(n) for c, n in zip(columns, names)]))


def _bring(spark: SparkSession, folder: str, table: feeds.StagingTable, archive: str, records: DataFrame,
           typed: Callable[[DataFrame], DataFrame] | None = None) -> feeds.Feed:
    """Merge new ``records`` extracted from ``archive`` into that source's state of ``table``.

    With ``typed`` they are JSON records: the new ones are landed first, as a
    crawler would, and then typed.
    """
    feed = feeds.Feed(spark, folder, table, archive)
    landed = typed and (lambda rows: typed(P.publish(spark, folder, f"{table.name}_landed_from_{archive}", rows)))
    feed.merge(records, landed)
    return feed


def _line_records(lines: DataFrame, columns: list[str], names: list[str]) -> DataFrame:
    """Extracted list lines as landed records; page and row order stand in for the order of landing."""
    return lines.select((F.col("page_id") * 100000 + F.col("row_pos")).alias("row_id"), F.col("fetched_at").alias("landed_at"),
                        _records_json(columns, names).alias("record"))


def crawl_season_lists(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL) -> dict[str, DataFrame]:
    """Merge the season lists of all page sources into player and team staging; the lines set aside, by table.

    The index page of the archive names the seasons and splits, and so the
    pages that count.  A page fetched several times counts at each time, since
    it may show only some of the players or teams.  Lines are typed by the rules
    of landed records, strictly for teams.
    """
    index = P.publish(spark, folder, "crawl_index_outline", _index(spark, folder, base_url))
    grids = {
        "player_grid": (feeds.PLAYERS, player_grid_from(index, base_url), X.player_rows, R.PLAYER_KEYS, R.PLAYER_KEYS, R.type_player_records),
        "team_grid": (feeds.TEAMS, team_grid_from(index, base_url), X.team_rows, R.TEAM_COLUMNS, R.TEAM_SITE_KEYS,
                      lambda rows: R.type_team_records(rows, keep_raw=True)),
    }
    wanted = reduce(DataFrame.unionByName, [grid.select("url") for _, grid, *_ in grids.values()])
    states = A.page_states(spark, wanted, folder)
    P.publish(spark, folder, "season_crawl_unresolved", states.filter(F.col("state") != "ok").select("url", "state"))
    set_aside = {}
    for kind, (table, grid, extract, columns, names, typed) in grids.items():
        parts = []
        for archive in (a for a in feeds.PAGE_SOURCES if has_table(spark, folder, a)):
            pages = outlines(spark, folder, kind, archive).join(grid.select("url").distinct(), "url", "left_semi")
            lines, unlinked = extract(pages, ("url", "page_id", "fetched_at"))
            feed = _bring(spark, folder, table, archive, _line_records(lines, columns, names), typed)
            rejects = feed.rejects()
            reason = F.concat_ws(" ", *[c for c in ("reason", "column", "text") if c in rejects.columns])
            parts += [rejects.select("row_id", reason.alias("reason"), F.lit(archive).alias("source")),
                      unlinked.select((F.col("page_id") * 100000 + F.col("row_pos")).alias("row_id"), F.lit("no link").alias("reason"), F.lit(archive).alias("source"))]
        set_aside[table.name] = P.publish(spark, folder, f"{table.name}_set_aside_by_crawl", reduce(DataFrame.unionByName, parts))
        feeds.publish_merged(spark, folder, table)
    return set_aside


def season_stats_crawl(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Season statistics from fetched pages into staging: rows stored and lines rejected per table.

    Crawling the same pages again changes nothing.
    """
    rejects = crawl_season_lists(spark, folder, base_url)
    return _summary(spark, [(name, staging_rows(spark, folder, name), rejected.select("source", "row_id").distinct()) for name, rejected in rejects.items()])


def season_stats_sync(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Season statistics of all sources in one player and one team table, one row per key and metric.

    Landed records and fetched pages apply in time order.  Each value comes
    with the source and time of the record that it is from.
    """
    P.player_stats_refresh(spark, folder)
    P.team_stats_refresh(spark, folder)
    if has_table(spark, folder, A.ARCHIVE):
        crawl_season_lists(spark, folder, base_url)
    metrics = [(feeds.PLAYERS, [c for c in R.PLAYER_KEYS if c not in R.PLAYER_TEXT]), (feeds.TEAMS, R.TEAM_METRICS)]
    return reduce(DataFrame.unionByName, [feeds.long_form(staging_rows(spark, folder, t.name), t, m) for t, m in metrics])


def staging_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return P.staging_table(spark, folder, name).read()


def _summary(spark: SparkSession, parts: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """``table, rows, rejected_rows`` for each staging table written by a crawl."""
    counts = [stored.agg(F.count("*").alias("rows")).crossJoin(rejected.agg(F.count("*").alias("rejected_rows")))  # one row each
              .select(F.lit(name).alias("table"), "rows", "rejected_rows") for name, stored, rejected in parts]
    return reduce(DataFrame.unionByName, counts)


def tournament_games_crawl(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Match lists, series and games from archived pages into staging.

    Seeds with the staged tournament names, finds their match list pages,
    extracts and types the series rows and inserts the new ones, with the
    best-of count printed on a series' summary page where the archive has one;
    then finds the series' game pages, extracts team sides (score boxes,
    objectives, draft) and player lines and merges them into the game staging
    tables.  Returns one summary row per table; rejected rows are wanted pages
    without a good fetch.
    """
    def unresolved(wanted: DataFrame, name: str) -> DataFrame:
        states = A.page_states(spark, wanted, folder)
        return P.publish(spark, folder, name, states.where("state <> 'ok'").select("url", "state"))

    wanted = P.tournament_page_urls(spark, folder, base_url).select("url").distinct()
    lists = latest_outlines(spark, folder, "match_list").join(wanted, "url", "left_semi")
    printed = X.best_of_printed(latest_outlines(spark, folder, "summary"))
    series = X.match_rows(lists, base_url).withColumnRenamed("bo", "_inferred").join(printed, "match_url", "left")
    fetched = lists.select("page_id", "fetched_at", F.regexp_extract("url", r"/tournament-matchlist/(.*)/$", 1).alias("tournament"))
    # Both the stored series and the wanted games come from these rows.
    series = P.publish(spark, folder, "crawled_series", series.withColumn("BO", F.coalesce("bo", "_inferred")).join(fetched, "tournament"))
    fields = ["match_name", "tournament", "match_url", "team1", "team2", "winner", "loser", "score", "match_type", "patch", "date", "BO", "game_urls"]
    _bring(spark, folder, feeds.MATCHES, A.ARCHIVE, _line_records(series, fields, fields), R.type_match_records)

    # A stored series never changes, so the games of one first stored unfinished are found on its newer row.
    numbers = series.select(F.posexplode("game_urls").alias("i", "game_url")).groupBy("game_url").agg((F.min("i") + 1).cast("int").alias("game_number"))
    games = latest_outlines(spark, folder, "game").join(numbers.select(F.col("game_url").alias("url")), "url", "left_semi")
    fetched = games.select(F.col("url").alias("game_url"), "page_id", F.col("fetched_at").alias("landed_at"))
    sides = X.team_game_sides(games).join(X.objectives(games), ["game_url", "side"]).join(X.draft(games), ["game_url", "side"])
    _bring(spark, folder, feeds.TEAM_GAMES, A.ARCHIVE, sides.join(fetched, "game_url").select(
        F.col("page_id").alias("row_id"), "landed_at", *R.TEAM_GAME_COLUMNS))
    lines = X.player_lines(games).join(numbers, "game_url", "left").join(fetched, "game_url")
    place = F.col("page_id") * 100000 + F.col("row_pos") * 2 + F.when(F.col("team_side") == "red", 1).otherwise(0)
    _bring(spark, folder, feeds.PLAYER_GAMES, A.ARCHIVE, lines.select(place.alias("row_id"), "landed_at", *R.PLAYER_GAME_COLUMNS))

    no_list = unresolved(wanted, "unresolved_match_lists")
    no_game = unresolved(numbers.select(F.col("game_url").alias("url")), "unresolved_games")
    return _summary(spark, [(table.name, feeds.publish_merged(spark, folder, table), missing) for table, missing in
                            ((feeds.MATCHES, no_list), (feeds.TEAM_GAMES, no_game), (feeds.PLAYER_GAMES, no_game))])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what some of these jobs return.

# Fetch outcomes of the archive per kind of page.
FETCH_OUTCOMES_SQL = """
WITH f AS (
  SELECT
    CASE WHEN url LIKE '%/page-game/' THEN 'game'
         WHEN contains(url, '/page-summary/') THEN 'summary'
         WHEN contains(url, '/tournament-matchlist/') THEN 'match_list'
         WHEN contains(url, '/players/list/season-') THEN 'player_list'
         WHEN contains(url, '/teams/list/') THEN 'team_list'
         WHEN url = 'https://stats.site.invalid/players/list/' THEN 'index'
         ELSE 'other' END AS kind,
    url,
    status = 200 AND body IS NOT NULL AND body <> '' AS ok,
    status <> 200 AS failed,
    status = 200 AND (body IS NULL OR body = '') AS empty
  FROM web_archive
), u AS (
  SELECT kind, url, count(*) AS n, count_if(ok) AS n_ok, count_if(failed) AS n_failed,
    count_if(empty) AS n_empty
  FROM f GROUP BY kind, url
)
SELECT kind, CAST(sum(n) AS BIGINT) AS fetches, count(*) AS urls, CAST(sum(n_ok) AS BIGINT) AS ok,
  CAST(sum(n_failed) AS BIGINT) AS failed, CAST(sum(n_empty) AS BIGINT) AS empty,
  count_if(n > 1) AS refetched, count_if(n_ok = 0) AS never_ok
FROM u GROUP BY kind
"""
