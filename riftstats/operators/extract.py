"""Extraction rules over page outlines, as Column expressions.

The outline stage (``operators.html``) turns pages into structure; these
functions decide which rows count and what each cell means.  They take an
outlined DataFrame (``page_id, url, outline``) and return records.  A list
table may come in several parts, each with some of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftstats.functions.numbers import read_int
from riftstats.functions.scores import DEFAULT_BASE_URL, best_of_from_score, series_game_urls
from riftstats.functions.text import clean_text, trim_ws
from riftstats.operators.records import PLAYER_KEYS, TEAM_COLUMNS

# Score boxes: the first of these words found in a box's image alt names its column.
SCORE_BOX_LABELS = [("Kills", "kills"), ("Towers", "towers"), ("Dragons", "dragons"),
                    ("Nashor", "barons"), ("Gold", "gold")]
# The four team list splits the site offers.
TEAM_SPLITS = ["All", "Pre-Season", "Winter", "Spring"]
SKIPPED_TEAM_SEASONS = 3
PLAYER_ROW_CELLS = 24
TEAM_ROW_CELLS = 32
MATCH_ROW_CELLS = 7


def _cell(cells: Column, i: int) -> Column:
    return F.try_element_at(cells, F.lit(i + 1))


# ---------------------------------------------------------------------------
# Player list index page


def season_links(index: DataFrame) -> DataFrame:
    """``pos, season`` of the ``reloadTR`` season links, in page order."""
    kept = index.select(
        F.filter("outline.season_onclicks", lambda o: o.contains("reloadTR")).alias("o")
    )
    s = kept.select(F.posexplode("o").alias("pos", "onclick"))
    season = F.when(F.col("onclick").contains('"'), F.regexp_extract("onclick", r'^[^"]*"([^"]*)', 1))
    return s.select(F.col("pos").cast("int").alias("pos"), season.alias("season"))


def _matches(hrefs: Column, pattern: str) -> Column:
    found = F.transform(hrefs, lambda h: F.regexp_extract(h, pattern, 1))
    return F.filter(found, lambda v: v != "")


def filter_lists(index: DataFrame) -> DataFrame:
    """``url, seasons, splits, roles``: the three filter tables' values of each index page as lists.

    Pages with fewer than three ``region_filter`` tables give no rows.
    """
    t = index.filter(F.size("outline.filter_tables") >= 3).select("url", F.col("outline.filter_tables").alias("t"))
    return t.select(
        "url",
        _matches(F.col("t")[0]["hrefs"], r"season-(S[0-9]+)").alias("seasons"),
        _matches(F.col("t")[1]["hrefs"], r"split-([A-Za-z\-]+)").alias("splits"),
        F.filter(F.col("t")[2]["role_vals"], lambda r: r != "ALL").alias("roles"),
    )


def filter_dims(index: DataFrame) -> DataFrame:
    """``dim, pos, value`` from the three ``region_filter`` tables (fewer than three: no rows)."""
    lists = filter_lists(index)
    dims = lists.select(F.explode(F.array(
        F.struct(F.lit("season").alias("dim"), F.col("seasons").alias("v")),
        F.struct(F.lit("split").alias("dim"), F.col("splits").alias("v")),
        F.struct(F.lit("role").alias("dim"), F.col("roles").alias("v")),
    )).alias("d"))
    return dims.select("d.dim", F.posexplode("d.v").alias("pos", "value")).select(
        "dim", F.col("pos").cast("int").alias("pos"), "value"
    )


# ---------------------------------------------------------------------------
# Season and split grids


def _url_part(url: Column, name: str) -> Column:
    return F.regexp_extract(url, rf"/{name}-([^/]*)/", 1)


def player_rows(grid: DataFrame, keep: tuple[str, ...] = ("url",)) -> tuple[DataFrame, DataFrame]:
    """(lines, rejects) of the player list tables.

    Lines skip the first row and rows under 24 cells; a line without a link
    in its first cell is a reject (``url, row_pos``).  ``keep`` are columns of
    ``grid`` to carry along.
    """
    rows = grid.select(*keep, F.explode("outline.rows").alias("r")).filter(
        (F.col("r.pos") >= 1) & (F.size("r.cells") >= PLAYER_ROW_CELLS)
    )
    c = F.col("r.cells")
    rejects = rows.filter(~_cell(c, 0)["has_link"]).select(*keep, F.col("r.pos").alias("row_pos"))
    ok = rows.filter(_cell(c, 0)["has_link"])
    country = F.when(_cell(c, 1)["has_span"], _cell(c, 1)["span_joined"]).otherwise(_cell(c, 1)["nodes"])
    metrics = [k for k in PLAYER_KEYS if k not in ("name", "link", "country", "season", "split")]
    lines = ok.select(
        *keep,
        F.col("r.pos").alias("row_pos"),
        _cell(c, 0)["link_text"].alias("name"),
        _cell(c, 0)["link_href"].alias("link"),
        country.alias("country"),
        *[_cell(c, 2 + i)["nodes"].alias(k) for i, k in enumerate(metrics)],
        _url_part(F.col("url"), "season").alias("season"),
        _url_part(F.col("url"), "split").alias("split"),
    )
    return lines, rejects


def team_rows(grid: DataFrame, keep: tuple[str, ...] = ("url",)) -> tuple[DataFrame, DataFrame]:
    """(lines, rejects) of the team list tables: name, region and 29 metric texts.

    The second cell is ignored; rows under 32 cells are skipped.
    """
    rows = grid.select(*keep, F.explode("outline.rows").alias("r")).filter(
        (F.col("r.pos") >= 1) & (F.size("r.cells") >= TEAM_ROW_CELLS)
    )
    c = F.col("r.cells")
    rejects = rows.filter(~_cell(c, 0)["has_link"]).select(*keep, F.col("r.pos").alias("row_pos"))
    ok = rows.filter(_cell(c, 0)["has_link"])
    values = TEAM_COLUMNS[1:31]
    lines = ok.select(
        *keep,
        F.col("r.pos").alias("row_pos"),
        _cell(c, 0)["link_text"].alias("name"),
        *[_cell(c, 2 + i)["nodes"].alias(k) for i, k in enumerate(values)],
        _url_part(F.col("url"), "season").alias("season"),
        _url_part(F.col("url"), "split").alias("split"),
    )
    return lines, rejects


# ---------------------------------------------------------------------------
# Match lists and series summaries


def match_link(href: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Summary URL of a match link: trimmed, ``page-game`` -> ``page-summary``, dots stripped, host added."""
    h = F.replace(trim_ws(href), F.lit("page-game"), F.lit("page-summary"))
    return F.concat(F.lit(base_url.rstrip("/")), F.regexp_replace(h, r"^\.+|\.+$", ""))


def match_rows(lists: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Series rows of match list pages, with winner, best-of and game URLs derived."""
    rows = lists.select(
        F.regexp_extract("url", r"/tournament-matchlist/(.*)/$", 1).alias("tournament"),
        F.explode("outline.rows").alias("r"),
    ).filter((F.col("r.pos") >= 1) & (F.size("r.cells") >= MATCH_ROW_CELLS) & _cell(F.col("r.cells"), 0)["has_link"])
    c = F.col("r.cells")
    base = rows.select(
        "tournament",
        F.col("r.pos").alias("row_pos"),
        _cell(c, 0)["link_text"].alias("match_name"),
        match_link(_cell(c, 0)["link_href"], base_url).alias("match_url"),
        _cell(c, 1)["joined"].alias("team1"),
        _cell(c, 2)["joined"].alias("score"),
        _cell(c, 3)["joined"].alias("team2"),
        _cell(c, 4)["joined"].alias("match_type"),
        _cell(c, 5)["joined"].alias("patch"),
        _cell(c, 6)["joined"].alias("date"),
        F.coalesce(_cell(c, 1)["klass"], F.lit("")).contains("text_victory").alias("_v1"),
        F.coalesce(_cell(c, 3)["klass"], F.lit("")).contains("text_victory").alias("_v2"),
    )
    winner = F.when(F.col("_v1"), F.col("team1")).when(F.col("_v2"), F.col("team2"))
    loser = F.when(F.col("_v1"), F.col("team2")).when(F.col("_v2"), F.col("team1"))
    return base.select(
        "tournament", "row_pos", "match_name", "match_url", "team1", "team2",
        winner.alias("winner"), loser.alias("loser"), "score", "match_type", "patch", "date",
        best_of_from_score(F.col("score")).alias("bo"),
        series_game_urls(F.col("match_url"), F.col("score"), base_url).alias("game_urls"),
    )


def match_links(lists: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """``page_url, kind='match', pos, href, normalized`` of each series row's link."""
    rows = lists.select("url", F.explode("outline.rows").alias("r")).filter(
        (F.col("r.pos") >= 1) & (F.size("r.cells") >= MATCH_ROW_CELLS) & _cell(F.col("r.cells"), 0)["has_link"]
    ).select("url", F.col("r.pos").alias("tr"), _cell(F.col("r.cells"), 0)["link_href"].alias("href"))
    pos = F.row_number().over(Window.partitionBy("url").orderBy("tr")) - 1
    return rows.select(
        F.col("url").alias("page_url"), F.lit("match").alias("kind"), pos.cast("int").alias("pos"),
        "href", match_link(F.col("href"), base_url).alias("normalized"),
    )


def best_of_printed(summaries: DataFrame) -> DataFrame:
    """``match_url, bo``: the ``BO<n>`` heading of each series summary page."""
    text = F.col("outline.h1")
    m = F.regexp_extract(text, r"^BO([0-9]+)$", 1)
    return summaries.select(F.col("url").alias("match_url"), F.when(m != "", read_int(m)).alias("bo"))


# ---------------------------------------------------------------------------
# Game pages


def game_sides(games: DataFrame) -> DataFrame:
    """One row per side block that has a blue or red header."""
    sides = games.select(F.col("url").alias("game_url"), F.explode("outline.sides").alias("s"))
    return sides.filter(F.col("s.header").isNotNull())


def _box_label(alt: Column) -> Column:
    expr = None
    for word, column in SCORE_BOX_LABELS:
        expr = (F.when(alt.contains(word), F.lit(column)) if expr is None
                else expr.when(alt.contains(word), F.lit(column)))
    return expr


def team_game_sides(games: DataFrame) -> DataFrame:
    """``game_url, side, team, result, kills, towers, dragons, barons, gold`` per side."""
    s = game_sides(games)
    boxes = F.transform("s.boxes", lambda b: F.struct(
        _box_label(b["alt"]).alias("label"),
        F.try_element_at(F.split(trim_ws(b["text"]), r"\s+"), F.lit(-1)).alias("token"),
    ))
    s = s.select("game_url", "s", boxes.alias("b"))

    def last_token(column: str) -> Column:
        hits = F.filter("b", lambda x: x["label"] == column)
        return F.try_element_at(hits, F.lit(-1))["token"]

    token = {col: last_token(col) for _, col in SCORE_BOX_LABELS}
    return s.select(
        "game_url",
        F.col("s.header").alias("side"),
        trim_ws(F.col("s.team")).alias("team"),
        F.when(F.coalesce(F.col("s.outside_link_text"), F.lit("")).contains("WIN"), F.lit("WIN"))
        .otherwise(F.lit("LOSS")).alias("result"),
        read_int(F.coalesce(token["kills"], F.lit(""))).alias("kills"),
        read_int(F.coalesce(token["towers"], F.lit(""))).alias("towers"),
        read_int(F.coalesce(token["dragons"], F.lit(""))).alias("dragons"),
        read_int(F.coalesce(token["barons"], F.lit(""))).alias("barons"),
        F.when(token["gold"] != "", token["gold"]).alias("gold"),
    )


def objectives(games: DataFrame) -> DataFrame:
    """First blood, first tower and ordered dragon list per side."""
    s = game_sides(games)
    return s.select(
        "game_url",
        F.col("s.header").alias("side"),
        F.exists("s.xlight_alts", lambda a: a.contains("Blood")).alias("first_blood"),
        F.exists("s.xlight_alts", lambda a: a.contains("Tower")).alias("first_tower"),
        F.col("s.xs_alts").alias("dragon_types"),
    )


def draft(games: DataFrame) -> DataFrame:
    """Ordered bans and picks per side: the last row labelled ``Bans``/``Picks`` wins."""
    s = game_sides(games)
    empty = F.array().cast("array<string>")

    def last_row(label: str) -> Column:
        rows = F.filter("s.draft_rows", lambda r: r["label"] == label)
        return F.coalesce(F.try_element_at(rows, F.lit(-1))["alts"], empty)

    return s.select("game_url", F.col("s.header").alias("side"),
                    last_row("Bans").alias("bans"), last_row("Picks").alias("picks"))


def kda_parts(kda_text: Column) -> Column:
    """``struct(kills, deaths, assists)``: all three 0 unless the text is exactly three integers."""
    parts = F.split(F.coalesce(kda_text, F.lit("")), "/")
    ints = F.transform(parts, lambda p: read_int(trim_ws(p)))
    ok = (F.size(parts) == 3) & F.forall(ints, lambda v: v.isNotNull())
    return F.struct(*[F.when(ok, F.get(ints, i)).otherwise(F.lit(0)).alias(n)
                      for i, n in enumerate(["kills", "deaths", "assists"])])


def creep_score(cs_text: Column) -> Column:
    """First white-space token as an integer, else 0."""
    token = F.try_element_at(F.split(trim_ws(F.coalesce(cs_text, F.lit(""))), r"\s+"), F.lit(1))
    return F.coalesce(read_int(token), F.lit(0))


def player_lines(games: DataFrame) -> DataFrame:
    """Lines of the first two ``playersInfosLine`` tables (blue, red) with at least 4 cells."""
    g = games.filter(F.size("outline.player_tables") >= 2).select(
        F.col("url").alias("game_url"),
        F.explode(F.array(
            F.struct(F.lit("blue").alias("team_side"), F.col("outline.player_tables")[0].alias("lines")),
            F.struct(F.lit("red").alias("team_side"), F.col("outline.player_tables")[1].alias("lines")),
        )).alias("t"),
    )
    lines = g.select("game_url", "t.team_side", F.explode("t.lines").alias("l")).filter(F.col("l.n_td") >= 4)
    kda = kda_parts(F.col("l.kda_text"))
    return lines.select(
        "game_url",
        "team_side",
        F.col("l.pos").alias("row_pos"),
        F.when(F.col("l.has_player"), trim_ws(F.col("l.player_text"))).alias("player_name"),
        F.when(F.col("l.has_champ"), F.replace(F.col("l.champ_title"), F.lit(" stats"), F.lit(""))).alias("champion"),
        F.col("l.kda_text").alias("kda_text"),
        F.col("l.cs_text").alias("cs_text"),
        kda["kills"].alias("kills"),
        kda["deaths"].alias("deaths"),
        kda["assists"].alias("assists"),
        creep_score(F.col("l.cs_text")).alias("cs"),
    )


def player_links(games: DataFrame) -> DataFrame:
    """``page_url, kind='player', pos, href, normalized``: player ids from player links."""
    p = games.select(F.col("url").alias("page_url"), F.posexplode("outline.player_hrefs").alias("pos", "href"))
    segment = F.try_element_at(F.split(F.regexp_replace("href", r"^/+|/+$", ""), "/"), F.lit(3))
    return p.select("page_url", F.lit("player").alias("kind"), F.col("pos").cast("int").alias("pos"),
                    "href", segment.alias("normalized"))


# ---------------------------------------------------------------------------
# Per-tournament player lists


def header_cells(grid: DataFrame) -> DataFrame:
    """``tournament, row_pos, label, value`` of per-tournament player list tables.

    Labels are ``Player`` and the other header texts; each cell pairs with
    the label at its position (extra cells are dropped) and both are
    cleaned to letters, digits, ``_``, ``.`` and white space.  A repeated
    label keeps the later cell.
    """
    t = grid.filter(F.col("outline.found")).select(
        "tournament",
        F.col("outline.rows").alias("rows"),
        F.col("outline.header").alias("header"),
    )
    header = F.col("header")
    labels = F.concat(F.array(F.lit("Player")),
                      F.transform(F.coalesce(F.slice(header, F.lit(2), F.greatest(F.size(header), F.lit(1))), F.array().cast("array<string>")),
                                  lambda h: clean_text(h)))
    t = t.select("tournament", labels.alias("labels"), F.explode("rows").alias("r")).filter(F.col("r.pos") >= 1)
    cells = t.select("tournament", "labels", F.col("r.pos").alias("row_pos"),
                     F.posexplode("r.cells").alias("i", "c")).filter(F.col("i") < F.size("labels"))
    pairs = cells.select(
        "tournament", "row_pos", F.get(F.col("labels"), F.col("i")).alias("label"),
        "i", clean_text(F.col("c.joined")).alias("value"),
    )
    return pairs.groupBy("tournament", "row_pos", "label").agg(
        F.max_by("value", "i").alias("value"), F.max("i").alias("label_pos"))
