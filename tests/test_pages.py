"""Render pages from known rows, run the real extractors, compare with the rows.

Every page here is made up for the test.  The renderer and the expected
values share no parsing code with the extractors.
"""

from __future__ import annotations

import html

import pytest
from pyspark.sql import functions as F

from riftstats.plans import pages as PG
from riftstats.plans import staging as P
from riftstats.sources import archive as A

BASE = "https://stats.site.invalid"


def side_block(header_class, team, result, boxes, firsts, drakes, bans, picks):
    box_html = "".join(f'<span class="score-box"><img alt="{alt}" src="/i.png"> {val}</span>' for alt, val in boxes)
    first_html = "".join(f'<img class="champion_icon_Xlight" alt="{a}">' for a in firsts)
    drake_html = "".join(f'<img class="champion_icon_XS" alt="{a}">' for a in drakes)
    header = (f'<div class="{header_class}"><a href="/teams/team-stats/1/">{html.escape(team)}</a> - {result}</div>'
              if header_class else "<div>no header</div>")
    ban_html = "".join(f'<img alt=" {html.escape(b, quote=True)} ">' for b in bans)
    pick_html = "".join(f'<img alt="{html.escape(p, quote=True)}">' for p in picks)
    return (f'<div class="col-12 col-sm-6">{header}'
            f'<div class="row" style="min-height:60px">{box_html}{first_html}{drake_html}</div>'
            f'<div class="row"><div class="col-2">Bans</div><div class="col-10">{ban_html}</div></div>'
            f'<div class="row"><div class="col-2">Picks</div><div class="col-10">{pick_html}</div></div></div>')


def player_table(lines, close_cells=True):
    end = "</td>" if close_cells else ""
    rows = "".join(
        f'<tr><td><a href="/champion/champion-stats/1/" title="{html.escape(champ, quote=True)} stats"></a>'
        f'<a href="/players/player-stats/{i}/">{html.escape(player)}</a>{end}<td>{end}<td>{kda}{end}<td>{cs}{end}</tr>'
        for i, (player, champ, kda, cs) in enumerate(lines))
    return f'<table class="playersInfosLine">{rows}</table>'


SIDEBAR = ('<aside class="sidebar"><ul><li><a href="/game/stats/999/page-game/">Other game</a></li></ul></aside>')


def game_page(sides, tables):
    return (f"<html><body>{SIDEBAR}<div class=\"row rowbreak\">{''.join(sides)}</div>"
            f"{''.join(tables)}</body></html>")


BLUE_LINES = [("Ash", "Luno'gor", "5/2/9", "287 (8.9)"), ("Bo", "Dr. Mizentor", "1/1/1", "12")]
RED_LINES = [("Cy", "Kano", "5/2", "x"), ("Di", "Misa & Co", "0/3/4", "150 (5.0)")]

GAME_1 = game_page(
    [side_block("blue-line-header", "Owls", "WIN",
                [("Kills", 18), ("Towers", 7), ("Dragons", 2), ("Nashor", 1), ("Team Gold", "61.2k")],
                ["First Blood"], ["Cloud Drake", "Cloud Drake"], ["Alpha", "Beta"], ["Luno'gor", "Dr. Mizentor"]),
     side_block("red-line-header", "TWINS", "LOSS",
                [("Kills", 9), ("Kills", "bad"), ("Team Gold", "50.1k")],
                ["First Tower"], [], ["Gamma"], ["Kano", "Misa & Co"])],
    [player_table(BLUE_LINES), player_table(RED_LINES, close_cells=False)],
)
# One side lacks a header; only one player table.
GAME_2 = game_page(
    [side_block("blue-line-header", "Foxes", "LOSS", [("Kills", 3)], [], [], [], []),
     side_block(None, "Nobody", "WIN", [], [], [], [], [])],
    [player_table(BLUE_LINES)],
)
MATCH_LIST = (
    '<table class="table_list"><tr><th>Game</th></tr>'
    '<tr><td><a href="../game/stats/100/page-game/">Owls vs TWINS</a></td><td class="text_victory">Owls</td>'
    '<td>2 - 1</td><td class="text_defeat">TWINS</td><td>WEEK1</td><td>15.1</td><td>2025-01-18</td></tr>'
    '<tr><td>No link</td><td>A</td><td>1 - 0</td><td>B</td><td>W</td><td>1</td><td>2025-01-19</td></tr>'
    '<tr><td><a href="../game/stats/200/page-game/">Short</a></td><td>A</td></tr>'
    '<tr><td><a href=" ../game/stats/300/page-game/ ">Cats &amp; Dogs vs Owls</a></td><td>Cats &amp; Dogs</td>'
    '<td>0 - 0</td><td>Owls</td><td>WEEK2</td><td>15.2</td><td>2025-01-20</td></tr></table>'
)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive"))
    g1, g2 = f"{BASE}/game/stats/100/page-game/", f"{BASE}/game/stats/101/page-game/"
    lst = f"{BASE}/tournament/tournament-matchlist/Cup: A/B/"
    rows = [
        (1, g1, 500, None, "2024-01-01 00:00:00"),
        (2, g1, 200, GAME_1, "2024-01-02 00:00:00"),
        (3, g1, 200, "", "2024-01-03 00:00:00"),           # a later, empty copy is not good
        (4, g2, 200, GAME_2, "2024-01-02 00:00:00"),
        (5, f"{BASE}/game/stats/102/page-game/", 200, GAME_1[: len(GAME_1) // 2], "2024-01-02 00:00:00"),
        (6, lst, 200, MATCH_LIST, "2024-01-02 00:00:00"),
        (7, f"{BASE}/game/stats/100/page-summary/", 200,
         '<div class="col-4 col-sm-2 text-center"><h1> BO3 </h1></div>', "2024-01-02 00:00:00"),
        (8, f"{BASE}/game/stats/300/page-summary/", 200, "<h1>BO5</h1>", "2024-01-02 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, status int, body string, fetched_at string")
    df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")).write.parquet(f"{folder}/web_archive.parquet")
    return folder


def by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_team_games(spark, archive):
    got = by_key(PG.extract_team_games(spark, archive), "game_url", "side")
    g1 = f"{BASE}/game/stats/100/page-game/"
    blue, red = got[(g1, "blue")], got[(g1, "red")]
    assert (blue.team, blue.result, blue.kills, blue.towers, blue.dragons, blue.barons, blue.gold) == \
        ("Owls", "WIN", 18, 7, 2, 1, "61.2k")
    # "WIN" inside the team name does not make it a win; the last Kills box wins and is not a number.
    assert (red.team, red.result, red.kills, red.gold) == ("TWINS", "LOSS", None, "50.1k")
    g2 = f"{BASE}/game/stats/101/page-game/"
    assert (g2, "blue") in got and all(k[0] != g2 or k[1] == "blue" for k in got)


def test_objectives_and_draft(spark, archive):
    obj = by_key(PG.extract_objectives(spark, archive), "game_url", "side")
    draft = by_key(PG.extract_draft(spark, archive), "game_url", "side")
    g1 = f"{BASE}/game/stats/100/page-game/"
    assert (obj[(g1, "blue")].first_blood, obj[(g1, "blue")].first_tower) == (True, False)
    assert obj[(g1, "blue")].dragon_types == ["Cloud Drake", "Cloud Drake"]
    assert (obj[(g1, "red")].first_blood, obj[(g1, "red")].first_tower, obj[(g1, "red")].dragon_types) == \
        (False, True, [])
    assert draft[(g1, "blue")].bans == ["Alpha", "Beta"]
    assert draft[(g1, "blue")].picks == ["Luno'gor", "Dr. Mizentor"]
    assert draft[(g1, "red")].picks == ["Kano", "Misa & Co"]


def test_player_lines(spark, archive):
    got = by_key(PG.extract_player_games(spark, archive), "game_url", "team_side", "row_pos")
    g1 = f"{BASE}/game/stats/100/page-game/"
    expected = {}
    for side, lines in (("blue", BLUE_LINES), ("red", RED_LINES)):
        for pos, (player, champ, kda, cs) in enumerate(lines):
            parts = kda.split("/")
            k, d, a = (int(p) for p in parts) if len(parts) == 3 and all(p.isdigit() for p in parts) else (0, 0, 0)
            c = int(cs.split()[0]) if cs.split() and cs.split()[0].isdigit() else 0
            expected[(g1, side, pos)] = (player, champ, k, d, a, c)
    for key, want in expected.items():
        r = got[key]
        assert (r.player_name, r.champion, r.kills, r.deaths, r.assists, r.cs) == want
        assert r.game_number == 1
    # A page with a single player table yields no lines.
    assert not [k for k in got if k[0] == f"{BASE}/game/stats/101/page-game/"]


def test_match_list(spark, archive):
    rows = sorted(PG.extract_matches(spark, archive).collect(), key=lambda r: r.row_pos)
    assert [r.row_pos for r in rows] == [1, 4]
    first, second = rows
    assert first.tournament == "Cup: A/B"
    assert first.match_url == f"{BASE}/game/stats/100/page-summary/"
    assert (first.winner, first.loser, first.bo) == ("Owls", "TWINS", 3)
    assert first.game_urls == [f"{BASE}/game/stats/{i}/page-game/" for i in (100, 101, 102)]
    assert second.match_name == "Cats & Dogs vs Owls" and second.team1 == "Cats & Dogs"
    assert (second.winner, second.loser, second.bo, second.game_urls) == (None, None, -1, [])


def test_best_of_pages(spark, archive):
    got = {r.match_url: r.bo for r in PG.extract_best_of(spark, archive).collect()}
    assert got == {f"{BASE}/game/stats/100/page-summary/": 3, f"{BASE}/game/stats/300/page-summary/": None}


def test_fetch_health(spark, archive):
    got = by_key(PG.fetch_health(spark, archive), "kind")
    game = got[("game",)]
    assert (game.fetches, game.urls, game.ok, game.failed, game.empty, game.refetched, game.never_ok) == \
        (5, 3, 3, 1, 1, 1, 0)


def test_resolve_states(spark, tmp_path):
    # Made-up fetches: a URL good then failed, one only failed, one good twice (latest wins).
    folder = str(tmp_path)
    rows = [
        (1, "u-ok", 200, "<p>first</p>", "2024-01-01 00:00:00"),
        (2, "u-ok", 500, None, "2024-01-02 00:00:00"),
        (3, "u-failed", 404, None, "2024-01-01 00:00:00"),
        (4, "u-failed", 200, "", "2024-01-02 00:00:00"),
        (5, "u-twice", 200, "<p>old</p>", "2024-01-01 00:00:00"),
        (6, "u-twice", 200, "<p>new</p>", "2024-01-03 00:00:00"),
        (7, "u-twice", 200, "<p>tie</p>", "2024-01-03 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, status int, body string, fetched_at string")
    df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")).write.parquet(f"{folder}/web_archive.parquet")
    wanted = spark.createDataFrame([("u-ok",), ("u-failed",), ("u-twice",), ("u-missing",), ("u-ok",)], "url string")
    got = {r.url: (r.state, r.page_id, r.body) for r in A.resolve_pages(spark, wanted, folder).collect()}
    assert got == {
        "u-ok": ("ok", 1, "<p>first</p>"),
        "u-failed": ("failed", None, None),
        "u-twice": ("ok", 7, "<p>tie</p>"),
        "u-missing": ("missing", None, None),
    }


def test_match_crawl_merges_into_stored_tables(spark, scratch_dir):
    g1, cup = f"{BASE}/game/stats/100/page-game/", f"{BASE}/tournament/tournament-matchlist/Cup/"
    summary = '<div class="col-4 col-sm-2 text-center"><h1> BO5 </h1></div>'

    def fetch(rows):
        df = spark.createDataFrame(rows, "page_id long, url string, status int, body string, fetched_at string")
        df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")).write.mode("append").parquet(f"{scratch_dir}/web_archive.parquet")

    def stored(name, *columns):
        return sorted(tuple(r) for r in P.staging_table(spark, scratch_dir, name).read().select(*columns).collect())

    doc = spark.createDataFrame([(1, "2024-01-01", "S15", '[{"trname": "Cup"}]')], "doc_id long, landed_at string, season string, body string")
    doc.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")).write.parquet(f"{scratch_dir}/tournament_docs.parquet")
    fetch([(1, cup, 200, MATCH_LIST, "2024-01-01"), (2, g1, 200, GAME_1, "2024-01-01"),
           (3, f"{BASE}/game/stats/100/page-summary/", 200, summary, "2024-01-01")])
    report = {tuple(r) for r in PG.tournament_games_crawl(spark, scratch_dir).collect()}
    # Two of the first series' three game pages are not in the archive.
    assert report == {("matches_staging", 2, 0), ("games_staging", 2, 2), ("players_data_staging", 4, 2)}
    # The printed count replaces the one inferred from "2 - 1"; a series without a summary keeps its own.
    assert stored("matches_staging", "match_name", "bo") == [("Cats & Dogs vs Owls", -1), ("Owls vs TWINS", 5)]
    sides = stored("games_staging", "team", "kills")
    assert sides == [("Owls", 18), ("TWINS", None)]
    assert {tuple(r) for r in PG.tournament_games_crawl(spark, scratch_dir).collect()} == report
    assert stored("games_staging", "team", "kills") == sides

    fetch([(4, g1, 200, GAME_1.replace("> 18<", "> 20<"), "2024-01-02")])
    PG.tournament_games_crawl(spark, scratch_dir)
    assert stored("games_staging", "team", "kills") == [("Owls", 20), ("TWINS", None)]


def test_long_list_pages_come_in_parts_and_are_dealt_out(spark, scratch_dir):
    from datetime import datetime

    from pyspark.sql import functions as F

    from riftstats.plans.parsed import latest_outlines

    def page(tag: str, rows: int) -> str:  # made up for the test
        lines = "".join(f"<tr><td><a href='/p/{i}'>{tag} {i}</a><td> {i} &amp; more </tr>" for i in range(rows))
        return f"<aside><table><tr><td>x</table></aside><table class='table_list playerslist tablesaw trhover'><tr><th>Player<th>Games</tr>{lines}</table><tr><td>after"

    url = "https://stats.site.invalid/players/list/season-S{}/split-ALL/tournament-ALL/"
    fetches = [(i, url.format(i % 4), 200, page(f"fetch {i}", 900 if i < 4 else 600), datetime(2024, 1, 1 + i)) for i in range(8)]
    schema = "page_id long, url string, status int, body string, fetched_at timestamp_ntz"
    spark.createDataFrame(fetches, schema).coalesce(1).write.parquet(f"{scratch_dir}/web_archive.parquet")
    found = latest_outlines(spark, scratch_dir, "player_grid")

    assert found.agg(F.max(F.size("outline.rows"))).first()[0] <= 250
    rows = found.select("page_id", "outline.header", F.explode("outline.rows").alias("r")).orderBy("page_id", "r.pos").collect()
    # Of each page only the latest fetch counts, although the earlier one had more parts.
    assert [(r.page_id, r.r.pos) for r in rows] == [(i, pos) for i in range(4, 8) for pos in range(601)]
    assert {tuple(r.header) for r in rows} == {("Player", "Games")}
    last = rows[-1].r.cells
    assert (last[0].link_text, last[0].link_href, last[1].nodes) == ("fetch 7 599", "/p/599", "599 & more")


def test_usual_markup_is_read_without_the_standard_parser(monkeypatch):
    from html.parser import HTMLParser

    from riftstats.operators.html import _Page

    def read(text):
        page = _Page({})
        for _ in page.read(iter([text])):
            pass
        return [(n.tag, n.attrs, n.end, n.text_end) for n in page.nodes], page.texts

    usual = '<div class="row a"><p>x &amp; y<p>z<img alt="&lt;"></div><A Href="q">t</A><p>'
    odd = usual + "<!-- <b> --><script>if (a <b) {}</script><i title='<u>'>a < b</i></ p>" + usual
    quick = [read(usual), read(odd)]
    read_by_standard = []
    feed = HTMLParser.feed
    monkeypatch.setattr(HTMLParser, "feed", lambda self, data: (read_by_standard.append(data), feed(self, data)))
    read(usual)
    assert "".join(read_by_standard) == ""
    monkeypatch.setattr(_Page, "feed", feed)
    assert [read(usual), read(odd)] == quick
