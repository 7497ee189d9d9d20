"""Index page, URL grids, list tables and per-tournament sheets from rendered pages.

Every page here is made up for the test.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from riftstats.operators import records as R
from riftstats.operators import staging as S
from riftstats.plans import pages as PG

BASE = "https://stats.site.invalid"

INDEX = (
    "<ul>"
    + "".join(f"<li class=\"season-link\"><a onclick='reloadTR(\"S{i}\")'>S{i}</a></li>" for i in range(9, 14))
    + "<li class=\"season-link\"><a onclick=\"openMenu()\">More</a></li></ul>"
    '<table class="region_filter"><tr><td><a href="./season-S12/">S12</a><a href="./other/">x</a>'
    '<a href="./season-S13/">S13</a></td></tr></table>'
    '<table class="region_filter"><tr><td><a href="./split-Pre-Season/">P</a><a href="./split-ALL/">A</a></td></tr></table>'
    '<table class="region_filter"><tr><td><a role-val="ALL">All</a><a role-val="TOP">Top</a><a role-val="MID">Mid</a>'
    "</td></tr></table>"
)


def player_row(name, link=True, cells=24, span=True):
    first = f'<td><a href="./player-stats/1/">{name}</a></td>' if link else f"<td>{name}</td>"
    country = "<td><span> KR </span></td>" if span else "<td> FR </td>"
    rest = "".join(f"<td> {i}<b>.5</b> </td>" for i in range(2, cells))
    return f"<tr>{first}{country}{rest}</tr>"


PLAYER_GRID = (
    '<table class="table_list playerslist tablesaw trhover"><tr><th>Player</th><th>Country</th></tr>'
    + player_row("Ash &amp; Co") + player_row("Nolink", link=False) + player_row("Short", cells=10)
    + player_row("Bo", span=False) + "</table>"
)
SHEET = (
    '<table class="table_list playerslist tablesaw trhover">'
    "<tr><th>Player</th><th>FB %</th><th>GD@15</th><th>GD@15</th></tr>"
    '<tr><td><a href="#">Ash</a></td><td>12%</td><td>-120</td><td>7</td><td>extra</td></tr></table>'
)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index"))
    rows = [
        (1, f"{BASE}/players/list/", 200, INDEX),
        (2, f"{BASE}/players/list/season-S12/split-Spring/tournament-ALL/", 200, PLAYER_GRID),
        (3, f"{BASE}/players/list/season-S15/split-ALL/tournament-Cup%202025%3A%20A/", 200, SHEET),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, status int, body string").withColumn(
        "fetched_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    df.write.parquet(f"{folder}/web_archive.parquet")
    return folder


def test_seasons_and_filters(spark, archive):
    seasons = sorted(tuple(r) for r in PG.extract_seasons(spark, archive).collect())
    assert seasons == [(0, "S9"), (1, "S10"), (2, "S11"), (3, "S12"), (4, "S13")]
    dims = sorted(tuple(r) for r in PG.extract_filter_dims(spark, archive).collect())
    assert dims == [("role", 0, "TOP"), ("role", 1, "MID"), ("season", 0, "S12"), ("season", 1, "S13"),
                    ("split", 0, "Pre-Season"), ("split", 1, "ALL")]


def test_url_grids(spark, archive):
    players = {(r.season, r.split): r.url for r in PG.player_page_grid(spark, archive).collect()}
    assert len(players) == 4
    assert players[("S12", "Pre-Season")] == f"{BASE}/players/list/season-S12/split-Pre-Season/tournament-ALL/"
    teams = sorted((r.season, r.split, r.pos) for r in PG.team_page_grid(spark, archive).collect())
    assert {s for s, _, _ in teams} == {"S12", "S13"} and len(teams) == 8
    assert ("S12", "Pre-Season", 3) in teams


def test_player_table(spark, archive):
    rows = {r.name: r for r in PG.extract_player_table(spark, archive).collect()}
    assert set(rows) == {"Ash & Co", "Bo"}
    assert rows["Ash & Co"].country == "KR" and rows["Bo"].country == "FR"
    assert rows["Ash & Co"].games == "2.5" and rows["Ash & Co"].solo_kills == "23.5"
    assert (rows["Bo"].season, rows["Bo"].split, rows["Bo"].row_pos) == ("S12", "Spring", 4)


def test_header_table(spark, archive):
    got = {(r.label): r.value for r in PG.extract_header_table(spark, archive).collect()}
    assert got == {"Player": "Ash", "FB ": "12", "GD15": "7"}
    names = {r.tournament for r in PG.extract_header_table(spark, archive).collect()}
    assert names == {"Cup 2025: A"}


def typed_players(spark, rows):
    data = [(i + 1, f"2024-01-0{i + 1} 00:00:00", json.dumps(r)) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "row_id long, landed_at string, record string").withColumn(
        "landed_at", F.col("landed_at").cast("timestamp_ntz"))
    return R.type_player_records(df)


def test_player_merge_example(spark):
    base = {k: "1" for k in R.PLAYER_KEYS}
    base.update(name="Ash", season="S15", split="Spring")
    first = dict(base, games="10", kda="3.0", csm="8.1")
    second = dict(base, games="12", kda=None, csm="9.0")
    stored = S.merge_players(typed_players(spark, [first]))
    merged = S.merge_players(typed_players(spark, [first, second]).filter(F.col("row_id") == 2), stored).first()
    assert (merged.games, merged.kda, merged.csm) == (12, None, 8.1)


def test_series_first_record_wins(spark):
    rec = {"match_name": "A vs B", "tournament": "Cup", "date": "2024-01-08", "team1": "A", "team2": "B"}
    data = [(1, "2024-01-08 00:00:00", json.dumps(dict(rec, score="0 - 0"))),
            (2, "2024-01-09 00:00:00", json.dumps(dict(rec, score="2 - 1", winner="A")))]
    df = spark.createDataFrame(data, "row_id long, landed_at string, record string").withColumn(
        "landed_at", F.col("landed_at").cast("timestamp_ntz"))
    typed = R.type_match_records(df)
    stored = S.insert_matches(typed.filter(F.col("row_id") == 1))
    merged = S.insert_matches(typed.filter(F.col("row_id") == 2), stored).first()
    assert (merged.score, merged.winner, merged.team1_score) == ("0 - 0", None, 0)
