"""Jobs over successive landings, on small made-up records with expected rows."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riftstats.functions.scores import flat_game_urls
from riftstats.functions.text import clean_text
from riftstats.operators.graph import connected_components
from riftstats.plans import history, landing, pages


def at(day: int) -> datetime:
    return datetime(2025, 1, day)


@pytest.fixture()
def tables(spark, scratch_dir):
    def write(name, rows, schema):
        df = spark.createDataFrame(rows, schema).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
        df.write.parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir
    return write


def test_player_history_keeps_each_change(spark, tables):
    def line(i, day, kda, name="Ana"):
        return i, at(day), json.dumps({"name": name, "season": "S15", "split": "ALL", "kda": kda})

    folder = tables("player_rows", [line(1, 1, "2"), line(2, 2, "2"), line(3, 3, "9"), line(4, 3, "3"), line(5, 4, "2"), line(6, 5, "1", None)],
                    "row_id long, landed_at timestamp, record string")
    got = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.kda) for r in history.player_history(spark, folder).orderBy("valid_from").collect()]
    assert got == [(1, 3, 2.0), (3, 4, 3.0), (4, None, 2.0)]


def test_player_identities_count_namesakes_once(spark, tables):
    def seen(i, player, name):
        return i, at(1 + i), json.dumps({"name": name, "link": f"../players/player-stats/{player}/season-S15/"})

    rows = [seen(1, 1, "Zoé"), seen(2, 1, "Kit"), seen(3, 2, "Zoé"), seen(4, 2, "Kit "), seen(5, 3, "Kit"), seen(6, 4, "-"), (7, at(9), "{}")]
    folder = tables("player_rows", rows, "row_id long, landed_at timestamp, record string")
    got = {tuple(r) for r in history.player_identities(spark, folder).collect()}
    assert got == {("1", "Kit", 2, 2), ("2", "Kit", 2, 2), ("3", "Kit", 1, 2), ("4", None, 0, 0)}


def test_tournament_standings_share_places(spark, tables):
    def series(i, a, b, winner, score):
        return i, at(1), json.dumps({"match_name": f"m{i}", "tournament": "Cup", "date": "2025-01-01", "team1": a, "team2": b, "winner": winner, "score": score})

    rows = [series(1, "A", "B", "A", "2 - 1"), series(2, "C", "B", "C", "2 - 1"), series(3, "A", "C", None, "1 - 1"), series(4, "D", None, "D", "1 - 0")]
    folder = tables("match_rows", rows, "row_id long, landed_at timestamp, record string")
    got = {tuple(r)[1:] for r in history.tournament_standings(spark, folder).collect()}
    assert got == {("A", 1, 0, 2, 1, 1), ("C", 1, 0, 2, 1, 1), ("D", 1, 0, 1, 0, 1), ("B", 0, 2, 2, 4, 4)}


def test_daily_refresh_settles(spark, sf0001):
    report = {r.table: r for r in history.daily_refresh(spark, sf0001).collect()}
    assert list(report) == ["tournament_staging", "players_staging", "teams_staging", "matches_staging", "games_staging", "players_data_staging"]
    assert report["matches_staging"].updated == 0
    settled = history.daily_refresh(spark, sf0001, "2030-01-01 00:00:00").collect()
    assert all((r.inserted, r.updated, r.rejected) == (0, 0, 0) for r in settled)


def test_tournament_names_may_hold_slashes_and_percent_signs(spark, scratch_dir):
    page = ('<table class="table_list playerslist tablesaw trhover"><tr><th>Player</th><th>KDA</th></tr>'
            '<tr><td><a href="x">Ana</a></td><td>3</td></tr></table>')
    base = "https://stats.site.invalid/players/list/season-S15/split-ALL/tournament-"
    rows = [(1, f"{base}Cup%3A%20Finals/Day 1/", 200, page, at(1)), (2, f"{base}100% Cup/", 200, page, at(1))]
    spark.createDataFrame(rows, "page_id long, url string, status int, body string, fetched_at timestamp").write.parquet(f"{scratch_dir}/web_archive.parquet")
    got = {r.tournament for r in pages.extract_header_table(spark, scratch_dir).collect()}
    assert got == {"Cup: Finals/Day 1", "100% Cup"}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 500), (None, 3)], "a long, b long")
    got = {tuple(r) for r in connected_components(edges, "a", "b").collect()}
    assert got == {(i, 0) for i in range(301)} | {(500, 500)}


def test_a_whole_number_with_a_fraction_is_a_float(spark, tables):
    rows = [(1, at(1), '{"BO": 3.0}'), (2, at(1), '{"BO": 3}'), (3, at(2), '{"BO": "3"}')]
    folder = tables("match_rows", rows, "row_id long, landed_at timestamp, record string")
    got = {r.row_id: (r.errors, r.first) for r in landing.validate_types(spark, folder).collect()}
    assert got == {1: (["BO should be int, got float"], True), 3: (["BO should be int, got str"], False)}


def test_text_and_urls_follow_their_rules(spark):
    df = spark.createDataFrame([("a‍b‿Ⅷⓐ é_1.",)], "t string")
    assert df.select(clean_text(F.col("t"))).first()[0] == "ab é_1."
    values = ['"\\"u\\""', '"null"', '"None"', '"x"', '[["a"],["b",null]]', "null"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(flat_game_urls(F.parse_json("v"))).collect()] == [["u"], [], [], ["x"], ["a", "b"], []]


def test_a_huge_score_is_no_number_of_games(spark, tables):
    url = "https://stats.site.invalid/game/stats/5/page-summary/"
    rows = [(i, at(1), json.dumps({"match_url": url, "score": score})) for i, score in enumerate(["2147483600 - 0", "2 - 1", "-3 - 1"])]
    folder = tables("match_rows", rows, "row_id long, landed_at timestamp, record string")
    assert {r.row_id: len(r.urls) for r in landing.series_game_urls(spark, folder).collect()}[0] == 1
