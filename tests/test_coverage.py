"""Damaged pages, on made-up fetches with known faults."""

from __future__ import annotations

from pyspark.sql import functions as F

from riftstats.plans import coverage

BASE = "https://stats.site.invalid"
GRID = '<table id="t" class="table_list playerslist tablesaw trhover">'


def write(spark, folder, table, rows):
    df = spark.createDataFrame([(i, BASE + url, 200 if body else 500, body, f"2025-01-0{day}") for i, url, body, day in rows],
                               "page_id long, url string, status int, body string, fetched_at string")
    df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_faults_of_the_latest_good_fetch(spark, scratch_dir):
    game, grid = "/game/stats/1/page-game/", "/players/list/season-S15/split-ALL/tournament-ALL/"
    line = "<table class='x playersInfosLine'>"
    write(spark, scratch_dir, "web_archive", [
        (1, "/players/list/", '<table class="region_filter"><table class="region_filters"><table class="region_filter"></HTML> \n', 1),
        (2, game, line + line.upper().replace("PLAYERSINFOSLINE", "playersInfosLine") + "</html>", 1), (3, grid, GRID + "</html>", 1), (4, grid, "<html>" + GRID[:-1], 2),
        (5, "/game/stats/1/page-summary/", "<h1>BO3</h1></html>", 1), (6, "/game/stats/2/page-summary/", "<h1", 1), (7, "/other/", "x", 1),
        (8, "/tournament/tournament-matchlist/Cup/", "<table class=table_listing></html>", 1), (9, "/game/stats/3/page-game/", None, 1)])
    got = {(r.url.removeprefix(BASE), r.kind, r.fault) for r in coverage.damaged_pages(spark, scratch_dir).collect()}
    want = {("/players/list/", "index", "missing_part"), (grid, "player_list", "cut_off"), (grid, "player_list", "missing_part"),
            ("/game/stats/2/page-summary/", "summary", "cut_off"), ("/game/stats/2/page-summary/", "summary", "missing_part"),
            ("/tournament/tournament-matchlist/Cup/", "match_list", "missing_part")}
    assert got == want
    # A sound fetch by a later crawl takes the page off the list.
    write(spark, scratch_dir, "list_pages", [(10, grid, GRID + "</table></html>", 2)])
    assert {(r.url.removeprefix(BASE), r.kind, r.fault) for r in coverage.damaged_pages(spark, scratch_dir).collect()} == {w for w in want if w[0] != grid}
