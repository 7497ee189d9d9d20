"""Season statistics of landed records and fetched pages in one state, on made-up pages."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from riftstats.operators import records as R
from riftstats.plans import feeds, pages, staging

BASE = "https://stats.site.invalid"
GRID = "/season-S15/split-{}/tournament-ALL/"
FILTERS = ('<table class="region_filter"><tr><td><a href="/players/list/season-S15/split-ALL/">S15</a></td></tr></table>'
           '<table class="region_filter"><tr><td><a href="/players/list/season-S15/split-ALL/">ALL</a></td></tr></table>'
           '<table class="region_filter"><tr><td><a role-val="ALL">ALL</a></td></tr></table>')
LINKS = "".join(f'<li class="season-link"><a onclick=\'reloadTR("{s}")\'>{s}</a></li>' for s in ("S12", "S13", "S14", "S15"))


def grid(*lines):
    rows = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in line) + "</tr>" for line in lines)
    return f'<table class="table_list playerslist tablesaw trhover"><tr><th>Name</th></tr>{rows}</table>'


def player(name, games, csm):
    return [f'<a href="../players/player-stats/1/">{name}</a>', "FR", games, "50%", "3", "1", "1", "1", csm, *["2"] * 15]


def team(name, region, games):
    return [f'<a href="../team/1/">{name}</a>', "x", region, games, *["2"] * 28]


def write(spark, folder, table, rows):
    df = spark.createDataFrame([(i, BASE + url, 200, body, datetime(2025, 1, day)) for i, url, body, day in rows],
                               "page_id long, url string, status int, body string, fetched_at timestamp")
    df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def land(spark, folder):
    lines = [(1, 2, {"name": "Ana", "games": "5", "csm": "8", "season": "S15", "split": "ALL"}), (2, 2, {"name": "Bo", "games": "1", "csm": "1", "season": "S15", "split": "ALL"})]
    rows = [(i, datetime(2025, 1, day), json.dumps(r)) for i, day, r in lines]
    teams = [(1, datetime(2025, 1, 2), json.dumps({"name": "Owls", "region": "EU", "games": "2", "season": "S15", "split": "All"}))]
    for table, landed in (("player_rows", rows), ("team_rows", teams)):
        df = spark.createDataFrame(landed, "row_id long, landed_at timestamp, record string")
        df.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")).write.parquet(f"{folder}/{table}.parquet")


def fetch(spark, folder):
    players, teams = "/players/list" + GRID.format("ALL"), "/teams/list" + GRID.format("All")
    write(spark, folder, "web_archive", [(1, "/players/list/", LINKS + FILTERS, 1), (2, players, grid(player("Ana", "3", "9"), player("Cy", "1", "4")), 1),
                                         (3, teams, grid(team("Owls", "EU", "1.5")), 3)])
    write(spark, folder, "list_pages", [(4, players, grid(player("Ana", "7", "6"), ["no link", *["1"] * 23]), 3),
                                        (5, teams, grid(team("Owls", "EU", "4"), team("Foxes", "NA", "2")), 3), (6, teams, grid(team("Foxes", "NA", "3")), 4)])


def values(spark, folder, metric):
    rows = pages.season_stats_sync(spark, folder).where(F.col("metric").isin(metric)).collect()
    return {(r.table.split("_")[0], r.name, r.region): (r.value, r.source, r.as_of.day) for r in rows}


def test_sources_apply_in_time_order(spark, scratch_dir):
    land(spark, scratch_dir)
    fetch(spark, scratch_dir)
    want = {("players", "Ana", ""): (7.0, "list_pages", 3), ("players", "Bo", ""): (1.0, "player_rows", 2), ("players", "Cy", ""): (1.0, "web_archive", 1),
            ("teams", "Owls", "EU"): (4.0, "list_pages", 3), ("teams", "Foxes", "NA"): (3.0, "list_pages", 4)}
    assert values(spark, scratch_dir, "games") == want
    # The first record ever seen decides a frozen metric.
    assert values(spark, scratch_dir, "csm")[("players", "Ana", "")] == (9.0, "web_archive", 1)
    aside = pages.staging_rows(spark, scratch_dir, "teams_staging_set_aside_by_crawl").collect()
    assert [(r.source, r.reason) for r in aside] == [("web_archive", "games 1.5")]
    # A refresh after the crawl returns landed records only, and the table keeps what the crawl brought.
    assert {r.name for r in staging.player_stats_refresh(spark, scratch_dir).collect()} == {"Ana", "Bo"}
    assert {r.name for r in pages.staging_rows(spark, scratch_dir, "players_staging").collect()} == {"Ana", "Bo", "Cy"}


def test_the_source_loaded_first_does_not_matter(spark, scratch_dir):
    for folder, jobs in ((f"{scratch_dir}/a", (land, staging.team_stats_refresh, staging.player_stats_refresh, fetch, pages.season_stats_crawl)),
                         (f"{scratch_dir}/b", (fetch, pages.season_stats_crawl, land, staging.player_stats_refresh, staging.team_stats_refresh))):
        for job in jobs:
            job(spark, folder)
    for table, columns in ((feeds.PLAYERS, R.PLAYER_KEYS), (feeds.TEAMS, R.TEAM_COLUMNS)):
        one, other = ({str(r) for r in pages.staging_rows(spark, f"{scratch_dir}/{f}", table.name).select(*columns).collect()} for f in "ab")
        assert one == other and one
