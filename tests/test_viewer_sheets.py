"""Viewer sheets written and read back, and raw snapshots, on made-up pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riftstats.plans import exports
from riftstats.sources.store import workspace

BASE = "https://stats.site.invalid/players/list/season-S15/split-ALL/tournament-"


def page(labels, *rows):
    head = "<tr><th>Player</th>" + "".join(f"<th>{x}</th>" for x in labels) + "</tr>"
    body = "".join("<tr>" + "".join(f"<td>{x}</td>" for x in row) + "</tr>" for row in rows)
    return f'<table class="table_list playerslist tablesaw trhover">{head}{body}</table>'


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("viewer"))
    pages = [("Cup%3A+[A]", page(["KP", "kp", "Team"], ["Ana", "1.5", "2", "x"], ["Bo", "2", "3", ""])), ("a.csv.csv", page(["KDA"], ["Cy", "4"])), ("Empty", page(["KDA"]))]
    df = spark.createDataFrame([(i, BASE + name + "/", 200, body, "2025-01-01") for i, (name, body) in enumerate(pages)],
                               "page_id long, url string, status int, body string, fetched_at string")
    df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")).write.parquet(f"{out}/web_archive.parquet")
    return out


def test_each_tournament_gets_its_own_sheet(spark, folder):
    assert {tuple(r) for r in exports.tournament_csv_export(spark, folder).collect()} == {("Cup_+[A].csv", "Cup:+[A]", 2), ("a.csv.csv.csv", "a.csv.csv", 1)}
    assert {r.tournament for r in exports.tournament_catalog(spark, folder).collect()} == {"Cup_+[A]", "a"}


def test_a_sheet_has_types(spark, folder):
    sheet = exports.tournament_players(spark, folder, "a.csv.csv")
    assert sheet.dtypes == [("Player", "string"), ("KDA", "int")] and [tuple(r) for r in sheet.collect()] == [("Cy", 4)]


def test_labels_may_differ_in_case_only(spark, folder):
    lines = spark.read.text(exports._viewer_files(spark, folder) + "/Cup_*.csv")
    assert [r.value for r in lines.collect()] == ["Player,KP,kp,Team", "Ana,1.5,2,x", 'Bo,2,3,""']


def test_a_snapshot_folder_holds_one_snapshot(spark, scratch_dir):
    rows = spark.createDataFrame([(1, '{"a": 1}'), (2, "not json")], "row_id long, record string")
    rows.withColumn("landed_at", F.expr("timestamp_ntz'2025-01-01 10:00:00'")).write.parquet(f"{scratch_dir}/player_rows.parquet")
    for _ in range(2):
        assert {tuple(r) for r in exports.raw_json_write(spark, scratch_dir).collect()} == {(1, '{"a":1}'), (2, "not json")}
    everything = spark.read.option("recursiveFileLookup", "true").text(f"{workspace(spark, scratch_dir)}/raw/player_rows/day=2025-01-01")
    assert everything.count() == 2
