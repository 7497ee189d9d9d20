"""Streams equal their batch jobs across stops and restarts; sinks round-trip."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from riftstats.operators import records as R
from riftstats.plans import exports, staging
from riftstats.sources.store import VersionedTable
from riftstats.streaming import refresh


def split_landings(spark, source_folder, table, target_folder, parts):
    """Copy a landed table into ``parts`` landing files, oldest landings first."""
    df = spark.read.parquet(f"{source_folder}/{table}.parquet")
    bounds = df.approxQuantile("row_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        piece = df
        if edges[i] is not None:
            piece = piece.filter(F.col("row_id") > edges[i])
        if edges[i + 1] is not None:
            piece = piece.filter(F.col("row_id") <= edges[i + 1])
        piece.coalesce(1).write.mode("append").parquet(f"{target_folder}/{table}.parquet")


def plain(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_incremental_refresh_equals_batch_refresh(spark, sf0001, scratch_dir):
    landing = f"{scratch_dir}/landing"
    split_landings(spark, sf0001, "player_rows", landing, 4)
    root = f"{scratch_dir}/stream"
    # One landing file per trigger, with a stop and restart between runs.
    refresh.incremental_refresh(spark, landing, root=root, max_files_per_trigger=1)
    first = refresh.incremental_refresh(spark, landing, root=root, max_files_per_trigger=1)
    batch = staging.player_stats_refresh(spark, sf0001)
    assert plain(first, R.PLAYER_KEYS) == plain(batch, R.PLAYER_KEYS)
    versions = VersionedTable(spark, root, "players_staging").versions()
    assert versions == [1, 2, 3, 4]


def test_champion_totals_stream(spark, sf0001, scratch_dir):
    landing = f"{scratch_dir}/landing"
    split_landings(spark, sf0001, "player_game_rows", landing, 3)
    got = refresh.streaming_champion_totals(spark, landing, root=f"{scratch_dir}/stream", max_files_per_trigger=1)
    rows = spark.read.parquet(f"{sf0001}/player_game_rows.parquet")
    key = ["game_url", "player_name", "champion"]
    ok = rows.dropna(subset=key + ["kills", "deaths", "assists"])
    first = ok.groupBy(*key).agg(F.min_by(F.struct("kills", "deaths", "assists"), F.struct("landed_at", "row_id")).alias("f"))
    want = first.groupBy("champion").agg(F.count("*").alias("lines"), F.sum("f.kills").alias("kills"),
                                         F.sum("f.deaths").alias("deaths"), F.sum("f.assists").alias("assists"))
    assert plain(got, got.columns) == plain(want, want.columns)


def test_player_csv_round_trip(spark, sf0001):
    got = exports.player_csv_export(spark, sf0001)
    want = staging.player_stats_refresh(spark, sf0001)
    assert plain(got, R.PLAYER_KEYS) == plain(want, R.PLAYER_KEYS)


def test_csv_keeps_spaces_quotes_and_nulls(spark, scratch_dir):
    # Made-up names with padding, a comma, a quote and a line break.
    rows = [(" padded ", 'say "hi", ok', None), ("line\nbreak", "", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    exports.write_csv(df, f"{scratch_dir}/csv")
    back = exports.read_csv(spark, f"{scratch_dir}/csv", df.schema)
    assert plain(back, ["a", "b", "c"]) == sorted(rows, key=repr)


def test_raw_snapshot_round_trip(spark, sf0001):
    back = {r.row_id: r.record for r in exports.raw_json_write(spark, sf0001).collect()}
    landed = spark.read.parquet(f"{sf0001}/player_rows.parquet")
    day = landed.agg(F.max(F.to_date("landed_at"))).first()[0]
    want = {r.row_id: r.record for r in landed.filter(F.to_date("landed_at") == F.lit(day)).collect()}
    assert set(back) == set(want)
    for row_id, text in want.items():
        assert json.loads(back[row_id]) == json.loads(text)
    # Writing the same day again leaves the same content.
    again = {r.row_id: r.record for r in exports.raw_json_write(spark, sf0001, str(day)).collect()}
    assert again == back


def test_versioned_table_publishes_last(spark, scratch_dir):
    table = VersionedTable(spark, scratch_dir, "t")
    assert not table.exists()
    table.publish(spark.range(3), 1)
    table.publish(spark.range(5), 2)
    assert table.versions() == [1, 2] and table.read().count() == 5 and table.read(1).count() == 3
