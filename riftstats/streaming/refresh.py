"""Restartable Structured Streaming refreshes.

Landed tables are read as file streams: every new Parquet file under the
landing folder is a new piece of input.  Spark's stateful aggregation keeps one
merged row per key in a state store on the executors' disks, and each
micro-batch gives the keys that it changed:

* they are written as version ``batch_id + 1`` of a table whose versions hold
  only changes, and published last, so a reader never sees a half-applied batch;
* the stream's checkpoint holds the state and which files were consumed, so a
  restart resumes after the last applied batch;
* a retried batch finds its version published and writes nothing.

Merges are order-independent (see ``operators.merge``), so the result does
not depend on how the input is cut into batches or where a stop falls, and the
merge of all changes is the current table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftstats.operators import records as R
from riftstats.operators import staging as S
from riftstats.operators.merge import FIRST_SEQ, combine_states, merge_by_key, seq_of
from riftstats.sources.store import VersionedTable, workspace
from riftstats.sources.tables import read_table

DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# De-duplication state is kept for keys first seen at most this long before
# the latest landing; a copy landing later than that would count again.
DEDUP_RETENTION_DAYS = 400


def landed_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed table ``table`` under ``folder``, with the table's schema.

    The source accepts the single-file layout (``<table>.parquet``) and a
    folder of landing files (``<table>.parquet/part-*.parquet``).
    """
    schema = read_table(spark, folder, table).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(fs_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _state_before(table: VersionedTable, version: int) -> DataFrame | None:
    earlier = [v for v in table.versions() if v < version]
    return table.read(earlier[-1]) if earlier else None


def run_stream(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``apply`` on every available micro-batch, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session of the same application whose streams keep their state on disk instead of in memory."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    return session


def publish_changes(merged: DataFrame, target: VersionedTable, checkpoint: str) -> None:
    """Publish the keys that each available micro-batch changes in the streaming aggregation ``merged``, then stop."""
    query = (merged.writeStream.outputMode("update")
             .foreachBatch(lambda changed, batch_id: None if target.publish(changed, batch_id + 1) else None)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Player season lines


def incremental_refresh(spark: SparkSession, folder: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply newly landed player records as a restartable stream into the player staging table.

    After the whole table is consumed the staging table equals a full
    refresh over all records; re-running with nothing new changes nothing.
    """
    root = root or f"{workspace(spark, folder)}/streams/player_lines"
    target = VersionedTable(spark, root, "players_staging")
    stream = landed_stream(stateful_session(spark), folder, "player_rows", max_files_per_trigger).select("row_id", "landed_at", "record")
    publish_changes(S.merge_players(R.type_player_records(stream)), target, f"{root}/_checkpoint")
    if not target.exists():
        return spark.createDataFrame([], R.PLAYER_SCHEMA)
    return combine_states([target.read_all()], R.PLAYER_KEY, R.PLAYER_UPDATED, R.PLAYER_FROZEN).select(*R.PLAYER_KEYS)


# ---------------------------------------------------------------------------
# Champion totals from first arrivals


KEY = ["game_url", "player_name", "champion"]
COUNTS = ["kills", "deaths", "assists"]


def _first_arrivals(batch: DataFrame) -> DataFrame:
    ok = batch
    for c in KEY + COUNTS:
        ok = ok.filter(F.col(c).isNotNull())
    return merge_by_key(ok, KEY, [], COUNTS, seq_of("landed_at", "row_id"))


def champion_totals_batch(batch: DataFrame, batch_id: int, seen: VersionedTable, totals: VersionedTable) -> None:
    """Fold one batch into the first-arrival state and the per-champion totals.

    A key's contribution is added when it first arrives; if an earlier
    arrival of a known key turns up (a late file), the old contribution is
    swapped for the new one.  Keys first seen more than the retention window
    before the latest landing are dropped from the state.
    """
    version = batch_id + 1
    spark = batch.sparkSession
    before = _state_before(seen, version)
    first = _first_arrivals(batch)
    if before is None:
        before = spark.createDataFrame([], first.schema)
    old = before.select(*KEY, *[F.col(c).alias(f"_old_{c}") for c in COUNTS], F.col(FIRST_SEQ).alias("_old_seq"))
    j = first.join(old, KEY, "left")
    new_key = F.col("_old_seq").isNull()
    earlier = ~new_key & (F.col(FIRST_SEQ) < F.col("_old_seq"))
    delta = j.filter(new_key | earlier).select(
        "champion",
        F.when(new_key, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("lines"),
        *[(F.col(c) - F.coalesce(F.col(f"_old_{c}"), F.lit(0))).cast("long").alias(c) for c in COUNTS],
    )
    previous_totals = _state_before(totals, version)
    if previous_totals is not None:
        delta = previous_totals.unionByName(delta)
    new_totals = delta.groupBy("champion").agg(
        F.sum("lines").alias("lines"), *[F.sum(c).alias(c) for c in COUNTS])

    merged = combine_states([before, first], KEY, [], COUNTS)
    # One row: the latest landing seen; it joins on a constant key.
    horizon = merged.agg(F.max(F.col("_last_seq.landed_at")).alias("_latest")).withColumn("_k", F.lit(0))
    kept = merged.withColumn("_k", F.lit(0)).join(F.broadcast(horizon), "_k").filter(
        F.col(f"{FIRST_SEQ}.landed_at") >= F.col("_latest") - F.expr(f"INTERVAL {DEDUP_RETENTION_DAYS} DAYS")
    ).drop("_latest", "_k")
    seen.publish(kept, version)
    totals.publish(new_totals, version)


def streaming_champion_totals(spark: SparkSession, folder: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-champion line counts and K/D/A totals of first arrivals, as a restartable stream."""
    root = root or f"{workspace(spark, folder)}/streams/champion_totals"
    seen = VersionedTable(spark, root, "first_arrivals")
    totals = VersionedTable(spark, root, "champion_totals")
    stream = landed_stream(spark, folder, "player_game_rows", max_files_per_trigger).select(
        "row_id", "landed_at", *KEY, *COUNTS)
    run_stream(stream, lambda df, i: champion_totals_batch(df, i, seen, totals), f"{root}/_checkpoint")
    if not totals.exists():
        return spark.createDataFrame([], "champion string, lines long, kills long, deaths long, assists long")
    return totals.read().select("champion", "lines", *COUNTS)
