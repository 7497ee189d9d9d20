"""Sinks: raw JSON snapshots and CSV exports, each read back after writing.

Everything is written under the shared storage root (``sources.store``).
CSV files keep leading and trailing spaces, quote text that holds the
delimiter, a quote or a line break (quotes doubled), and write NULL as an
empty field.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riftstats.functions.text import UNSAFE_FILE_CHARS, sanitize_file_name
from riftstats.operators import extract as X
from riftstats.operators import records as R
from riftstats.plans import pages as PG
from riftstats.plans import staging as P
from riftstats.sources.store import VersionedFolder, place_folder, workspace
from riftstats.sources.tables import read_table

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}
VIEWER_PARTITION = "file_name"


def _exports(spark: SparkSession, folder: str) -> str:
    return f"{workspace(spark, folder)}/exports"


# ---------------------------------------------------------------------------
# Raw JSON snapshots


def write_raw_snapshot(records: DataFrame, path: str) -> None:
    """Replace the snapshot folder ``path`` with one JSON object per line per record.

    Each line is ``{"row_id": ..., "record": <the landed JSON value>}``; a
    record that is not JSON is kept as a JSON string.
    """
    value = F.try_parse_json("record")
    line = F.when(value.isNotNull(), F.to_json(F.struct("row_id", value.alias("record")))).otherwise(
        F.to_json(F.struct("row_id", "record")))
    records.select(line.alias("value")).write.text(path)


def read_raw_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """``row_id, record`` of a snapshot folder; ``record`` is the record's JSON text."""
    v = spark.read.text(path).select(F.try_parse_json("value").alias("v"))
    rec = F.try_variant_get("v", "$.record", "variant")
    text = F.when(F.schema_of_variant(rec) == "STRING", F.try_variant_get(rec, "$", "string")).otherwise(F.to_json(rec))
    return v.select(F.try_variant_get("v", "$.row_id", "bigint").alias("row_id"), text.alias("record"))


def raw_json_write(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Replace the raw snapshot of one landing day with that day's player records, and read it back.

    The day's folder holds the new snapshot alone; an earlier one moves out of
    the way, to ``replaced``.  A second copy is kept under ``copies``.  Without
    ``day`` the latest landing day is used.
    """
    rows = read_table(spark, folder, "player_rows", "row_id", "landed_at", "record")
    if day is None:
        latest = rows.agg(F.max(F.to_date("landed_at")).alias("d")).first()["d"]
        day = str(latest) if latest is not None else "1970-01-01"
    records = rows.filter(F.to_date("landed_at") == F.lit(day).cast("date")).select("row_id", "record")
    base, run = f"{workspace(spark, folder)}/raw", uuid.uuid4().hex
    snapshot = f"{base}/player_rows/day={day}"
    write_raw_snapshot(records, f"{base}/written/{run}")
    place_folder(spark, f"{base}/written/{run}", snapshot, f"{base}/replaced/{run}")
    write_raw_snapshot(read_raw_snapshot(spark, snapshot), f"{base}/written/{run}-copy")
    place_folder(spark, f"{base}/written/{run}-copy", f"{base}/copies/player_rows/day={day}", f"{base}/replaced/{run}-copy")
    return read_raw_snapshot(spark, snapshot)


# ---------------------------------------------------------------------------
# Player CSV export


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_OPTIONS).csv(path)


# Quoted empty fields read as this marker first, so they stay apart from NULLs.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV written by ``write_csv``: empty fields are NULL, quoted empty fields are ``""``."""
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK)
    df = (reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")).csv(path)
    return df.select(*[
        F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def player_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the staged player rows to one CSV data set with a header, read back with the staging schema."""
    staged = P.player_stats_refresh(spark, folder)
    target = VersionedFolder(spark, _exports(spark, folder), "players_csv")
    version = target.next_version()
    attempt = target.new_attempt(version)
    write_csv(staged.select(*R.PLAYER_KEYS), attempt)
    target.mark_published(version, attempt)
    return read_csv(spark, target.current_path(), R.PLAYER_SCHEMA)


# ---------------------------------------------------------------------------
# Viewer CSVs, one per tournament


def csv_line(values: Column) -> Column:
    """A list of texts as one CSV line: nulls are empty, and texts that need it are quoted."""
    def field(v: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when((v == "") | v.rlike('[",\\r\\n]'), quoted).otherwise(v), F.lit(""))
    return F.array_join(F.transform(values, field), ",")


def viewer_lines(cells: DataFrame) -> DataFrame:
    """``file_name, tournament, row_pos, value``: the CSV lines of every sheet, its header at row 0.

    A file's columns are ``Player`` and the labels of its own pages in page
    order, told apart by case.  ``cells`` has ``tournament, row_pos, label,
    value, label_pos``.
    """
    named = cells.withColumn(VIEWER_PARTITION, F.concat(sanitize_file_name(F.col("tournament")), F.lit(".csv")))
    first = named.groupBy(VIEWER_PARTITION, "label").agg(F.min(F.struct("label_pos", "label")).alias("at"))
    headers = first.groupBy(VIEWER_PARTITION).agg(F.transform(F.array_sort(F.collect_list("at")), lambda a: a["label"]).alias("labels"))
    rows = named.groupBy(VIEWER_PARTITION, "tournament", "row_pos").agg(F.map_from_entries(F.collect_list(F.struct("label", "value"))).alias("cells"))
    lines = rows.join(headers, VIEWER_PARTITION).select(
        VIEWER_PARTITION, "tournament", "row_pos", csv_line(F.transform("labels", lambda label: F.try_element_at("cells", label))).alias("value"))
    return lines.unionByName(headers.select(VIEWER_PARTITION, F.lit(None).cast("string").alias("tournament"), F.lit(0).alias("row_pos"), csv_line(F.col("labels")).alias("value")))


def tournament_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write one viewer CSV per tournament from its player list page, named by the sanitised name.

    Tournaments whose table has no player row get no file; tournaments
    whose names sanitise alike share a file.  Each export is a new version
    folder: Spark writes one part per file name, each part is renamed to
    ``<name>.csv`` inside the new folder, and the version is published last.
    Returns ``file_name, tournament, rows`` per file.
    """
    lines = P.publish(spark, folder, "viewer_lines", viewer_lines(X.header_cells(PG._tournament_grids(spark, folder))))
    target = VersionedFolder(spark, _exports(spark, folder), "viewer")
    version = target.next_version()
    base = target.new_attempt(version)
    dealt = lines.repartition(VIEWER_PARTITION).sortWithinPartitions(VIEWER_PARTITION, "row_pos", "tournament")
    dealt.select(VIEWER_PARTITION, "value").write.partitionBy(VIEWER_PARTITION).text(f"{base}/_parts")
    parts = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(f"{base}/_parts")
    for part in parts.select("path").toLocalIterator():
        name = _unescape_partition(part.path.rsplit("/", 2)[-2].removeprefix(f"{VIEWER_PARTITION}="))
        target.fs.move(part.path, f"{base}/{name}")
    target.mark_published(version, base)
    return lines.where("row_pos > 0").groupBy(VIEWER_PARTITION).agg(F.min("tournament").alias("tournament"), F.count("*").alias("rows"))


def _unescape_partition(name: str) -> str:
    """Undo the escaping Spark applies to partition folder names (``%XX``)."""
    return re.sub("%([0-9A-Fa-f]{2})", lambda m: chr(int(m[1], 16)), name)


def _viewer_files(spark: SparkSession, folder: str) -> str:
    """The folder of a new export."""
    tournament_csv_export(spark, folder)
    return VersionedFolder(spark, _exports(spark, folder), "viewer").current_path()


def stored_tournaments(spark: SparkSession, files: str) -> DataFrame:
    """``tournament`` for every CSV file in the folder ``files``; only the listing is read."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(files)
    return listed.select(F.replace(F.element_at(F.split("path", "/"), -1), F.lit(".csv"), F.lit("")).alias("tournament"))


def tournament_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Tournaments that have a viewer CSV, from the stored file names (``.csv`` removed everywhere)."""
    return stored_tournaments(spark, _viewer_files(spark, folder))


def tournament_players(spark: SparkSession, folder: str, tournament: str | None = None) -> DataFrame:
    """One tournament's viewer sheet with the types its file suggests; missing texts are empty.

    Missing numbers are null.  Without ``tournament`` the first one by name is
    read; an unknown one is an error.
    """
    files = _viewer_files(spark, folder)
    if tournament is None:
        tournament = stored_tournaments(spark, files).agg(F.min("tournament")).first()[0] or ""
    name = tournament.translate({ord(c): "_" for c in UNSAFE_FILE_CHARS}) + ".csv"
    sheet = read_csv(spark, files + "/" + re.sub(r"([\[\]{}])", r"\\\1", name))
    return sheet.na.fill("")
