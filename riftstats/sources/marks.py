"""Marks: how far a growing table has been read.

Rows arrive in order of a time column.  A mark is the newest time read and the
number of rows that had it, as text that sorts in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The mark of a table that nothing was read from.
NOTHING = ("", 0)


def since(rows: DataFrame, column: str, mark: tuple[str, int]) -> DataFrame:
    """Rows that may be new: those from the mark's own time on."""
    return rows.where(F.col(column) >= F.lit(mark[0]).cast("timestamp_ntz")) if mark[0] else rows


def newest(rows: DataFrame, column: str) -> tuple[str, int]:
    """The mark of ``rows``, read from ``column`` alone."""
    time = rows.agg(F.date_format(F.max(column), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("time")).first().time
    return (time, rows.where(F.col(column) == F.lit(time).cast("timestamp_ntz")).count()) if time else NOTHING


def written(mark: tuple[str, int]) -> str:
    return "{}|{}".format(*mark)


def read(note: str) -> tuple[str, int]:
    time, count = note.split("|")
    return time, int(count)
