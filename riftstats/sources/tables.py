"""Reading the landed tables.

Every table is one Parquet data set named ``<name>.parquet`` inside a folder.
Callers select only the columns they need so that the scan reads nothing more
(the plan shows the pruned ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``folder``, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether ``folder`` holds table ``name``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))
