"""Tables stored as Parquet under a common folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table.  Parquet keeps column pruning and filter pushdown, so
    callers select only what they use and the scan reads only that."""
    return spark.read.parquet(table_path(tables_dir, name))
