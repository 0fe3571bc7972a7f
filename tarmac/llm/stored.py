"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tarmac.workspace import new_run_dir, shared_work_dir

BROADCAST_ROWS = 500_000


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written as Parquet to a new shared folder and read back, so later
    steps neither repeat the work nor depend on the executors that did it."""
    spark = rows.sparkSession
    path = new_run_dir(shared_work_dir(spark), label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def small_side(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table marked for broadcast if its counted size allows it;
    otherwise Spark joins it by shuffling."""
    return F.broadcast(rows) if rows.count() <= most else rows
