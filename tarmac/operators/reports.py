"""Ranked and limited views of statistics tables (top-k reports)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` plans as a top-k (each task keeps its best k, one
    task merges them), so only k rows per task cross the network; the rank
    window then runs over those k rows alone.
    """
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).alias("rank")
    return top.select(rank, *columns)


def latest_airport_days(stats: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("date").desc_nulls_last(), F.col("airport").asc_nulls_first()]
    return ranked_top(stats, order, k, stats.columns)


def top_delay_airport_days(stats: DataFrame, k: int = 20, min_flights: int = 50) -> DataFrame:
    order = [
        F.col("delay_percentage").desc_nulls_last(),
        F.col("total_flights").desc(),
        F.col("date").desc_nulls_last(),
        F.col("airport").asc_nulls_first(),
    ]
    enough = stats.where(F.col("total_flights") >= F.lit(min_flights))
    return ranked_top(enough, order, k, ["airport", "date", "total_flights", "total_delays", "delay_percentage"])


def earliest_rows(table: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` rows by date, then airport, ascending; remaining columns
    break ties so the choice is repeatable."""
    order = [F.col(c).asc_nulls_first() for c in ["date", "airport"] + [c for c in table.columns if c not in ("date", "airport")]]
    return table.orderBy(*order).limit(k)
