"""Queries over the staged airport-day batch (nine text columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.staged_text import parse_staged_text
from tarmac.operators import quality
from tarmac.queries import reference_sql as sql
from tarmac.sources.staged_files import read_staged_strict
from tarmac.sources.tables import read_table


def staged_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_stats")


def staged_stats_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permissive typed read: bad fields become NULL, every row is kept."""
    return parse_staged_text(staged_text(spark, tables_dir))


def staged_stats_strict_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict typed read: fails naming the first field that does not parse."""
    return read_staged_strict(staged_text(spark, tables_dir))


def conform_warehouse_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conform_to_warehouse(staged_stats_typed_read(spark, tables_dir))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_violations(staged_stats_typed_read(spark, tables_dir))


def staged_stats_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.consistency_problems(staged_stats_typed_read(spark, tables_dir))


def loadable_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows that satisfy the key constraints, in warehouse types."""
    loadable, _ = quality.split_loadable(staged_stats_typed_read(spark, tables_dir))
    return loadable


# Reference SQL (DuckDB, tables as views under their names).
STAGED_STATS_TYPED_READ_SQL = sql.STAGED_TYPED_SQL

CONFORM_WAREHOUSE_TYPES_SQL = (
    "SELECT airport, date, total_flights, total_delays, total_cancellations, total_diversions, "
    "TRY_CAST(round(delay_percentage, 2) AS DECIMAL(5,2)) AS delay_percentage, "
    "TRY_CAST(round(cancellation_percentage, 2) AS DECIMAL(5,2)) AS cancellation_percentage, "
    "TRY_CAST(round(diversion_percentage, 2) AS DECIMAL(5,2)) AS diversion_percentage "
    f"FROM ({sql.STAGED_TYPED_SQL}) AS t"
)

KEY_VIOLATIONS_SQL = (
    "SELECT * FROM (SELECT *, list_filter([CASE WHEN airport IS NULL THEN 'null_airport' END, "
    "CASE WHEN date IS NULL THEN 'null_date' END, CASE WHEN length(airport) > 3 THEN 'airport_too_long' END], "
    f"lambda x: x IS NOT NULL) AS reasons FROM ({sql.STAGED_TYPED_SQL}) AS t) AS v WHERE len(reasons) > 0"
)

_MISMATCH = " OR ".join(
    f"coalesce({cnt} IS NOT NULL AND total_flights IS NOT NULL AND total_flights >= 1 AND {pct} <> round({cnt} / total_flights * 100, 2), false)"
    for pct, cnt in [
        ("delay_percentage", "total_delays"),
        ("cancellation_percentage", "total_cancellations"),
        ("diversion_percentage", "total_diversions"),
    ]
)

STAGED_STATS_CONSISTENCY_SQL = (
    "SELECT * FROM (SELECT *, list_filter(["
    "CASE WHEN total_flights IS NULL OR total_delays IS NULL OR total_cancellations IS NULL OR total_diversions IS NULL "
    "THEN 'missing_count' END, "
    "CASE WHEN total_flights < 1 THEN 'bad_total' END, "
    "CASE WHEN coalesce(total_delays < 0 OR total_delays > total_flights, false) "
    "OR coalesce(total_cancellations < 0 OR total_cancellations > total_flights, false) "
    "OR coalesce(total_diversions < 0 OR total_diversions > total_flights, false) THEN 'count_out_of_range' END, "
    "CASE WHEN delay_percentage IS NULL OR cancellation_percentage IS NULL OR diversion_percentage IS NULL "
    "THEN 'missing_percentage' END, "
    f"CASE WHEN {_MISMATCH} THEN 'percentage_mismatch' END], lambda x: x IS NOT NULL) AS problems "
    f"FROM ({sql.STAGED_TYPED_SQL}) AS t) AS v WHERE len(problems) > 0"
)
