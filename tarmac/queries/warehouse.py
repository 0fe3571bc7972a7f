"""Queries over the warehouse table AIRPORT_DAILY_STATS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import quality, reports
from tarmac.queries import reference_sql as sql
from tarmac.queries.staging import loadable_batch, staged_text
from tarmac.queries.flights import raw_flights
from tarmac.sources.tables import read_table


def warehouse_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "warehouse_stats")


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(warehouse_table(spark, tables_dir))


def earliest_loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.earliest_rows(warehouse_table(spark, tables_dir), k=10)


def staged_vs_warehouse_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.staged_vs_warehouse_diff(loadable_batch(spark, tables_dir), warehouse_table(spark, tables_dir))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each table, repeats and unparseable rows included."""
    parts = [
        ("raw_flights", raw_flights(spark, tables_dir)),
        ("staged_stats", staged_text(spark, tables_dir)),
        ("warehouse_stats", warehouse_table(spark, tables_dir)),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in parts]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


# Reference SQL (DuckDB, tables as views under their names).
DUPLICATE_KEYS_SQL = (
    "SELECT airport, date, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_versions "
    "FROM (SELECT *, count(*) AS n FROM warehouse_stats GROUP BY ALL) AS v GROUP BY airport, date HAVING sum(n) > 1"
)

EARLIEST_LOADED_ROWS_SQL = (
    "SELECT * FROM warehouse_stats ORDER BY date NULLS FIRST, airport NULLS FIRST, total_flights NULLS FIRST, "
    "total_delays NULLS FIRST, total_cancellations NULLS FIRST, total_diversions NULLS FIRST, "
    "delay_percentage NULLS FIRST, cancellation_percentage NULLS FIRST, diversion_percentage NULLS FIRST LIMIT 10"
)

_SAME_ROW = " AND ".join(
    f"w.{c} IS NOT DISTINCT FROM b.{c}"
    for c in [
        "airport", "date", "total_flights", "total_delays", "total_cancellations", "total_diversions",
        "delay_percentage", "cancellation_percentage", "diversion_percentage",
    ]
)

STAGED_VS_WAREHOUSE_DIFF_SQL = (
    f"WITH b AS ({sql.LOADABLE_BATCH_SQL}), "
    "k AS (SELECT w.airport, w.date, count(*) AS rows, "
    f"count(*) FILTER (WHERE NOT ({_SAME_ROW})) AS n_diff "
    "FROM warehouse_stats AS w LEFT JOIN b ON w.airport = b.airport AND w.date = b.date GROUP BY 1, 2) "
    "SELECT coalesce(b.airport, k.airport) AS airport, coalesce(b.date, k.date) AS date, "
    "CASE WHEN k.airport IS NULL THEN 'insert' WHEN b.airport IS NULL THEN 'only_in_warehouse' "
    "WHEN k.n_diff = 0 THEN 'unchanged' ELSE 'update' END AS change, "
    "b.total_flights AS staged_total_flights, CAST(coalesce(k.rows, 0) AS BIGINT) AS warehouse_rows "
    "FROM b FULL JOIN k ON b.airport = k.airport AND b.date = k.date"
)

TABLE_ROW_COUNTS_SQL = (
    "SELECT 'raw_flights' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_flights "
    "UNION ALL SELECT 'staged_stats', CAST(count(*) AS BIGINT) FROM staged_stats "
    "UNION ALL SELECT 'warehouse_stats', CAST(count(*) AS BIGINT) FROM warehouse_stats"
)
