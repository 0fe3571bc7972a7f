"""Queries that write their result under the cluster's shared working
folder and return what they wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import model
from tarmac.operators.stats import airport_daily_stats
from tarmac.plans import quarantine, staging, transform
from tarmac.queries import reference_sql as sql
from tarmac.queries.flights import raw_flights
from tarmac.schemas import RAW_FLIGHT_COLUMNS
from tarmac.sources.staged_files import read_staged_csv
from tarmac.workspace import new_run_dir, shared_work_dir


def export_stats_single_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport-day statistics exported as one ordered CSV file, read back."""
    folder = new_run_dir(shared_work_dir(spark), "export")
    path = transform.export_single_csv(airport_daily_stats(raw_flights(spark, tables_dir)), folder)
    return transform.read_exported_csv(spark, path)


def staged_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics staged as a CSV folder with the plain CSV writer (twice to
    the same location, which keeps one copy) and read back with the staged
    schema.  The plain writer trims surrounding spaces of airport codes."""
    location = new_run_dir(shared_work_dir(spark), "staged")
    stats = airport_daily_stats(raw_flights(spark, tables_dir))
    transform.stage_statistics(stats, location, keep_surrounding_spaces=False)
    transform.stage_statistics(stats, location, keep_surrounding_spaces=False)
    return read_staged_csv(spark, staging.latest_complete_run(spark, location))


def validate_and_quarantine_raw_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows set aside by validation, with their reasons."""
    output = new_run_dir(shared_work_dir(spark), "validated")
    quarantine.validate_and_quarantine(raw_flights(spark, tables_dir), output)
    return quarantine.read_quarantined(spark, output).select(*RAW_FLIGHT_COLUMNS, "reasons")


def delay_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay model trained outside the test days, saved, reloaded and used
    to score the held-out days per airport-day."""
    path = new_run_dir(shared_work_dir(spark), "delay-model")
    flights = raw_flights(spark, tables_dir)
    model.train_delay_model(flights, path)
    return model.expected_delays_by_airport_day(model.load_delay_model(path), flights)


# Reference SQL (DuckDB, tables as views under their names).
EXPORT_STATS_SINGLE_CSV_SQL = sql.AIRPORT_DAILY_SQL

STAGED_CSV_ROUND_TRIP_SQL = (
    "SELECT CASE WHEN trim(airport) <> '' THEN trim(airport) END AS airport, date, "
    "CAST(total_flights AS INTEGER) AS total_flights, CAST(total_delays AS INTEGER) AS total_delays, "
    "CAST(total_cancellations AS INTEGER) AS total_cancellations, CAST(total_diversions AS INTEGER) AS total_diversions, "
    f"delay_percentage, cancellation_percentage, diversion_percentage FROM ({sql.AIRPORT_DAILY_SQL}) AS s"
)


def _recognised_sql(c: str) -> str:
    return (
        f"coalesce(trim({c}) IS NULL OR trim({c}) = '' OR lower(trim({c})) IN ('true', 'false') "
        f"OR TRY_CAST(trim({c}) AS DOUBLE) IN (0, 1), false)"
    )


VALIDATE_AND_QUARANTINE_RAW_FLIGHTS_SQL = (
    "SELECT * FROM (SELECT *, list_filter(["
    "CASE WHEN Origin IS NULL OR trim(Origin) = '' THEN 'missing_origin' END, "
    "CASE WHEN NOT (Origin IS NULL OR trim(Origin) = '') AND length(Origin) <> 3 THEN 'origin_not_three_characters' END, "
    "CASE WHEN FlightDate IS NULL THEN 'missing_date' END, "
    "CASE WHEN NOT (" + " AND ".join(_recognised_sql(c) for c in ["DepDel15", "ArrDel15", "Cancelled", "Diverted"])
    + ") THEN 'bad_flag' END], lambda x: x IS NOT NULL) AS reasons FROM raw_flights) AS v WHERE len(reasons) > 0"
)
