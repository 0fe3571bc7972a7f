"""Statistics over time: as-of snapshots, restatements, late arrivals and
rolling windows.  Arrival time is ``loaded_at``; flight time is
``FlightDate``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.flags import flag_is_set
from tarmac.functions.rates import percentage
from tarmac.operators.stats import airport_daily_stats


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))


def utc_cutoff(cutoff: datetime | str) -> Column:
    """An instant given as UTC wall-clock time ('2020-07-01 00:00:00' or a
    naive datetime), as a timestamp literal independent of the session time
    zone."""
    moment = datetime.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def arrived_by(flights: DataFrame, cutoff_utc: datetime | str) -> DataFrame:
    """Rows whose arrival (loaded_at) is at or before the cutoff, given as
    UTC wall-clock time.  The filter reaches the Parquet scan."""
    return flights.where(F.col("loaded_at") <= utc_cutoff(cutoff_utc))


def airport_daily_stats_as_of(flights: DataFrame, cutoff_utc: datetime | str) -> DataFrame:
    """Airport-day statistics as they stood at the cutoff."""
    return airport_daily_stats(arrived_by(flights, cutoff_utc))


def restated_airport_days(flights: DataFrame, cutoff_utc: datetime | str) -> DataFrame:
    """Airport-days whose counts changed because rows arrived after the
    cutoff.  One pass: every group counts its rows before the cutoff and in
    total side by side, so no join of two statistics is needed."""
    early = F.coalesce(F.col("loaded_at") <= utc_cutoff(cutoff_utc), F.lit(False))
    flags = {"delays": "DepDel15", "cancellations": "Cancelled", "diversions": "Diverted"}
    aggs = [F.count_if(early).alias("flights_before"), F.count(F.lit(1)).alias("flights_after")]
    for name, column in flags.items():
        is_set = flag_is_set(column)
        aggs += [F.count_if(early & is_set).alias(f"{name}_before"), F.count_if(is_set).alias(f"{name}_after")]
    grouped = flights.groupBy(F.col("Origin").alias("airport"), F.col("FlightDate").alias("date")).agg(*aggs)
    changed = F.lit(False)
    for name in ["flights"] + list(flags):
        changed = changed | (F.col(f"{name}_before") != F.col(f"{name}_after"))
    return grouped.where(changed)


def late_arriving_flights(flights: DataFrame, lag_days: int = 45) -> DataFrame:
    """Per origin airport and flight month: flights, flights that arrived more
    than ``lag_days`` after their flight day, and the largest lag in days."""
    lag = F.datediff(utc_day("loaded_at"), F.col("FlightDate"))
    return (
        flights.where(F.col("FlightDate").isNotNull())
        .groupBy(
            F.col("Origin").alias("airport"),
            F.year("FlightDate").alias("year"),
            F.month("FlightDate").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(lag > F.lit(lag_days)).alias("late_flights"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def rolling_delay_rate(flights: DataFrame, days: int = 7) -> DataFrame:
    """For each airport and flight day present, the delay share over the
    ``days`` calendar days ending that day.

    Flights are first reduced to one row per airport-day (map-side combined),
    so the window only orders a few hundred daily rows per airport, even for
    a hub airport holding a large share of all flights.
    """
    daily = (
        flights.where(F.col("FlightDate").isNotNull())
        .groupBy(F.col("Origin").alias("airport"), F.col("FlightDate").alias("date"))
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(flag_is_set("DepDel15")).alias("delays"))
    )
    span = Window.partitionBy("airport").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "airport",
        "date",
        F.sum("flights").over(span).alias("flights_7d"),
        F.sum("delays").over(span).alias("delays_7d"),
    ).withColumn("delay_percentage_7d", percentage("delays_7d", "flights_7d"))
