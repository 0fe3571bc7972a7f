"""Flag counts and rates by key - the core operator of the package.

Every statistic here is one ``groupBy(keys).agg(count, count_if...)``
followed by a projection of rates.  Spark runs it as a partial aggregate on
each scan task, one shuffle of the (small) partial results, and a final
aggregate, so a hot key such as a hub airport is combined map-side before
the shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.flags import flag_is_set
from tarmac.functions.rates import percentage


@dataclass(frozen=True)
class FlagMeasure:
    """One counted flag: output count column, output rate column and the
    raw column holding the flag text."""

    count_name: str
    rate_name: str
    source_column: str


DEPARTURE_MEASURES = (
    FlagMeasure("total_delays", "delay_percentage", "DepDel15"),
    FlagMeasure("total_cancellations", "cancellation_percentage", "Cancelled"),
    FlagMeasure("total_diversions", "diversion_percentage", "Diverted"),
)

ARRIVAL_MEASURES = (
    FlagMeasure("total_arrival_delays", "arrival_delay_percentage", "ArrDel15"),
    FlagMeasure("total_cancellations", "cancellation_percentage", "Cancelled"),
    FlagMeasure("total_diversions", "diversion_percentage", "Diverted"),
)


def flag_counts_and_rates(
    flights: DataFrame,
    keys: dict[str, Column],
    measures: tuple[FlagMeasure, ...] = DEPARTURE_MEASURES,
    extra_aggs: dict[str, Column] | None = None,
    extra_first: bool = True,
) -> DataFrame:
    """Group flights by ``keys`` (output name -> expression) and return per
    group ``total_flights``, one count per measure and one rate per measure.

    NULL keys form their own groups.  Counts are never NULL, and the rates
    divide by ``total_flights`` (cancelled flights included).
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("total_flights")]
    aggs += [F.count_if(flag_is_set(m.source_column)).alias(m.count_name) for m in measures]
    extras = [e.alias(n) for n, e in (extra_aggs or {}).items()]
    grouped = flights.groupBy(*[e.alias(n) for n, e in keys.items()]).agg(*(aggs + extras))
    rates = [percentage(m.count_name, "total_flights").alias(m.rate_name) for m in measures]
    extra_names = list((extra_aggs or {}).keys())
    lead = list(keys) + (extra_names if extra_first else [])
    tail = [] if extra_first else extra_names
    counts = ["total_flights"] + [m.count_name for m in measures]
    return grouped.select(*lead, *counts, *rates, *tail)


def airport_daily_stats(flights: DataFrame) -> DataFrame:
    """Per origin airport and flight day: flights, delayed, cancelled and
    diverted flights and their shares in percent.  Origin and FlightDate are
    taken as they are; a missing value forms its own group."""
    return flag_counts_and_rates(flights, {"airport": F.col("Origin"), "date": F.col("FlightDate")})


def order_recent_first(stats: DataFrame) -> DataFrame:
    """Newest date first (missing dates last), then airport ascending
    (missing airport first)."""
    return stats.orderBy(F.col("date").desc_nulls_last(), F.col("airport").asc_nulls_first())


def airport_monthly_stats(flights: DataFrame) -> DataFrame:
    return flag_counts_and_rates(
        flights,
        {"airport": F.col("Origin"), "year": F.year("FlightDate"), "month": F.month("FlightDate")},
    )


def airport_yearly_stats(flights: DataFrame) -> DataFrame:
    return flag_counts_and_rates(flights, {"airport": F.col("Origin"), "year": F.year("FlightDate")})


def airport_weekday_stats(flights: DataFrame) -> DataFrame:
    """ISO day of week: 1 = Monday ... 7 = Sunday."""
    iso_weekday = ((F.dayofweek("FlightDate") + F.lit(5)) % F.lit(7)) + F.lit(1)
    return flag_counts_and_rates(flights, {"airport": F.col("Origin"), "weekday": iso_weekday})


def airport_hourly_delay_profile(flights: DataFrame) -> DataFrame:
    """Per origin airport and scheduled departure hour (0-23, from CRSDepTime
    hhmm; NULL when missing): flights and shares delayed, cancelled and
    diverted.  Shows how delays build up over the day."""
    hour = F.floor(F.col("CRSDepTime") / F.lit(100)).cast("int")
    return flag_counts_and_rates(flights, {"airport": F.col("Origin"), "dep_hour": hour})


def carrier_monthly_stats(flights: DataFrame) -> DataFrame:
    """Per operating carrier, year and month of the flight day."""
    return flag_counts_and_rates(
        flights,
        {"carrier": F.col("Carrier"), "year": F.year("FlightDate"), "month": F.month("FlightDate")},
    )


def carrier_daily_stats(flights: DataFrame) -> DataFrame:
    return flag_counts_and_rates(flights, {"carrier": F.col("Carrier"), "date": F.col("FlightDate")})


def route_stats(flights: DataFrame) -> DataFrame:
    return flag_counts_and_rates(flights, {"origin": F.col("Origin"), "dest": F.col("Dest")})


def arrival_airport_daily_stats(flights: DataFrame) -> DataFrame:
    return flag_counts_and_rates(
        flights, {"airport": F.col("Dest"), "date": F.col("FlightDate")}, measures=ARRIVAL_MEASURES
    )


def _rates(df: DataFrame, measures=DEPARTURE_MEASURES) -> DataFrame:
    return df.withColumns({m.rate_name: percentage(m.count_name, "total_flights") for m in measures})


def rollup_daily_stats(daily: DataFrame, keys: list[str], distinct_counts: dict[str, str]) -> DataFrame:
    """Roll airport-day counts up to coarser keys, adding the number of
    distinct non-NULL values of a daily key column (``name -> column``).

    Working from airport-day rows keeps distinct counts exact without a
    second pass over the raw flights: the daily grouping already made each
    (airport, date) pair unique.
    """
    counts = ["total_flights"] + [m.count_name for m in DEPARTURE_MEASURES]
    aggs = [F.count(F.col(src)).alias(name) for name, src in distinct_counts.items()]
    aggs += [F.sum(c).alias(c) for c in counts]
    return _rates(daily.groupBy(*keys).agg(*aggs))


def national_daily_stats(flights: DataFrame) -> DataFrame:
    """Per flight day across all airports; ``airports`` counts distinct
    non-NULL origin codes that day."""
    return rollup_daily_stats(airport_daily_stats(flights), ["date"], {"airports": "airport"})


def airport_overall_stats(flights: DataFrame) -> DataFrame:
    """Per origin airport over the whole period; ``days`` counts distinct
    non-NULL flight days.  Rates are ratios of sums, not means of daily
    rates."""
    return rollup_daily_stats(airport_daily_stats(flights), ["airport"], {"days": "date"})


def delay_vs_expected(flights: DataFrame) -> DataFrame:
    """Per origin airport: its delayed flights against those to expect from the
    carriers and departure hours it serves.

    A flight's expected delay is the share of delayed flights among all flights of its
    carrier and scheduled hour, anywhere.  Above 1, ``delay_ratio`` means more delays than
    that mix explains.  Flights are counted by airport, carrier and hour before anything
    else, so the rest works on a table that doesn't grow with them."""
    hour = F.floor(F.col("CRSDepTime") / 100)
    mix = flights.groupBy("Origin", "Carrier", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"), F.count_if(flag_is_set("DepDel15")).alias("delayed"))
    everywhere = Window.partitionBy("Carrier", "hour")
    share = F.sum("delayed").over(everywhere) / F.sum("n").over(everywhere)
    totals = mix.withColumn("expected", F.col("n") * share).groupBy(F.col("Origin").alias("airport")).agg(
        F.sum("n").alias("total_flights"), F.sum("delayed").alias("total_delays"), F.sum("expected").alias("expected_delays")
    )
    return totals.withColumn("delay_ratio", F.try_divide("total_delays", "expected_delays"))
