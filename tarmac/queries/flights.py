"""Queries over the raw flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.flags import flag_is_set
from tarmac.operators import estimates, history, profiling, reports, rotations, stats
from tarmac.queries import reference_sql as sql
from tarmac.schemas import STAT_INPUT_COLUMNS
from tarmac.sources.tables import read_table


def raw_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw flight records table."""
    return read_table(spark, tables_dir, "raw_flights")


def airport_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport and flight day: flights, delayed, cancelled and diverted flights and their shares."""
    return stats.airport_daily_stats(raw_flights(spark, tables_dir))


def flight_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight with reliable delayed/cancelled/diverted booleans."""
    return raw_flights(spark, tables_dir).select(
        "FlightDate",
        "Origin",
        "Carrier",
        "FlightNumber",
        "src_file",
        flag_is_set("DepDel15").alias("delayed"),
        flag_is_set("Cancelled").alias("cancelled"),
        flag_is_set("Diverted").alias("diverted"),
    )


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A few input rows, limited to the five columns the statistics use."""
    return raw_flights(spark, tables_dir).select(*STAT_INPUT_COLUMNS).limit(n)


def airport_day_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of airport-day groups (missing keys included) and of flights,
    from one pass: the flight count is the sum of the group sizes."""
    groups = raw_flights(spark, tables_dir).groupBy("Origin", "FlightDate").agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.count(F.lit(1)).alias("airport_days"), F.sum("n").cast("bigint").alias("flights"))


def airport_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport, year and month: flights and shares delayed, cancelled and diverted."""
    return stats.airport_monthly_stats(raw_flights(spark, tables_dir))


def airport_yearly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport and year: flights and shares delayed, cancelled and diverted."""
    return stats.airport_yearly_stats(raw_flights(spark, tables_dir))


def airport_weekday_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport and ISO day of week: flights and shares delayed, cancelled and diverted."""
    return stats.airport_weekday_stats(raw_flights(spark, tables_dir))


def carrier_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and flight day: flights and shares delayed, cancelled and diverted."""
    return stats.carrier_daily_stats(raw_flights(spark, tables_dir))


def airport_hourly_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport and scheduled departure hour: flights and shares delayed, cancelled and diverted."""
    return stats.airport_hourly_delay_profile(raw_flights(spark, tables_dir))


def carrier_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier, year and month: flights and shares delayed, cancelled and diverted."""
    return stats.carrier_monthly_stats(raw_flights(spark, tables_dir))


def route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route (origin, destination) over all days: flights and shares delayed, cancelled and diverted."""
    return stats.route_stats(raw_flights(spark, tables_dir))


def arrival_airport_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination airport and day: arriving flights and shares arriving late, cancelled and diverted."""
    return stats.arrival_airport_daily_stats(raw_flights(spark, tables_dir))


def national_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight day across all airports, with the number of distinct origin airports."""
    return stats.national_daily_stats(raw_flights(spark, tables_dir))


def airport_overall_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport over the whole period, with the number of days served."""
    return stats.airport_overall_stats(raw_flights(spark, tables_dir))


def transform_totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-transform audit: input rows and set flags counted straight from
    the raw rows, next to the sums of the airport-day statistics.

    Both sides are unioned into one stream of partial counts and summed by a
    single global aggregate, so the check needs no join.
    """
    flights = raw_flights(spark, tables_dir)
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    as_count = lambda c: flag_is_set(c).cast("bigint")
    names = ["flights", "delays", "cancellations", "diversions"]
    inputs = flights.select(
        *[e.alias(f"input_{n}") for n, e in zip(names, [one, as_count("DepDel15"), as_count("Cancelled"), as_count("Diverted")])],
        *[zero.alias(f"stats_{n}") for n in names],
        zero.alias("groups"),
    )
    daily = stats.airport_daily_stats(flights)
    sums = daily.select(
        *[zero.alias(f"input_{n}") for n in names],
        *[F.col(c).alias(f"stats_{n}") for n, c in zip(names, ["total_flights", "total_delays", "total_cancellations", "total_diversions"])],
        one.alias("groups"),
    )
    total = inputs.unionByName(sums).agg(*[F.sum(c).alias(c) for c in inputs.columns])
    ok = (
        (F.col("input_flights") == F.col("stats_flights"))
        & (F.col("input_delays") == F.col("stats_delays"))
        & (F.col("input_cancellations") == F.col("stats_cancellations"))
        & (F.col("input_diversions") == F.col("stats_diversions"))
    )
    return total.select(
        F.col("input_flights").alias("input_rows"),
        "stats_flights",
        "input_delays",
        "stats_delays",
        "input_cancellations",
        "stats_cancellations",
        "input_diversions",
        "stats_diversions",
        F.col("groups").alias("airport_days"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("mismatch")).alias("status"),
    )


def latest_airport_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most recent airport-day rows, newest date first, then airport, ranked."""
    return reports.latest_airport_days(airport_daily_stats(spark, tables_dir), k=20)


def top_delay_airport_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 airport-days with the highest delay share among those with at least 50 flights."""
    return reports.top_delay_airport_days(airport_daily_stats(spark, tables_dir), k=20, min_flights=50)


def airport_rolling_7day_delay_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport and flight day, the delay share over the seven days ending that day."""
    return history.rolling_delay_rate(raw_flights(spark, tables_dir), days=7)


# Cutoff of the as-of and restatement queries (UTC).
AS_OF_CUTOFF_UTC = "2020-07-01 00:00:00"


def airport_daily_stats_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport-day statistics from the rows that had arrived by the cutoff."""
    return history.airport_daily_stats_as_of(raw_flights(spark, tables_dir), AS_OF_CUTOFF_UTC)


def restated_airport_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport-days whose counts changed through rows that arrived after the cutoff."""
    return history.restated_airport_days(raw_flights(spark, tables_dir), AS_OF_CUTOFF_UTC)


def late_arriving_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport and flight month: flights arriving more than 45 days after their day."""
    return history.late_arriving_flights(raw_flights(spark, tables_dir), lag_days=45)


def knock_on_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport: late departures after the aircraft's previous flight came late, and after it did not."""
    return rotations.knock_on_delays(raw_flights(spark, tables_dir))


def airport_delay_vs_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport: delays against those its mix of carriers and departure hours explains."""
    return stats.delay_vs_expected(raw_flights(spark, tables_dir))


def flag_encoding_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw text of each flag column, its rows, files and whether it counts as set."""
    return profiling.flag_encoding_profile(raw_flights(spark, tables_dir))


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows delivered two or more times, identical in every column, with their copies."""
    return profiling.duplicate_raw_rows(raw_flights(spark, tables_dir))


def origin_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin codes written in several ways (case, surrounding spaces) that split one airport."""
    return profiling.origin_code_variants(raw_flights(spark, tables_dir))


def flight_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, distinct rows, flight-date span, missing dates and arrival span."""
    return profiling.flight_file_audit(raw_flights(spark, tables_dir))


def approx_airport_day_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of airport-day groups (HyperLogLog, within a few percent)."""
    return estimates.approx_airport_day_count(raw_flights(spark, tables_dir))


def approx_delay_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport: days and approximate median and 90th percentile of the daily delay share."""
    return estimates.approx_delay_rate_quantiles(raw_flights(spark, tables_dir))


def sampled_national_delay_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's national delay share estimated from a one-percent Bernoulli sample."""
    return estimates.sampled_national_delay_rate(raw_flights(spark, tables_dir), fraction=0.01)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# queries above return.
AIRPORT_DAILY_STATS_SQL = sql.AIRPORT_DAILY_SQL

FLIGHT_INDICATORS_SQL = (
    "SELECT FlightDate, Origin, Carrier, FlightNumber, src_file, "
    f"{sql.flag_set_sql('DepDel15')} AS delayed, {sql.flag_set_sql('Cancelled')} AS cancelled, "
    f"{sql.flag_set_sql('Diverted')} AS diverted FROM raw_flights"
)

AIRPORT_DAY_COUNT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS airport_days, CAST(sum(n) AS BIGINT) AS flights "
    "FROM (SELECT Origin, FlightDate, count(*) AS n FROM raw_flights GROUP BY ALL)"
)

AIRPORT_MONTHLY_STATS_SQL = sql.stats_sql(
    [("Origin", "airport"), ("CAST(year(FlightDate) AS INTEGER)", "year"), ("CAST(month(FlightDate) AS INTEGER)", "month")]
)
AIRPORT_YEARLY_STATS_SQL = sql.stats_sql([("Origin", "airport"), ("CAST(year(FlightDate) AS INTEGER)", "year")])
AIRPORT_WEEKDAY_STATS_SQL = sql.stats_sql([("Origin", "airport"), ("CAST(isodow(FlightDate) AS INTEGER)", "weekday")])
CARRIER_DAILY_STATS_SQL = sql.stats_sql([("Carrier", "carrier"), ("FlightDate", "date")])
ROUTE_STATS_SQL = sql.stats_sql([("Origin", "origin"), ("Dest", "dest")])
AIRPORT_HOURLY_DELAY_PROFILE_SQL = sql.stats_sql(
    [("Origin", "airport"), ("CAST(floor(CRSDepTime / 100) AS INTEGER)", "dep_hour")]
)
CARRIER_MONTHLY_STATS_SQL = sql.stats_sql(
    [("Carrier", "carrier"), ("CAST(year(FlightDate) AS INTEGER)", "year"), ("CAST(month(FlightDate) AS INTEGER)", "month")]
)
ARRIVAL_AIRPORT_DAILY_STATS_SQL = sql.stats_sql([("Dest", "airport"), ("FlightDate", "date")], measures=sql.ARRIVAL)

NATIONAL_DAILY_STATS_SQL = (
    "SELECT date, CAST(count(airport) AS BIGINT) AS airports, CAST(sum(total_flights) AS BIGINT) AS total_flights, "
    "CAST(sum(total_delays) AS BIGINT) AS total_delays, CAST(sum(total_cancellations) AS BIGINT) AS total_cancellations, "
    "CAST(sum(total_diversions) AS BIGINT) AS total_diversions, "
    "round(sum(total_delays) / sum(total_flights) * 100, 2) AS delay_percentage, "
    "round(sum(total_cancellations) / sum(total_flights) * 100, 2) AS cancellation_percentage, "
    "round(sum(total_diversions) / sum(total_flights) * 100, 2) AS diversion_percentage "
    f"FROM ({sql.AIRPORT_DAILY_SQL}) AS d GROUP BY date"
)

AIRPORT_OVERALL_STATS_SQL = (
    "SELECT airport, CAST(count(date) AS BIGINT) AS days, CAST(sum(total_flights) AS BIGINT) AS total_flights, "
    "CAST(sum(total_delays) AS BIGINT) AS total_delays, CAST(sum(total_cancellations) AS BIGINT) AS total_cancellations, "
    "CAST(sum(total_diversions) AS BIGINT) AS total_diversions, "
    "round(sum(total_delays) / sum(total_flights) * 100, 2) AS delay_percentage, "
    "round(sum(total_cancellations) / sum(total_flights) * 100, 2) AS cancellation_percentage, "
    "round(sum(total_diversions) / sum(total_flights) * 100, 2) AS diversion_percentage "
    f"FROM ({sql.AIRPORT_DAILY_SQL}) AS d GROUP BY airport"
)

TRANSFORM_TOTALS_RECONCILIATION_SQL = (
    "SELECT i.input_rows, s.stats_flights, i.input_delays, s.stats_delays, i.input_cancellations, "
    "s.stats_cancellations, i.input_diversions, s.stats_diversions, s.airport_days, "
    "CASE WHEN i.input_rows = s.stats_flights AND i.input_delays = s.stats_delays "
    "AND i.input_cancellations = s.stats_cancellations AND i.input_diversions = s.stats_diversions "
    "THEN 'ok' ELSE 'mismatch' END AS status FROM "
    "(SELECT CAST(count(*) AS BIGINT) AS input_rows, "
    f"CAST(count(*) FILTER (WHERE {sql.flag_set_sql('DepDel15')}) AS BIGINT) AS input_delays, "
    f"CAST(count(*) FILTER (WHERE {sql.flag_set_sql('Cancelled')}) AS BIGINT) AS input_cancellations, "
    f"CAST(count(*) FILTER (WHERE {sql.flag_set_sql('Diverted')}) AS BIGINT) AS input_diversions FROM raw_flights) AS i, "
    "(SELECT CAST(sum(total_flights) AS BIGINT) AS stats_flights, CAST(sum(total_delays) AS BIGINT) AS stats_delays, "
    "CAST(sum(total_cancellations) AS BIGINT) AS stats_cancellations, CAST(sum(total_diversions) AS BIGINT) AS stats_diversions, "
    f"CAST(count(*) AS BIGINT) AS airport_days FROM ({sql.AIRPORT_DAILY_SQL}) AS d) AS s"
)

LATEST_AIRPORT_DAYS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS LAST, airport ASC NULLS FIRST) AS INTEGER) AS rank, * "
    f"FROM ({sql.AIRPORT_DAILY_SQL}) AS d ORDER BY date DESC NULLS LAST, airport ASC NULLS FIRST LIMIT 20"
)

TOP_DELAY_AIRPORT_DAYS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY delay_percentage DESC NULLS LAST, total_flights DESC, "
    "date DESC NULLS LAST, airport ASC NULLS FIRST) AS INTEGER) AS rank, airport, date, total_flights, total_delays, "
    f"delay_percentage FROM ({sql.AIRPORT_DAILY_SQL}) AS d WHERE total_flights >= 50 "
    "ORDER BY rank LIMIT 20"
)

AIRPORT_ROLLING_7DAY_DELAY_RATE_SQL = (
    "SELECT a.airport, a.date, CAST(sum(b.flights) AS BIGINT) AS flights_7d, CAST(sum(b.delays) AS BIGINT) AS delays_7d, "
    "round(sum(b.delays) / sum(b.flights) * 100, 2) AS delay_percentage_7d FROM "
    "(SELECT Origin AS airport, FlightDate AS date FROM raw_flights WHERE FlightDate IS NOT NULL GROUP BY ALL) AS a "
    "JOIN (SELECT Origin AS airport, FlightDate AS date, count(*) AS flights, "
    f"count(*) FILTER (WHERE {sql.flag_set_sql('DepDel15')}) AS delays FROM raw_flights "
    "WHERE FlightDate IS NOT NULL GROUP BY ALL) AS b "
    "ON a.airport IS NOT DISTINCT FROM b.airport AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date "
    "GROUP BY a.airport, a.date"
)

AIRPORT_DAILY_STATS_AS_OF_SQL = sql.stats_sql(
    [("Origin", "airport"), ("FlightDate", "date")], where="loaded_at <= TIMESTAMPTZ '2020-07-01 00:00:00+00'"
)

RESTATED_AIRPORT_DAYS_SQL = (
    "SELECT * FROM (SELECT Origin AS airport, FlightDate AS date, "
    "CAST(count(*) FILTER (WHERE e) AS BIGINT) AS flights_before, CAST(count(*) AS BIGINT) AS flights_after, "
    f"CAST(count(*) FILTER (WHERE e AND {sql.flag_set_sql('DepDel15')}) AS BIGINT) AS delays_before, "
    f"CAST(count(*) FILTER (WHERE {sql.flag_set_sql('DepDel15')}) AS BIGINT) AS delays_after, "
    f"CAST(count(*) FILTER (WHERE e AND {sql.flag_set_sql('Cancelled')}) AS BIGINT) AS cancellations_before, "
    f"CAST(count(*) FILTER (WHERE {sql.flag_set_sql('Cancelled')}) AS BIGINT) AS cancellations_after, "
    f"CAST(count(*) FILTER (WHERE e AND {sql.flag_set_sql('Diverted')}) AS BIGINT) AS diversions_before, "
    f"CAST(count(*) FILTER (WHERE {sql.flag_set_sql('Diverted')}) AS BIGINT) AS diversions_after "
    "FROM (SELECT *, coalesce(loaded_at <= TIMESTAMPTZ '2020-07-01 00:00:00+00', false) AS e FROM raw_flights) AS r "
    "GROUP BY 1, 2) AS g WHERE flights_before <> flights_after OR delays_before <> delays_after "
    "OR cancellations_before <> cancellations_after OR diversions_before <> diversions_after"
)

LATE_ARRIVING_FLIGHTS_SQL = (
    "SELECT Origin AS airport, CAST(year(FlightDate) AS INTEGER) AS year, CAST(month(FlightDate) AS INTEGER) AS month, "
    "CAST(count(*) AS BIGINT) AS flights, CAST(count(*) FILTER (WHERE lag > 45) AS BIGINT) AS late_flights, "
    "CAST(max(lag) AS INTEGER) AS max_lag_days FROM (SELECT *, "
    "date_diff('day', FlightDate, CAST(timezone('UTC', loaded_at) AS DATE)) AS lag FROM raw_flights "
    "WHERE FlightDate IS NOT NULL) AS r GROUP BY 1, 2, 3"
)

FLAG_ENCODING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS flag_column, {c} AS raw_value, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(DISTINCT src_file) AS BIGINT) AS files, {sql.flag_set_sql(c)} AS is_set FROM raw_flights GROUP BY {c}"
    for c in ["DepDel15", "ArrDel15", "Cancelled", "Diverted"]
)

DUPLICATE_RAW_ROWS_SQL = "SELECT *, CAST(count(*) AS BIGINT) AS copies FROM raw_flights GROUP BY ALL HAVING count(*) > 1"

ORIGIN_CODE_VARIANTS_SQL = (
    "SELECT normalized, origin, rows FROM (SELECT upper(regexp_replace(Origin, '^\\s+|\\s+$', '', 'g')) AS normalized, "
    "Origin AS origin, CAST(count(*) AS BIGINT) AS rows, "
    "count(*) OVER (PARTITION BY upper(regexp_replace(Origin, '^\\s+|\\s+$', '', 'g'))) AS spellings "
    "FROM raw_flights WHERE Origin IS NOT NULL GROUP BY Origin) AS o WHERE spellings > 1"
)

FLIGHT_FILE_AUDIT_SQL = (
    "SELECT src_file, CAST(count(*) AS BIGINT) AS rows, "
    "CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_flights AS d WHERE d.src_file = r.src_file)) AS BIGINT) AS distinct_rows, "
    "min(FlightDate) AS min_flight_date, max(FlightDate) AS max_flight_date, "
    "CAST(count(*) FILTER (WHERE FlightDate IS NULL) AS BIGINT) AS missing_dates, "
    "min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at FROM raw_flights AS r GROUP BY src_file"
)
AIRPORT_DELAY_VS_EXPECTED_SQL = f"""
WITH f AS (
    SELECT Origin, Carrier, CRSDepTime // 100 AS hour, CAST({sql.flag_set_sql('DepDel15')} AS INT) AS delayed FROM raw_flights
), e AS (
    SELECT Origin, delayed, avg(delayed) OVER (PARTITION BY Carrier, hour) AS expected FROM f
)
SELECT Origin AS airport, count(*) AS total_flights, CAST(sum(delayed) AS BIGINT) AS total_delays, sum(expected) AS expected_delays,
    sum(delayed) / nullif(sum(expected), 0) AS delay_ratio
FROM e GROUP BY Origin
"""
KNOCK_ON_DELAYS_SQL = f"""
WITH f AS (
    SELECT row_number() OVER () AS id, Origin, TailNumber, FlightDate, CRSDepTime,
        {sql.flag_set_sql('DepDel15')} AS delayed, {sql.flag_set_sql('ArrDel15')} AS late
    FROM raw_flights WHERE NOT {sql.flag_set_sql('Cancelled')} AND FlightDate IS NOT NULL AND TailNumber <> ''
), p AS (
    SELECT f.id, max(e.CRSDepTime) AS dep FROM f JOIN f AS e USING (TailNumber, FlightDate)
    WHERE e.CRSDepTime < f.CRSDepTime GROUP BY f.id
), r AS (
    SELECT f.id, any_value(f.Origin) AS Origin, any_value(f.delayed) AS delayed, bool_or(e.late) AS late
    FROM f JOIN p USING (id) JOIN f AS e ON e.TailNumber = f.TailNumber AND e.FlightDate = f.FlightDate AND e.CRSDepTime = p.dep
    GROUP BY f.id
), c AS (
    SELECT Origin AS airport, count(*) AS flights, count(*) FILTER (late) AS after_late,
        count(*) FILTER (late AND delayed) AS delayed_after_late, count(*) FILTER (NOT late AND delayed) AS delayed_after_on_time
    FROM r GROUP BY Origin
)
SELECT *, round(delayed_after_late / nullif(after_late, 0) * 100, 2) AS late_percentage,
    round(delayed_after_on_time / nullif(flights - after_late, 0) * 100, 2) AS on_time_percentage
FROM c
"""
