"""Building blocks for the reference SQL statements kept beside the queries.

Each query module holds, as a top-level constant, one SQL statement per query
that states the same result independently of Spark.  The statements are
written for DuckDB over the tables registered as views under their own
names (``raw_flights``, ``staged_stats``, ``warehouse_stats``); the tests run
both and compare.
"""

from __future__ import annotations


def flag_set_sql(column: str) -> str:
    """A flag is set when its trimmed, lower-cased text is 'true' or it is a
    number equal to 1; never NULL."""
    return f"coalesce(lower(trim({column})) = 'true' OR TRY_CAST(trim({column}) AS DOUBLE) = 1, false)"


def pct_sql(count: str, total: str = "total_flights") -> str:
    return f"round({count} / {total} * 100, 2)"


DEPARTURE = [("total_delays", "delay_percentage", "DepDel15"),
             ("total_cancellations", "cancellation_percentage", "Cancelled"),
             ("total_diversions", "diversion_percentage", "Diverted")]
ARRIVAL = [("total_arrival_delays", "arrival_delay_percentage", "ArrDel15"),
           ("total_cancellations", "cancellation_percentage", "Cancelled"),
           ("total_diversions", "diversion_percentage", "Diverted")]


def stats_sql(keys: list[tuple[str, str]], measures=DEPARTURE, source: str = "raw_flights", where: str = "TRUE") -> str:
    """Flag counts and rates grouped by ``keys`` ((expression, name) pairs)."""
    key_select = ", ".join(f"{expr} AS {name}" for expr, name in keys)
    key_names = ", ".join(name for _, name in keys)
    counts = ", ".join(
        f"CAST(count(*) FILTER (WHERE {flag_set_sql(src)}) AS BIGINT) AS {cnt}" for cnt, _, src in measures
    )
    rates = ", ".join(f"{pct_sql(cnt)} AS {rate}" for cnt, rate, _ in measures)
    count_names = ", ".join(cnt for cnt, _, _ in measures)
    group = ", ".join(str(i + 1) for i in range(len(keys)))
    return (
        f"SELECT {key_names}, total_flights, {count_names}, {rates} FROM ("
        f"SELECT {key_select}, CAST(count(*) AS BIGINT) AS total_flights, {counts} "
        f"FROM {source} WHERE {where} GROUP BY {group}) AS g"
    )


AIRPORT_DAILY_SQL = stats_sql([("Origin", "airport"), ("FlightDate", "date")])


def _trimmed(c: str) -> str:
    return f"trim({c})"


# Typed reading of staged text: airport as is (empty -> NULL), other fields
# trimmed; strict yyyy-MM-dd dates, whole 32-bit counts, decimal percentages.
STAGED_TYPED_SQL = (
    "SELECT CASE WHEN airport <> '' THEN airport END AS airport, "
    "CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date) AS DATE) END AS date, "
    + ", ".join(
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END AS {c}"
        for c in ["total_flights", "total_delays", "total_cancellations", "total_diversions"]
    )
    + ", "
    + ", ".join(
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}"
        for c in ["delay_percentage", "cancellation_percentage", "diversion_percentage"]
    )
    + " FROM staged_stats"
)

# Loadable staged rows conformed to the warehouse types.
LOADABLE_BATCH_SQL = (
    "SELECT airport, date, total_flights, total_delays, total_cancellations, total_diversions, "
    + ", ".join(f"TRY_CAST(round({c}, 2) AS DECIMAL(5,2)) AS {c}" for c in ["delay_percentage", "cancellation_percentage", "diversion_percentage"])
    + f" FROM ({STAGED_TYPED_SQL}) AS t WHERE airport IS NOT NULL AND date IS NOT NULL AND length(airport) <= 3"
)


# Airport-day statistics staged with exact text and reloaded: 32-bit counts.
STAGED_STATS_SQL = (
    "SELECT airport, date, CAST(total_flights AS INTEGER) AS total_flights, CAST(total_delays AS INTEGER) AS total_delays, "
    "CAST(total_cancellations AS INTEGER) AS total_cancellations, CAST(total_diversions AS INTEGER) AS total_diversions, "
    f"delay_percentage, cancellation_percentage, diversion_percentage FROM ({AIRPORT_DAILY_SQL}) AS s"
)

# Loadable statistics groups in warehouse types.
LOADABLE_STATS_SQL = (
    "SELECT airport, date, CAST(total_flights AS INTEGER) AS total_flights, CAST(total_delays AS INTEGER) AS total_delays, "
    "CAST(total_cancellations AS INTEGER) AS total_cancellations, CAST(total_diversions AS INTEGER) AS total_diversions, "
    + ", ".join(f"TRY_CAST(round({c}, 2) AS DECIMAL(5,2)) AS {c}" for c in ["delay_percentage", "cancellation_percentage", "diversion_percentage"])
    + f" FROM ({AIRPORT_DAILY_SQL}) AS s WHERE airport IS NOT NULL AND date IS NOT NULL AND length(airport) <= 3"
)

WAREHOUSE_ROWS_SQL = "SELECT * FROM warehouse_stats"
