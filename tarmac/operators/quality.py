"""Checks of staged batches and the warehouse table against the table's
declared contract: types, non-NULL key, airport code of at most three
characters, unique (airport, date), and counts consistent with rates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.flags import flag_is_recognised
from tarmac.functions.rates import percentage, to_warehouse_percentage
from tarmac.schemas import (
    AIRPORT_CODE_MAX_LENGTH,
    COUNT_COLUMNS,
    KEY_COLUMNS,
    PERCENTAGE_COLUMNS,
    WAREHOUSE_COLUMNS,
)


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose check holds, in the given order."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))


def key_checks() -> list[tuple[str, Column]]:
    return [
        ("null_airport", F.col("airport").isNull()),
        ("null_date", F.col("date").isNull()),
        ("airport_too_long", F.char_length("airport") > F.lit(AIRPORT_CODE_MAX_LENGTH)),
    ]


def key_violations(typed: DataFrame) -> DataFrame:
    """Rows breaking the key constraints, with an ordered ``reasons`` array."""
    return typed.withColumn("reasons", _reasons(key_checks())).where(F.size("reasons") > 0)


def is_loadable() -> Column:
    """Row satisfies the key constraints: non-NULL date and a non-NULL
    airport of at most three characters."""
    return (
        F.col("airport").isNotNull()
        & F.col("date").isNotNull()
        & (F.char_length("airport") <= F.lit(AIRPORT_CODE_MAX_LENGTH))
    )


def conform_to_warehouse(typed: DataFrame) -> DataFrame:
    """Warehouse types: 32-bit counts, DECIMAL(5,2) percentages rounded
    half-up (NULL when they do not fit).  No row is dropped."""
    return typed.select(
        "airport",
        F.col("date").cast("date").alias("date"),
        *[F.col(c).cast("int").alias(c) for c in COUNT_COLUMNS],
        *[to_warehouse_percentage(c).alias(c) for c in PERCENTAGE_COLUMNS],
    )


def split_loadable(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows conformed to warehouse types, quarantined rows with
    their reasons)."""
    loadable = conform_to_warehouse(typed.where(is_loadable()))
    quarantined = key_violations(typed)
    return loadable, quarantined


def duplicate_keys(table: DataFrame) -> DataFrame:
    """Keys held by two or more rows, with the row count and the number of
    distinct full rows among them (1 = exact repeats only).  Rows are first
    collapsed to distinct rows with their multiplicity."""
    versions = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(*KEY_COLUMNS)
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("row_count") > 1)
    )


PCT_FOR_COUNT = {
    "delay_percentage": "total_delays",
    "cancellation_percentage": "total_cancellations",
    "diversion_percentage": "total_diversions",
}


def consistency_problems(typed: DataFrame) -> DataFrame:
    """Staged rows whose counts and percentages contradict each other, with
    an ordered ``problems`` array."""
    total = F.col("total_flights")
    others = [c for c in COUNT_COLUMNS if c != "total_flights"]
    any_of = lambda conds: reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])
    mismatch = []
    for pct, cnt in PCT_FOR_COUNT.items():
        checkable = F.col(cnt).isNotNull() & total.isNotNull() & (total >= F.lit(1))
        mismatch.append(checkable & (F.col(pct) != percentage(cnt, total)))
    checks = [
        ("missing_count", any_of([F.col(c).isNull() for c in COUNT_COLUMNS])),
        ("bad_total", total < F.lit(1)),
        ("count_out_of_range", any_of([(F.col(c) < F.lit(0)) | (F.col(c) > total) for c in others])),
        ("missing_percentage", any_of([F.col(c).isNull() for c in PERCENTAGE_COLUMNS])),
        ("percentage_mismatch", any_of(mismatch)),
    ]
    return typed.withColumn("problems", _reasons(checks)).where(F.size("problems") > 0)


def raw_flight_checks() -> list[tuple[str, Column]]:
    origin = F.col("Origin")
    blank = origin.isNull() | (F.trim(origin) == F.lit(""))
    flags_ok = reduce(lambda a, b: a & b, [flag_is_recognised(c) for c in ["DepDel15", "ArrDel15", "Cancelled", "Diverted"]])
    return [
        ("missing_origin", blank),
        ("origin_not_three_characters", ~blank & (F.char_length(origin) != F.lit(3))),
        ("missing_date", F.col("FlightDate").isNull()),
        ("bad_flag", ~flags_ok),
    ]


def flag_raw_flights(flights: DataFrame) -> DataFrame:
    """All raw rows with a ``reasons`` array (empty for clean rows)."""
    return flights.withColumn("reasons", _reasons(raw_flight_checks()))


def staged_vs_warehouse_diff(batch: DataFrame, table: DataFrame) -> DataFrame:
    """Per key in the batch or the table: 'insert', 'only_in_warehouse',
    'unchanged' (every table row of the key equals the batch row, NULL equal
    to NULL) or 'update', with the batch's flight count and the table's row
    count.  The table is first reduced to distinct rows with multiplicity,
    then joined to the batch by key."""
    versions = table.groupBy(*WAREHOUSE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    w = versions.select(*[F.col(c).alias(f"w_{c}") for c in WAREHOUSE_COLUMNS], "n")
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in WAREHOUSE_COLUMNS])
    joined = b.join(w, (F.col("b_airport") == F.col("w_airport")) & (F.col("b_date") == F.col("w_date")), "full")
    same = reduce(lambda x, y: x & y, [F.col(f"b_{c}").eqNullSafe(F.col(f"w_{c}")) for c in WAREHOUSE_COLUMNS])
    keyed = joined.select(
        F.coalesce("b_airport", "w_airport").alias("airport"),
        F.coalesce("b_date", "w_date").alias("date"),
        F.col("b_airport").isNotNull().alias("in_batch"),
        F.col("w_airport").isNotNull().alias("in_table"),
        F.col("b_total_flights").alias("staged_total_flights"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.when(F.col("w_airport").isNotNull(), same).alias("same"),
    )
    per_key = keyed.groupBy("airport", "date").agg(
        F.bool_or("in_batch").alias("in_batch"),
        F.bool_or("in_table").alias("in_table"),
        F.max("staged_total_flights").alias("staged_total_flights"),
        F.sum("n").alias("warehouse_rows"),
        F.bool_and(F.coalesce("same", F.lit(True))).alias("all_same"),
    )
    change = (
        F.when(~F.col("in_table"), F.lit("insert"))
        .when(~F.col("in_batch"), F.lit("only_in_warehouse"))
        .when(F.col("all_same"), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return per_key.select("airport", "date", change.alias("change"), "staged_total_flights", F.col("warehouse_rows").cast("bigint"))
