"""Ingestion audits over raw flight rows: flag encodings, repeated rows,
origin code spellings and per-file summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.flags import flag_is_set

FLAG_COLUMNS = ["DepDel15", "ArrDel15", "Cancelled", "Diverted"]


def flag_encoding_profile(flights: DataFrame, flag_columns: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Per flag column and distinct raw text (compared exactly; NULL stands
    for a missing value): rows, distinct files and whether it counts as set.

    Rows are unpivoted to (column, text, file) and counted per file first, so
    the distinct-file count needs no second pass and the common encodings are
    combined map-side before the shuffle.
    """
    long = flights.select("src_file", *[F.col(c).cast("string").alias(c) for c in flag_columns]).unpivot(
        ids=["src_file"], values=flag_columns, variableColumnName="flag_column", valueColumnName="raw_value"
    )
    per_file = long.groupBy("flag_column", "raw_value", "src_file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("flag_column", "raw_value").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files")
    ).withColumn("is_set", flag_is_set("raw_value"))


# Rows that one task groups whole; about 400 bytes of memory each.
ROWS_PER_TASK = 250_000


def duplicate_raw_rows(flights: DataFrame) -> DataFrame:
    """Rows occurring two or more times, identical in every column (NULL
    equal to NULL), with their number of copies.

    Exact detection has to bring equal rows together, so this is one
    grouping by all columns.  Rows are dealt out before they are grouped, to as many
    tasks as there are rows for: a scan task reads millions of well compressed
    rows, and combining them there takes gigabytes of memory though few of them repeat.
    A hash-first variant (count row hashes, then group only rows whose hash
    repeats) was measured and dropped: at large scale the set of repeated
    hashes is far too big to broadcast, so its semi join shuffles every row
    anyway, on top of an extra scan.
    """
    dealt = flights.repartition(flights.count() // ROWS_PER_TASK + 1, *flights.columns)
    return dealt.groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def origin_code_variants(flights: DataFrame) -> DataFrame:
    """Origin texts that normalise (trim, upper-case) to the same code as
    another distinct text, with their row counts.  The window runs over the
    distinct origin texts only, which are few."""
    per_origin = (
        flights.where(F.col("Origin").isNotNull())
        .groupBy(F.col("Origin").alias("origin"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", F.upper(_strip(F.col("origin"))))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return (
        per_origin.withColumn("spellings", spellings)
        .where(F.col("spellings") > 1)
        .select("normalized", "origin", "rows")
    )


def flight_file_audit(flights: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct rows, flight-date span, rows
    without a date and first/last arrival.

    One scan; rows are told apart by a SHA-256 digest of all their fields, so
    the grouping moves digests and the reported columns, not whole rows.  The
    JSON text behind the digest leaves out missing fields and keeps empty ones,
    so the two stay apart.  A second, small aggregation summarises per file.
    """
    reported = ["src_file", "FlightDate", "loaded_at"]
    fields = [c for c in flights.columns if c not in reported]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256)).alias("digest")
    distinct_rows = flights.select(*reported, digest).groupBy(*reported, "digest").agg(F.count(F.lit(1)).alias("n"))
    return distinct_rows.groupBy("src_file").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("FlightDate").alias("min_flight_date"),
        F.max("FlightDate").alias("max_flight_date"),
        F.sum(F.when(F.col("FlightDate").isNull(), F.col("n")).otherwise(F.lit(0))).alias("missing_dates"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
