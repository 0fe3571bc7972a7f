"""The transform job: delivered flight files -> staged airport-day statistics.

One pass over the input: the files are scanned once, aggregated with a
map-side combine, sorted and written.  The counts the job reports (input
rows, airport-days) are read from the small staged output, not from a
second scan of the flights: the input row count is the sum of
``total_flights``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.stats import airport_daily_stats, order_recent_first
from tarmac.plans.staging import latest_complete_run, write_staged_csv
from tarmac.schemas import STATS_SCHEMA
from tarmac.sources.flight_files import CSV_FILES, DATE_FORMATS, NO_NULL_TEXT, read_flight_files
from tarmac.sources.staged_files import read_staged_csv
from tarmac.workspace import list_names, rename_path


@dataclass
class TransformReport:
    input_rows: int
    airport_days: int
    output_folder: str


def stage_statistics(stats: DataFrame, location: str, keep_surrounding_spaces: bool = True) -> str:
    """Write statistics as a staged CSV run, newest date first (missing
    last), then airport (missing first).  Airport text is staged exactly by
    default, so a code such as 'ABC ' stays distinct from 'ABC' and is
    caught by the key checks of the load instead of silently merging keys;
    ``keep_surrounding_spaces=False`` gives the plain CSV writer behaviour,
    which trims them."""
    return write_staged_csv(order_recent_first(stats), location, keep_surrounding_spaces)


def run_transform(
    spark: SparkSession,
    input_location: str | list[str],
    staging_location: str,
    date_formats: Sequence[str] = DATE_FORMATS,
    name_pattern: str = CSV_FILES,
) -> TransformReport:
    """Read every delivered flight file, compute airport-day statistics and
    stage them, replacing the previous output only once complete.
    Columns are found by each file's header; a file without one of the five
    that the statistics need fails the job, which then stages nothing."""
    flights = read_flight_files(spark, input_location, date_formats, name_pattern=name_pattern)
    folder = stage_statistics(airport_daily_stats(flights), staging_location)
    staged = read_staged_csv(spark, folder)
    totals = staged.agg(F.count(F.lit(1)).alias("days"), F.sum("total_flights").alias("rows")).first()
    return TransformReport(int(totals["rows"] or 0), int(totals["days"]), folder)


def read_staged_output(spark: SparkSession, staging_location: str) -> DataFrame:
    """The current staged statistics with the fixed staged schema."""
    return read_staged_csv(spark, latest_complete_run(spark, staging_location))


STATS_TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in STATS_SCHEMA.fields])


def export_single_csv(stats: DataFrame, folder: str, file_name: str = "airport_daily_stats.csv") -> str:
    """Export statistics as exactly one ordered CSV file with a header.

    The statistics are computed in parallel; only the final result, bounded
    by airports x days (about a million rows for decades of data), is
    brought into one partition, sorted there and written by one task, as a
    single ordered file requires.  Airport text is kept as is (no trimming).
    Returns the file path.
    """
    order = [F.col("date").desc_nulls_last(), F.col("airport").asc_nulls_first()]
    part_folder = f"{folder.rstrip('/')}/_parts"
    (
        stats.repartition(1)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(part_folder)
    )
    spark = stats.sparkSession
    parts = [n for n in list_names(spark, part_folder) if n.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one exported part file, found {len(parts)}")
    target = f"{folder.rstrip('/')}/{file_name}"
    if not rename_path(spark, f"{part_folder}/{parts[0]}", target):
        raise RuntimeError(f"could not publish {target}")
    return target


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported statistics file back in the statistics types."""
    text = (
        spark.read.schema(STATS_TEXT_SCHEMA)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NO_NULL_TEXT)
        .csv(path)
    )
    return text.select(
        F.col("airport"),
        F.try_to_date("date", "yyyy-MM-dd").alias("date"),
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in STATS_SCHEMA.fields[2:]],
    )

