"""A typed archive of the delivered flight files.

The CSV text is parsed once and kept as Parquet by flight month, so later jobs read typed
columns, and a job for one month reads that month alone.  Building the archive again
replaces it; readers see the previous one until the new one is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.plans.incremental import month_key
from tarmac.plans.staging import latest_complete_run, new_run_folder
from tarmac.schemas import RAW_FLIGHT_SCHEMA
from tarmac.sources.flight_files import CSV_FILES, DATE_FORMATS, read_flight_files

MONTH = "flight_month"
ARCHIVE_SCHEMA = T.StructType([*RAW_FLIGHT_SCHEMA.fields, T.StructField(MONTH, T.StringType())])


def build_archive(
    spark: SparkSession, input_location: str | list[str], archive_dir: str, date_formats: Sequence[str] = DATE_FORMATS, name_pattern: str = CSV_FILES
) -> str:
    """Write every flight of the delivered files, repeats included, and return the folder.

    Columns are found by each file's header; one that a file lacks is NULL, and so is text
    that is no date or number where one belongs.  Flights without a date have the month
    ``none``.  Months are spread over tasks by size, so a large one gets several files."""
    flights = read_flight_files(spark, input_location, date_formats, needed=(), name_pattern=name_pattern)
    folder = new_run_folder(archive_dir)
    flights.withColumn(MONTH, month_key(F.col("FlightDate"))).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(folder)
    return folder


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The flights of the newest complete archive; filter by ``flight_month`` to read few files."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(latest_complete_run(spark, archive_dir))
