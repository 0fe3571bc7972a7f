"""Streaming reads of the landing area and the streaming statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarmac.functions.flags import flag_is_set
from tarmac.functions.rates import percentage
from tarmac.operators.quality import conform_to_warehouse, is_loadable
from tarmac.operators.stats import airport_daily_stats
from tarmac.plans.warehouse import LOAD_ID_COLUMN, WarehouseTarget, replace_rows_by_key
from tarmac.session import session_setting
from tarmac.sources.flight_files import LANDING_FILE_COLUMNS, NO_NULL_TEXT, conform_flight_columns, delivered_file_name, list_in_few_tasks, text_schema
from tarmac.streaming.sinks import KeyedTable


# Spark skips files older than a week (against the newest one) unless told otherwise.
ANY_AGE = "36500d"


# A backlog of landed files is read in so many micro-batches at most.
BACKLOG_BATCHES = 12

# The running counts are kept in so many partitions at most.  They are far fewer than the flights,
# while each micro-batch loads and commits every partition, and each of its tasks reports on all
# of them: this grows with the square of their number.
STATE_PARTITIONS = 32
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def files_per_batch(landed: int, least: int) -> int:
    """Files for each micro-batch over a backlog of ``landed`` files, ``least`` or more.

    A micro-batch has costs of its own, whatever it reads: every partition of the state is
    loaded and committed and the result table changes once.  With a fixed number of files
    these costs grow with the backlog times the number of partitions."""
    return max(least, -(-landed // BACKLOG_BATCHES))


def read_flight_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flight CSV files as a stream, oldest arrival first.  Files are picked
    up in modification-time order; each micro-batch takes at most
    ``max_files_per_trigger`` new files.  A file is read however old it is.
    Its header must be that of the landing files: another one stops the stream,
    since a stream cannot look at files before it reads them."""
    list_in_few_tasks(spark)
    reader = (
        spark.readStream.schema(text_schema(LANDING_FILE_COLUMNS))
        .option("header", True)
        .option("enforceSchema", False)
        .option("recursiveFileLookup", True)
        .option("nullValue", NO_NULL_TEXT)
        .option("latestFirst", False)
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform_flight_columns(reader.csv(landing_dir).withColumn("src_file", delivered_file_name()))


def _start(spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with session_setting(spark, SHUFFLE_PARTITIONS, str(min(int(spark.conf.get(SHUFFLE_PARTITIONS)), STATE_PARTITIONS))):
        return writer.start()


def start_airport_daily_stats(
    flights: DataFrame, sink: KeyedTable, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep airport-day statistics current.  Running counts live in the
    state store (one entry per airport-day, so state stays bounded); each
    micro-batch emits the airport-days it changed with their full totals and
    they replace those keys in the sink.  No row is dropped for lateness:
    a late flight updates its old day."""
    stats = airport_daily_stats(flights)

    def merge(batch: DataFrame, batch_id: int) -> None:
        sink.replace_keys(batch)

    return _start(flights.sparkSession, stats.writeStream.outputMode("update").foreachBatch(merge), checkpoint_dir, available_now)


def start_warehouse_upsert(
    flights: DataFrame,
    target: WarehouseTarget,
    checkpoint_dir: str,
    quarantine: KeyedTable | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert each micro-batch's changed airport-days into the warehouse
    table by its declared key.  Groups breaking the key constraints go to
    the quarantine table instead.  Replaying a micro-batch rewrites the same
    rows, so it changes nothing."""
    stats = airport_daily_stats(flights)
    table_partitions = flights.sparkSession.conf.get(SHUFFLE_PARTITIONS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = conform_to_warehouse(batch.where(is_loadable())).withColumn(
                LOAD_ID_COLUMN, F.lit(f"stream-batch-{batch_id}")
            )
            with session_setting(batch.sparkSession, SHUFFLE_PARTITIONS, table_partitions):
                replace_rows_by_key(batch.sparkSession, target, rows)
            if quarantine is not None:
                quarantine.replace_keys(batch.where(~F.coalesce(is_loadable(), F.lit(False))))
        finally:
            batch.unpersist()

    return _start(flights.sparkSession, stats.writeStream.outputMode("update").foreachBatch(merge), checkpoint_dir, available_now)


def event_time(flights: DataFrame) -> DataFrame:
    """Flight day as an event-time timestamp (midnight UTC of FlightDate)."""
    return flights.withColumn(
        "flight_time", F.timestamp_seconds(F.unix_date("FlightDate").cast("bigint") * F.lit(86400))
    )


def start_watermarked_stats(
    flights: DataFrame, output_dir: str, checkpoint_dir: str, allowed_lateness: str = "45 days", available_now: bool = True
) -> StreamingQuery:
    """Airport-day statistics finalised by an event-time watermark on the
    flight day.  A day is emitted once, when the watermark (latest flight
    day seen minus ``allowed_lateness``) passes it; rows for days already
    behind the watermark are dropped (Spark judges a micro-batch's rows
    against the watermark reached by the previous micro-batch).  Append output goes to a Parquet
    folder through the file sink, which commits each micro-batch exactly
    once."""
    timed = event_time(flights.where(F.col("FlightDate").isNotNull())).withWatermark("flight_time", allowed_lateness)
    grouped = timed.groupBy(F.col("Origin").alias("airport"), F.col("flight_time"), F.col("FlightDate")).agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(flag_is_set("DepDel15")).alias("total_delays"),
        F.count_if(flag_is_set("Cancelled")).alias("total_cancellations"),
        F.count_if(flag_is_set("Diverted")).alias("total_diversions"),
    )
    final = grouped.select(
        "airport",
        F.col("FlightDate").alias("date"),
        "total_flights",
        "total_delays",
        "total_cancellations",
        "total_diversions",
        percentage("total_delays", "total_flights").alias("delay_percentage"),
        percentage("total_cancellations", "total_flights").alias("cancellation_percentage"),
        percentage("total_diversions", "total_flights").alias("diversion_percentage"),
    )
    writer = final.writeStream.outputMode("append").format("parquet").option("path", output_dir)
    return _start(flights.sparkSession, writer, checkpoint_dir, available_now)


def start_hourly_arrivals(
    flights: DataFrame, sink: KeyedTable, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Ingestion monitor: per one-hour arrival window (aligned to UTC hours)
    and delivered file, rows and delayed rows.  Keeping the file in the
    grouping makes the distinct-file count exact later without a distinct
    aggregate in the stream; state is bounded by hours x files."""
    hourly = flights.groupBy(F.window("loaded_at", "1 hour").alias("w"), F.col("src_file")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(flag_is_set("DepDel15")).alias("delayed_rows")
    )
    shaped = hourly.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "src_file", "rows", "delayed_rows"
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        sink.replace_keys(batch)

    return _start(flights.sparkSession, shaped.writeStream.outputMode("update").foreachBatch(merge), checkpoint_dir, available_now)


def hourly_arrival_volume(per_file: DataFrame) -> DataFrame:
    """Roll the per-file hourly counts up to one row per window."""
    return per_file.groupBy("window_start", "window_end").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("delayed_rows").alias("delayed_rows")
    )
