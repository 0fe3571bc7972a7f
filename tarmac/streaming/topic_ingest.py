"""Ingest flight records from a message topic into the landing area.

Each message value is one flight record as a JSON object with the raw
flight fields (flag fields as the text delivered, ``src_file`` naming the
delivered file the record belongs to, ``loaded_at`` its arrival time).
The fields of a record are taken as text, as the transform expects them, and
written through Spark's file sink as compressed CSV, one folder per delivered file -
the layout the transform reads.  The file sink logs every committed micro-batch in
the landing folder (``_spark_metadata``), so with the query's checkpoint each
message lands exactly once, and batch readers of the folder see committed
files only.  Before the write, records of one delivered file are brought together,
so a micro-batch adds one file to each folder, and more only where a folder gets a
large share of the records.  The shuffle files of a micro-batch go when it ends, so
that a long backlog takes no more local disk than a short one.

On a cluster the messages come from Kafka (``kafka_messages``, which needs
the Spark Kafka connector on the classpath); any streaming DataFrame with a
``value`` column (string or binary) works the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.schemas import STAT_INPUT_COLUMNS
from tarmac.session import session_setting
from tarmac.sources.flight_files import LANDING_FILE_COLUMNS, text_schema

# Fields a message must name to count as a flight; their values may be null.
FLIGHT_FIELDS = STAT_INPUT_COLUMNS
# Delivered file of records that name none.
UNNAMED_FILE = "unnamed"
# Spark otherwise keeps shuffle files until its driver's memory is next cleaned.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Message values of a Kafka topic as a stream."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def is_flight_message() -> Column:
    """Whether ``value`` is a whole JSON object with the fields of a flight."""
    text = F.col("value").cast("string")
    names = F.when(F.try_parse_json(text).isNotNull(), F.json_object_keys(text))
    return F.coalesce(F.size(F.array_intersect(names, F.array(*map(F.lit, FLIGHT_FIELDS)))) == len(FLIGHT_FIELDS), F.lit(False))


def parse_flight_messages(messages: DataFrame) -> DataFrame:
    """The flights among the messages, each field as the text it was sent as."""
    record = F.from_json(F.col("value").cast("string"), text_schema([*LANDING_FILE_COLUMNS, "src_file"]), {"mode": "PERMISSIVE"})
    parsed = messages.where(is_flight_message()).select(record.alias("r")).select("r.*")
    return parsed.withColumn("src_file", F.coalesce(F.col("src_file"), F.lit(UNNAMED_FILE)))


def start_topic_ingest(
    messages: DataFrame, landing_dir: str, rejected_dir: str, checkpoint_dir: str, available_now: bool = False
) -> list[StreamingQuery]:
    """Land flight records as gzip CSV files with a header, one folder per delivered
    file, keeping every field's text exactly.  Messages that are no flight
    record are kept as they came in ``rejected_dir`` (Parquet), outside the
    landing folder, so that no statistics count them.  Each folder has its own
    query and checkpoint, and takes each message once."""
    flights = (
        parse_flight_messages(messages)
        .hint("rebalance", "src_file")
        .writeStream.format("csv")
        .option("path", landing_dir)
        .option("header", True)
        .option("compression", "gzip")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("src_file")
    )
    rejected = messages.where(~is_flight_message()).writeStream.format("parquet").option("path", rejected_dir)
    started = []
    with session_setting(messages.sparkSession, SHUFFLE_CLEANUP, "true"):
        for name, writer in (("flights", flights), ("rejected", rejected)):
            writer = writer.option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}").outputMode("append")
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
            started.append(writer.start())
    return started
