"""Delivered flight CSV files in the landing area.

A landing folder holds flight CSV files with a header row, either directly
(``landing/<name>.csv``) or one folder per delivered file
(``landing/src_file=<name>/part-*.csv``), plain or compressed (``.csv.gz``).  Columns are found **by name**, file
by file: they may stand in any order and case, and further columns are ignored.
A file that lacks a needed column fails the read with the column's name.  A
short or malformed line does not stop the job: the fields it lacks are NULL.
All fields are read as text and converted afterwards, which needs no inference
pass over the data and keeps the flag columns as the text they were delivered as.

Each row carries ``src_file`` (the delivered file name) and ``loaded_at``
(its arrival time, from the file's age where the file has no such column).
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schemas import FLIGHT_FILE_COLUMNS, RAW_FLIGHT_SCHEMA, STAT_INPUT_COLUMNS
from tarmac.workspace import list_names

# Columns a landing file holds: the flight columns plus the arrival stamp.
LANDING_FILE_COLUMNS = FLIGHT_FILE_COLUMNS + ["loaded_at"]
# Format of timestamps in landing files (microseconds and offset kept).
LANDING_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Partition folder prefix of the one-folder-per-file layout.
FILE_FOLDER_PREFIX = "src_file="
# Text no field holds, given to the CSV reader as its NULL marker: an empty
# unquoted field then reads as NULL (a missing value) while a quoted empty
# field ("") stays empty text, so the two remain distinguishable.
NO_NULL_TEXT = "\u0000"


# Names of the flight files unless a job names others: plain ones and compressed ones.
CSV_FILES = "*.csv{,.gz}"
# Date text of the files unless a job names other formats.
DATE_FORMATS = ("yyyy-MM-dd",)
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Local paths are written with one or three slashes.
LOCAL_ROOT = "^file:/+"
# Headers are read ahead of the scan, so many at a time.
HEADER_READERS = 32
ABSENT = -1
# Spark lists folders in a task each, up to 10,000 of them, and starting these takes longer
# than listing; so many tasks share the folders instead.
LISTING_SETTING, LISTING_DEFAULT = "spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000"
LISTING_TASKS = "64"
# Up to so many files their layouts (about 200 bytes each) are sent to every executor.
SMALL_LAYOUT_TABLE = 200_000


class MissingColumnError(ValueError):
    """A delivered file lacks a column that the job needs."""


def text_schema(columns: Iterable[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def _typed(name: str, text: Column, date_formats: Sequence[str]) -> Column:
    dtype = RAW_FLIGHT_SCHEMA[name].dataType
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return F.coalesce(*[F.try_to_date(text, f) for f in date_formats])
    if isinstance(dtype, T.DoubleType):
        # A cast alone also takes texts such as 'NaN' and '1d'.
        return F.when(text.rlike(DECIMAL), F.trim(text).try_cast(dtype))
    return F.trim(text).try_cast(dtype)


def conform_flight_columns(df: DataFrame, date_formats: Sequence[str] = DATE_FORMATS, more: Sequence[str] = ()) -> DataFrame:
    """The flight columns in their order, converted from text to their types, and
    ``more`` columns as they are.  Flag columns stay text."""
    return df.select(*[_typed(c, F.col(c), date_formats).alias(c) for c in RAW_FLIGHT_SCHEMA.fieldNames()], *more)


def file_path() -> Column:
    """The path of a row's file, in the form that ``landed_parts`` lists."""
    return F.regexp_replace("_metadata.file_path", LOCAL_ROOT, "file:/")


def list_in_few_tasks(spark: SparkSession) -> None:
    """Folders are listed by few tasks from now on, unless the session has its own number.
    It stays so, since a stream lists its folder again whenever it looks for files."""
    if spark.conf.get(LISTING_SETTING) == LISTING_DEFAULT:
        spark.conf.set(LISTING_SETTING, LISTING_TASKS)


def landed_parts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ``path`` of every CSV file below a landing folder; no file is opened."""
    list_in_few_tasks(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", CSV_FILES).load(landing_dir)
    return files.select(file_path().alias("path"))


def delivered_file_name() -> Column:
    """Name of the delivered file a row was read from: that of its
    ``src_file=`` folder, else of the file itself."""

    def decoded(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    folder = F.regexp_extract("_metadata.file_path", f"/{FILE_FOLDER_PREFIX}([^/]*)/", 1)
    # Spark escapes folder names itself before the path is escaped as a whole.
    return F.when(folder != "", decoded(decoded(folder))).otherwise(decoded(F.col("_metadata.file_name")))


def _read_header(spark: SparkSession, file_url: str, codecs: JavaObject) -> list[str]:
    """Column names in the first line that is not blank, in lower case; none for an empty file."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file_url))
    codec = codecs.getCodec(path)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    stream = codec.createInputStream(stream) if codec else stream
    try:
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = lines.readLine()
        while line is not None and not line.strip():
            line = lines.readLine()
    finally:
        stream.close()
    return [name.strip().lower() for name in next(csv.reader([line.lstrip("\ufeff")]))] if line else []


def read_flight_files(
    spark: SparkSession,
    paths: str | list[str],
    date_formats: Sequence[str] = DATE_FORMATS,
    needed: Sequence[str] = tuple(STAT_INPUT_COLUMNS),
    name_pattern: str = CSV_FILES,
    with_path: bool = False,
) -> DataFrame:
    """Read flight CSV files (a folder, a glob or a list of paths) as one table
    of typed flight columns with ``src_file`` and ``loaded_at`` and, if asked for,
    the ``path`` of each row's file as in ``landed_parts``.

    Only the first line of each file is read ahead.  The files are then read in
    one scan, however many layouts they have.  A column that a file lacks is
    NULL in its rows, unless it is ``needed``.  Dates may follow any of
    ``date_formats``; other text is a missing date."""
    paths = paths if isinstance(paths, str) else list(paths)

    def scan(columns: Iterable[str]) -> DataFrame:
        return (
            spark.read.schema(text_schema(columns))
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("nullValue", NO_NULL_TEXT)
            .option("pathGlobFilter", name_pattern)
            .option("recursiveFileLookup", True)
            .csv(paths)
        )

    list_in_few_tasks(spark)
    files = scan(["line"]).inputFiles()
    codecs = spark.sparkContext._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration())
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        headers = dict(zip(files, pool.map(lambda f: _read_header(spark, f, codecs), files)))
    headers = {file: header for file, header in headers.items() if header}
    for file, header in headers.items():
        missing = [c for c in needed if c.lower() not in header]
        if missing:
            raise MissingColumnError(f"{file} has no column {', '.join(missing)}")

    # Where each column stands in a file, or ABSENT.
    layouts = {f: tuple(h.index(c.lower()) if c.lower() in h else ABSENT for c in LANDING_FILE_COLUMNS) for f, h in headers.items()}
    fields = [f"field_{i}" for i in range(max(map(len, headers.values()), default=1))]
    rows = scan(fields).select("*", delivered_file_name().alias("src_file"), F.col("_metadata.file_modification_time").alias("arrived"), file_path().alias("file"))
    if len(set(layouts.values())) <= 1:
        places = next(iter(layouts.values()), (ABSENT,) * len(LANDING_FILE_COLUMNS))
        found = [F.lit(None).cast("string") if p == ABSENT else F.col(fields[p]) for p in places]
    else:
        names = [f"place_{c}" for c in LANDING_FILE_COLUMNS]
        table = spark.createDataFrame(
            [(re.sub(LOCAL_ROOT, "file:/", file), *places) for file, places in layouts.items()],
            "file string, " + ", ".join(f"{n} int" for n in names),
        )
        rows = rows.join(F.broadcast(table) if len(layouts) <= SMALL_LAYOUT_TABLE else table, "file", "left")
        unknown = F.raise_error(F.concat(F.lit("a file arrived during the read: "), "file")).cast("int")
        found = [F.get(F.array(*fields), F.coalesce(n, unknown)) for n in names]
    text = dict(zip(LANDING_FILE_COLUMNS, found))
    text["loaded_at"] = F.coalesce(text["loaded_at"], F.col("arrived").cast("string"))
    rows = rows.select(*[c.alias(n) for n, c in text.items()], "src_file", F.col("file").alias("path"))
    return conform_flight_columns(rows, date_formats, ["path"] if with_path else [])


def read_listed_flight_files(spark: SparkSession, landing_dir: str, names: Iterable[str]) -> DataFrame:
    """Read only the listed delivered files of a landing folder as one table.

    A name listed twice is read once; a listed name with no file adds
    nothing; when no listed name exists at all the read fails.  The folder is
    listed once, however many names there are, and only the named files are opened.
    """
    landed = landing_files(spark, landing_dir)
    paths = [landed[name] for name in dict.fromkeys(names) if name in landed]
    if not paths:
        raise FileNotFoundError(f"none of the listed flight files exists under {landing_dir}")
    return read_flight_files(spark, paths)


def landing_files(spark: SparkSession, landing_dir: str) -> dict[str, str]:
    """Delivered file name -> path, from one listing of the landing folder
    (flat or one folder per file)."""
    root, files = landing_dir.rstrip("/"), {}
    for entry in list_names(spark, root):
        if entry.startswith(FILE_FOLDER_PREFIX):
            files[unquote(entry[len(FILE_FOLDER_PREFIX) :])] = f"{root}/{entry}"
        elif entry.endswith((".csv", ".csv.gz")):
            files[entry] = f"{root}/{entry}"
    return files


def infer_flight_file_schema(spark: SparkSession, paths: str | list[str], sampling_ratio: float = 1.0) -> T.StructType:
    """Column types Spark infers from the flight files' text (an extra pass
    over the data, or over a sample of it)."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .option("pathGlobFilter", CSV_FILES)
        .option("timestampFormat", LANDING_TIMESTAMP_FORMAT)
        .csv(paths)
        .schema
    )
