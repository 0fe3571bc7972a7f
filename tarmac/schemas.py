"""Schemas of the datasets the jobs exchange."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw on-time flight record, as delivered in the monthly CSV files plus the
# two landing-area columns (file name and arrival time).
RAW_FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("FlightDate", T.DateType()),
        T.StructField("Carrier", T.StringType()),
        T.StructField("FlightNumber", T.IntegerType()),
        T.StructField("TailNumber", T.StringType()),
        T.StructField("Origin", T.StringType()),
        T.StructField("OriginCityName", T.StringType()),
        T.StructField("Dest", T.StringType()),
        T.StructField("CRSDepTime", T.IntegerType()),
        T.StructField("DepTime", T.IntegerType()),
        T.StructField("DepDelayMinutes", T.DoubleType()),
        T.StructField("DepDel15", T.StringType()),
        T.StructField("ArrDelayMinutes", T.DoubleType()),
        T.StructField("ArrDel15", T.StringType()),
        T.StructField("Cancelled", T.StringType()),
        T.StructField("Diverted", T.StringType()),
        T.StructField("AirTime", T.DoubleType()),
        T.StructField("Distance", T.DoubleType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
RAW_FLIGHT_COLUMNS = [f.name for f in RAW_FLIGHT_SCHEMA.fields]

# Columns of a flight CSV file itself: the landing columns are not in the file.
FLIGHT_FILE_COLUMNS = [c for c in RAW_FLIGHT_COLUMNS if c not in ("src_file", "loaded_at")]

# The five columns the statistics read.
STAT_INPUT_COLUMNS = ["FlightDate", "Origin", "Cancelled", "Diverted", "DepDel15"]

# Airport-day statistics as computed.
STATS_SCHEMA = T.StructType(
    [
        T.StructField("airport", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("total_flights", T.LongType(), False),
        T.StructField("total_delays", T.LongType(), False),
        T.StructField("total_cancellations", T.LongType(), False),
        T.StructField("total_diversions", T.LongType(), False),
        T.StructField("delay_percentage", T.DoubleType()),
        T.StructField("cancellation_percentage", T.DoubleType()),
        T.StructField("diversion_percentage", T.DoubleType()),
    ]
)
STATS_COLUMNS = [f.name for f in STATS_SCHEMA.fields]
COUNT_COLUMNS = ["total_flights", "total_delays", "total_cancellations", "total_diversions"]
PERCENTAGE_COLUMNS = ["delay_percentage", "cancellation_percentage", "diversion_percentage"]

# Staged batch: the nine statistics columns in this order, bound by position
# when the staged CSV is read.  Counts are 32-bit once staged.
STAGED_SCHEMA = T.StructType(
    [
        T.StructField("airport", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("total_flights", T.IntegerType()),
        T.StructField("total_delays", T.IntegerType()),
        T.StructField("total_cancellations", T.IntegerType()),
        T.StructField("total_diversions", T.IntegerType()),
        T.StructField("delay_percentage", T.DoubleType()),
        T.StructField("cancellation_percentage", T.DoubleType()),
        T.StructField("diversion_percentage", T.DoubleType()),
    ]
)

# Warehouse table AIRPORT_DAILY_STATS: airport VARCHAR(3) and date are the
# declared (unenforced) key; percentages are DECIMAL(5,2).
WAREHOUSE_SCHEMA = T.StructType(
    [
        T.StructField("airport", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("total_flights", T.IntegerType()),
        T.StructField("total_delays", T.IntegerType()),
        T.StructField("total_cancellations", T.IntegerType()),
        T.StructField("total_diversions", T.IntegerType()),
        T.StructField("delay_percentage", T.DecimalType(5, 2)),
        T.StructField("cancellation_percentage", T.DecimalType(5, 2)),
        T.StructField("diversion_percentage", T.DecimalType(5, 2)),
    ]
)
WAREHOUSE_COLUMNS = [f.name for f in WAREHOUSE_SCHEMA.fields]
KEY_COLUMNS = ["airport", "date"]
AIRPORT_CODE_MAX_LENGTH = 3
