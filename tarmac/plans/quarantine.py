"""Validation of raw flight rows on read, with quarantine.

Clean and quarantined rows are written one after the other into two partitions of
the output (``status=clean`` and ``status=quarantined``).  Each write streams its rows
from the input to the files; a single write of both would first sort all rows
of a task by status, in memory.  Quarantined rows keep all their columns plus ``reasons``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.quality import flag_raw_flights

STATUS_COLUMN = "status"


@dataclass
class QuarantineReport:
    clean_rows: int
    quarantined_rows: int
    reasons: dict[str, int] = field(default_factory=dict)


def validate_and_quarantine(flights: DataFrame, output_dir: str) -> QuarantineReport:
    flagged, root = flag_raw_flights(flights), output_dir.rstrip("/")
    for status, held in (("clean", F.size("reasons") == 0), ("quarantined", F.size("reasons") > 0)):
        flagged.where(held).write.mode("errorifexists").parquet(f"{root}/{STATUS_COLUMN}={status}")
    written = flights.sparkSession.read.parquet(output_dir)
    by_status = {r[STATUS_COLUMN]: int(r["count"]) for r in written.groupBy(STATUS_COLUMN).count().collect()}
    reasons = (
        written.where(F.col(STATUS_COLUMN) == "quarantined")
        .select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .count()
        .collect()
    )
    return QuarantineReport(
        by_status.get("clean", 0), by_status.get("quarantined", 0), {r["reason"]: int(r["count"]) for r in reasons}
    )


def read_quarantined(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).where(F.col(STATUS_COLUMN) == "quarantined").drop(STATUS_COLUMN)


def read_clean(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).where(F.col(STATUS_COLUMN) == "clean").drop(STATUS_COLUMN, "reasons")
