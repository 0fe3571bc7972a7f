"""Staged output folders that are replaced atomically.

A staging location holds one sub-folder per run (``run-<UTC time>-<id>``).
Spark's commit protocol writes a run's files under a temporary folder and
moves them into place at job commit, then writes ``_SUCCESS``.  Readers
resolve the location to its newest run folder that has ``_SUCCESS``, so
they see either the complete previous output or the complete new one, and
the files of a stopped run are never read.  This works the same on HDFS and
on object stores, where folders cannot be renamed atomically.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tarmac.workspace import list_names, path_exists

RUN_PREFIX = "run-"
SUCCESS_MARKER = "_SUCCESS"


def new_run_folder(location: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{location.rstrip('/')}/{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def latest_complete_run(spark: SparkSession, location: str) -> str:
    """The newest run folder of a staging location that finished writing."""
    root = location.rstrip("/")
    runs = sorted((n for n in list_names(spark, root) if n.startswith(RUN_PREFIX)), reverse=True)
    for name in runs:
        if path_exists(spark, f"{root}/{name}/{SUCCESS_MARKER}"):
            return f"{root}/{name}"
    raise FileNotFoundError(f"no complete staged output under {location}")


def write_staged_csv(df: DataFrame, location: str, keep_surrounding_spaces: bool = False) -> str:
    """Write ``df`` as a CSV folder with a header as a new run of the staging
    location and return the run folder.  The previous output stays readable
    until this write has committed."""
    folder = new_run_folder(location)
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", not keep_surrounding_spaces)
        .option("ignoreTrailingWhiteSpace", not keep_surrounding_spaces)
        .csv(folder)
    )
    return folder
