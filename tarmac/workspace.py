"""Shared working folders for jobs that write intermediate or staged data.

Jobs that need scratch space (staged CSV folders, table snapshots, streaming
checkpoints) place it under the shared folder the cluster names as the
checkpoint directory, so that every executor can reach it and a lost
executor's output survives.  The folder is read from the running session;
it is never replaced by a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir`` or the
    folder set with ``setCheckpointDir``).

    When the session has none, one is set under the session's warehouse
    folder (``spark.sql.warehouse.dir``), the location the cluster already
    uses for table data, so the work stays on shared storage."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_tarmac_work")
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def new_run_dir(base: str, label: str) -> str:
    """A fresh, unique folder path under ``base`` for one run of a job."""
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename a file or folder within one file system (atomic on HDFS and
    local file systems)."""
    jvm = spark.sparkContext._jvm
    jsrc = jvm.org.apache.hadoop.fs.Path(src)
    fs = jsrc.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.rename(jsrc, jvm.org.apache.hadoop.fs.Path(dst)))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside a folder (metadata only)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]
