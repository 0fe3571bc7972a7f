"""Loading airport-day statistics into the warehouse table.

The warehouse table is either a table in the Spark catalog (a Hive
metastore on a cluster) stored as Parquet (:class:`WarehouseTarget`), or a
table reached through a Spark data source such as a warehouse connector or
JDBC (:class:`ConnectorTarget`, using the source's own save modes).

A catalog table changes by whole batches (:mod:`tarmac.plans.batch_table`):
each load is written first and then becomes visible in one step of the catalog,
which also decides between loads that run at once.  A load that stops
mid-way leaves the table as it was.  Appends write only their own rows; merges
write the table anew, which is bounded by airports x days however large the raw
flight volume behind it.  Readers that resolved the table before a change of all
contents keep reading what they had.

Each loaded row carries the ``load_id`` of the batch that wrote it, which also names
the batch in the catalog; a retried append finds its own batch already
present and adds nothing, also where both run at once.

Rows that break the table's declared constraints (NULL airport, NULL date,
airport longer than three characters) are quarantined with their reasons
instead of loaded; the declared primary key (airport, date) is not enforced
by the table, as in the warehouse itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.quality import conform_to_warehouse, is_loadable, key_checks, key_violations
from tarmac.plans.batch_table import BatchTable
from tarmac.schemas import KEY_COLUMNS, WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA

LOAD_ID_COLUMN = "load_id"
MODES = ("append", "overwrite", "error", "ignore")
# Error classes Spark reports when a source's path or table is absent.
MISSING_TABLE_SIGNS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


class TableExistsError(RuntimeError):
    """Raised by an ``error`` mode load when the target table exists; the
    load's report (status 'failed') is attached as ``report``."""

    def __init__(self, message: str, report: "LoadReport | None" = None):
        super().__init__(message)
        self.report = report


class DuplicateBatchKeyError(RuntimeError):
    """Raised by a merge when the batch holds a key more than once."""


@dataclass(frozen=True)
class WarehouseTarget:
    """A catalog table (``table``) whose batches live under ``root``."""

    table: str
    root: str

    @property
    def name(self) -> str:
        return self.table

    @property
    def contents(self) -> BatchTable:
        return BatchTable(self.table, self.root)

    def exists(self, spark: SparkSession) -> bool:
        return self.contents.exists(spark)

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Current contents with the load id column."""
        return self.contents.read(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """Current contents in the warehouse columns and types."""
        return self.read_all(spark).select(*WAREHOUSE_COLUMNS)

    def count(self, spark: SparkSession) -> int:
        return self.read_all(spark).count() if self.exists(spark) else 0

    def loaded_rows(self, spark: SparkSession, load_id: str) -> int:
        """How many rows of this batch the table holds."""
        return self.read_all(spark).where(F.col(LOAD_ID_COLUMN) == F.lit(load_id)).count() if self.exists(spark) else 0

    def append_rows(self, spark: SparkSession, rows: DataFrame, load_id: str) -> bool:
        """Add a batch, or begin the table with it.  False if it is there already,
        also where the same batch is being loaded at this moment."""
        folder = self.contents.write(_typed(rows))
        if self.contents.create(spark, folder):
            return True
        if self.loaded_rows(spark, load_id):
            return False
        return self.contents.add(spark, folder, max(self.contents.editions(spark)), load_id)

    def create_with(self, spark: SparkSession, rows: DataFrame) -> bool:
        """Begin the table; False, and no change, if it exists by then."""
        return self.contents.create(spark, self.contents.write(_typed(rows)))

    def replace_rows(self, spark: SparkSession, rows: DataFrame) -> None:
        self.contents.replace(spark, lambda current: _typed(rows))


@dataclass(frozen=True)
class ConnectorTarget:
    """A warehouse table reached through a Spark data source: a warehouse
    connector or JDBC (``format`` plus ``options`` such as ``dbtable``), or a
    Parquet path.  Writes use the source's own save modes, so atomicity and
    constraints are the target system's; the table holds the nine warehouse
    columns only, so an append cannot be recognised as a retry."""

    format: str
    options: dict
    label: str = "warehouse table"

    @property
    def name(self) -> str:
        return self.options.get("dbtable") or self.options.get("path") or self.label

    def _reader(self, spark: SparkSession):
        return spark.read.format(self.format).options(**self.options)

    def exists(self, spark: SparkSession) -> bool:
        """Whether the source can resolve the table; errors other than a
        missing path or table are raised."""
        try:
            self._reader(spark).load().schema
            return True
        except Exception as failure:
            message = str(failure)
            if any(sign in message for sign in MISSING_TABLE_SIGNS) or "does not exist" in message.lower():
                return False
            raise

    def read(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark).load().select(*WAREHOUSE_COLUMNS)

    def read_all(self, spark: SparkSession) -> DataFrame:
        return self.read(spark)

    def count(self, spark: SparkSession) -> int:
        return self.read(spark).count() if self.exists(spark) else 0

    def loaded_rows(self, spark: SparkSession, load_id: str) -> int:
        return 0

    def _write(self, rows: DataFrame, mode: str) -> None:
        rows.select(*WAREHOUSE_COLUMNS).write.format(self.format).options(**self.options).mode(mode).save()

    def append_rows(self, spark: SparkSession, rows: DataFrame, load_id: str) -> bool:
        self._write(rows, "append")
        return True

    def create_with(self, spark: SparkSession, rows: DataFrame) -> bool:
        """Write in the source's own mode for tables that must not exist."""
        if self.exists(spark):
            return False
        self._write(rows, "errorifexists")
        return True

    def replace_rows(self, spark: SparkSession, rows: DataFrame) -> None:
        self._write(rows, "overwrite")


def connector_target(format: str, options: dict[str, str], table: str) -> ConnectorTarget:
    """The table of a connector.  File formats keep it as a folder below their
    ``path``; the others take its name as ``dbtable``."""
    if "path" in options:
        return ConnectorTarget(format, options | {"path": f"{options['path'].rstrip('/')}/{table}"}, table)
    return ConnectorTarget(format, options | {"dbtable": table}, table)


def _with_load_id(rows: DataFrame, load_id: str | None) -> DataFrame:
    if LOAD_ID_COLUMN in rows.columns:
        return rows.select(*WAREHOUSE_COLUMNS, LOAD_ID_COLUMN)
    return rows.select(*WAREHOUSE_COLUMNS, F.lit(load_id).cast("string").alias(LOAD_ID_COLUMN))


def _typed(rows: DataFrame) -> DataFrame:
    """The table's columns in their types."""
    return rows.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMA.fields],
        F.col(LOAD_ID_COLUMN).cast("string").alias(LOAD_ID_COLUMN),
    )


def change_rows(spark: SparkSession, target: WarehouseTarget, change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the contents of an existing table by what ``change`` makes of them, in one step."""
    target.contents.replace(spark, lambda current: _typed(change(current)))


def create_table(spark: SparkSession, target: WarehouseTarget, rows: DataFrame, load_id: str | None = None) -> None:
    """Create the target from existing rows in warehouse types."""
    if not target.create_with(spark, _with_load_id(rows, load_id)):
        raise TableExistsError(f"{target.name} already exists")


@dataclass
class LoadReport:
    mode: str
    load_id: str
    source_rows: int = 0
    quarantined_rows: int = 0
    rows_before: int = 0
    expected_rows: int = 0
    rows_after: int = 0
    status: str = "match"
    quarantine_reasons: dict[str, int] = field(default_factory=dict)
    details: dict[str, int] = field(default_factory=dict)

    def as_dict(self) -> dict:
        return asdict(self)


class BatchCounts:
    """Loadable and quarantined rows of a typed batch, counted while it is written."""

    def __init__(self, typed_batch: DataFrame):
        held = [F.count_if(is_loadable()).alias("loadable"), F.count(F.lit(1)).alias("all")]
        self.reasons = [name for name, _ in key_checks()]
        self.observed = Observation()
        self.exprs = held + [F.count_if(F.coalesce(broken, F.lit(False))).alias(name) for name, broken in key_checks()]
        self.batch = typed_batch
        self.loadable = conform_to_warehouse(typed_batch.observe(self.observed, *self.exprs).where(is_loadable()))

    def report(self, report: LoadReport, written: bool) -> None:
        """Fill in the counts; a batch that no one has written is counted now."""
        found = self.observed.get if written else self.batch.agg(*self.exprs).first().asDict()
        report.source_rows = found["loadable"]
        report.quarantined_rows = found["all"] - found["loadable"]
        report.quarantine_reasons = {name: found[name] for name in self.reasons if found[name]}


def _keep_quarantined(typed_batch: DataFrame, report: LoadReport, quarantine_dir: str | None) -> None:
    """Write the rows that break the keys, with reasons, where there are any."""
    if quarantine_dir and report.quarantined_rows:
        rows = key_violations(typed_batch).withColumn(LOAD_ID_COLUMN, F.lit(report.load_id))
        rows.write.mode("ignore").parquet(f"{quarantine_dir.rstrip('/')}/load_id={report.load_id}")


def load_batch(
    spark: SparkSession,
    typed_batch: DataFrame,
    target: WarehouseTarget | ConnectorTarget,
    mode: str = "append",
    load_id: str | None = None,
    quarantine_dir: str | None = None,
) -> LoadReport:
    """Load a typed staged batch into the target under ``mode``:

    * ``append``    - add the batch rows to the table (no key check);
    * ``overwrite`` - replace the table's contents with the batch;
    * ``error``     - create the table from the batch; raise
      :class:`TableExistsError` without change when it exists;
    * ``ignore``    - create the table from the batch; do nothing when it exists.

    Rows breaking the key constraints are quarantined.  The table is counted
    before the write and read back after it; the report compares the rows
    found with the rows expected.  An append retried with the same
    ``load_id`` adds nothing the second time.
    """
    if mode not in MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {MODES}")
    load_id = load_id or uuid.uuid4().hex
    report = LoadReport(mode=mode, load_id=load_id)
    report.rows_before = target.count(spark)
    counts = BatchCounts(typed_batch)
    batch = _with_load_id(counts.loadable, load_id)

    if mode == "overwrite":
        target.replace_rows(spark, batch)
        written = loaded = True
    elif mode == "append":
        written = not target.loaded_rows(spark, load_id)
        loaded = written and target.append_rows(spark, batch, load_id)
        report.details["already_loaded"] = int(not loaded)
    else:
        written = not target.exists(spark)
        loaded = written and target.create_with(spark, batch)
    counts.report(report, written)

    report.rows_after = target.count(spark)
    if mode == "error" and not loaded:
        report.expected_rows, report.status = report.rows_before, "failed"
        raise TableExistsError(f"{target.name} already exists; load mode 'error' wrote nothing", report)
    if loaded:
        _keep_quarantined(typed_batch, report, quarantine_dir)
    report.expected_rows = (0 if mode == "overwrite" else report.rows_before) + (report.source_rows if loaded else 0)
    kept_all = report.rows_after == report.expected_rows
    if mode == "append" and isinstance(target, WarehouseTarget):
        # Other loads may add rows meanwhile; this batch must be there whole and nothing gone.
        kept_all = target.loaded_rows(spark, load_id) == report.source_rows and report.rows_after >= report.expected_rows
    report.status = "match" if kept_all else "mismatch"
    return report


def replace_batch_dates(
    spark: SparkSession,
    typed_batch: DataFrame,
    target: WarehouseTarget,
    load_id: str | None = None,
    quarantine_dir: str | None = None,
) -> LoadReport:
    """Replace the table rows of exactly the dates the loadable batch holds,
    keeping every other date, in one step."""
    if not isinstance(target, WarehouseTarget):
        raise NotImplementedError(
            "replacing dates and merging by key rewrite a catalog table; "
            "for a connector table use the warehouse's own MERGE"
        )
    load_id = load_id or uuid.uuid4().hex
    report = LoadReport(mode="replace_dates", load_id=load_id)
    report.rows_before = target.count(spark)
    counts = BatchCounts(typed_batch)
    counts.report(report, written=False)
    _keep_quarantined(typed_batch, report, quarantine_dir)
    batch = _with_load_id(conform_to_warehouse(typed_batch.where(is_loadable())), load_id)
    current = target.read_all(spark)
    dates = batch.select("date").distinct()
    kept = current.join(dates, on="date", how="left_anti")
    report.details["rows_removed"] = report.rows_before - kept.count()
    report.details["rows_added"] = report.source_rows
    change_rows(spark, target, lambda now: now.join(dates, on="date", how="left_anti").unionByName(batch))
    report.expected_rows = report.rows_before - report.details["rows_removed"] + report.source_rows
    report.rows_after = target.count(spark)
    report.status = "match" if report.rows_after == report.expected_rows else "mismatch"
    return report


def upsert_by_key(
    spark: SparkSession,
    typed_batch: DataFrame,
    target: WarehouseTarget,
    load_id: str | None = None,
    quarantine_dir: str | None = None,
) -> LoadReport:
    """Merge the loadable batch by the declared key (airport, date): each
    batch key ends with exactly the batch row, new keys are inserted and all
    other rows are kept as they are.  Fails when the batch repeats a key.
    Applying the same batch twice gives the same table as once."""
    if not isinstance(target, WarehouseTarget):
        raise NotImplementedError(
            "replacing dates and merging by key rewrite a catalog table; "
            "for a connector table use the warehouse's own MERGE"
        )
    load_id = load_id or uuid.uuid4().hex
    report = LoadReport(mode="upsert", load_id=load_id)
    report.rows_before = target.count(spark)
    loadable = conform_to_warehouse(typed_batch.where(is_loadable()))
    repeated = loadable.groupBy(*KEY_COLUMNS).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateBatchKeyError(f"batch holds key {tuple(repeated[0])[:2]} more than once")
    BatchCounts(typed_batch).report(report, written=False)
    _keep_quarantined(typed_batch, report, quarantine_dir)
    details = merge_rows_by_key(spark, target, _with_load_id(loadable, load_id))
    report.details.update(details)
    report.expected_rows = details["rows_untouched"] + report.source_rows
    report.rows_after = target.count(spark)
    report.status = "match" if report.rows_after == report.expected_rows else "mismatch"
    return report


def repair_duplicate_keys(spark: SparkSession, target: WarehouseTarget) -> LoadReport:
    """Give the table one row per key again, in one step.

    Of several rows for a key the one with the most flights stays, since later
    deliveries only add flights; ties go to the other values in column order,
    missing ones last.  Rows are never mixed, and a second repair changes nothing."""
    values = [c for c in WAREHOUSE_COLUMNS if c not in KEY_COLUMNS] + [LOAD_ID_COLUMN]

    def repaired(current: DataFrame) -> DataFrame:
        return current.groupBy(*KEY_COLUMNS).agg(F.max(F.struct(*values)).alias("kept")).select(*KEY_COLUMNS, "kept.*")

    report = LoadReport(mode="repair", load_id="", rows_before=target.count(spark))
    report.expected_rows = target.read_all(spark).select(*KEY_COLUMNS).distinct().count()
    change_rows(spark, target, repaired)
    report.rows_after = target.count(spark)
    report.status = "match" if report.rows_after == report.expected_rows else "mismatch"
    return report


def replace_rows_by_key(spark: SparkSession, target: WarehouseTarget, rows: DataFrame) -> None:
    """Replace every table row whose key (exact airport text, date) occurs in ``rows`` by the
    row given for it and keep all other rows, in one step; creates the table when absent.
    ``rows`` must hold each key once and carry the load id column.  Applying the same
    rows again changes nothing."""
    if target.exists(spark):
        keys = rows.select(*KEY_COLUMNS)
        change_rows(spark, target, lambda now: now.join(keys, on=KEY_COLUMNS, how="left_anti").unionByName(rows))
    else:
        target.replace_rows(spark, rows)


def merge_rows_by_key(spark: SparkSession, target: WarehouseTarget, rows: DataFrame) -> dict[str, int]:
    """As ``replace_rows_by_key``, with counts of the keys and rows it changed and left."""
    keys = rows.select(*KEY_COLUMNS)
    if not target.exists(spark):
        replace_rows_by_key(spark, target, rows)
        return {"keys_inserted": rows.count(), "keys_updated": 0, "keys_untouched": 0, "rows_untouched": 0}
    current = target.read_all(spark)
    table_keys = current.select(*KEY_COLUMNS).distinct()
    matched_keys = table_keys.join(keys, on=KEY_COLUMNS, how="left_semi").count()
    untouched_keys = table_keys.join(keys, on=KEY_COLUMNS, how="left_anti").count()
    kept = current.join(keys, on=KEY_COLUMNS, how="left_anti")
    kept_rows = kept.count()
    replace_rows_by_key(spark, target, rows)
    return {
        "keys_inserted": rows.count() - matched_keys,
        "keys_updated": matched_keys,
        "keys_untouched": untouched_keys,
        "rows_untouched": kept_rows,
    }
