"""End-to-end refresh: transform, then - only if it succeeded - load the
staged output into the warehouse table and reconcile counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tarmac.plans.transform import TransformReport, run_transform
from tarmac.plans.warehouse import ConnectorTarget, LoadReport, WarehouseTarget, load_batch
from tarmac.sources.flight_files import CSV_FILES, DATE_FORMATS
from tarmac.sources.staged_files import read_staged_csv


@dataclass
class RefreshReport:
    transform: TransformReport
    load: LoadReport

    @property
    def flights_read(self) -> int:
        return self.transform.input_rows

    @property
    def groups_staged(self) -> int:
        return self.transform.airport_days


def refresh_warehouse(
    spark: SparkSession,
    input_location: str | list[str],
    staging_location: str,
    target: WarehouseTarget | ConnectorTarget,
    mode: str = "overwrite",
    quarantine_dir: str | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
    name_pattern: str = CSV_FILES,
) -> RefreshReport:
    """Run the transform over the files that match ``name_pattern`` and load its
    staged output in the given load mode.  If the transform
    raises, nothing is loaded and the target keeps its contents."""
    transform = run_transform(spark, input_location, staging_location, date_formats, name_pattern)
    staged = read_staged_csv(spark, transform.output_folder)
    load = load_batch(spark, staged, target, mode=mode, quarantine_dir=quarantine_dir)
    return RefreshReport(transform, load)
