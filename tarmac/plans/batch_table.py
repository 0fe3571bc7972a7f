"""Catalog tables that change by whole batches.

Every change is written as a Parquet folder of its own and then named to the catalog by
one ``ADD PARTITION``.  The catalog takes each partition once only, so it decides which
of two writers comes first, and a writer that stops earlier leaves the table as it was:
it can simply run again.

Partitions belong to an edition.  An append adds one to the newest edition; a change of
all contents begins the next.  A view under the table's name shows the newest edition, so
other Spark programs read it like any table, and reading changes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.workspace import new_run_dir

# The partition that begins an edition; appends have names of their own.
WHOLE = "whole"
EDITION, BATCH = "edition", "batch"


@dataclass(frozen=True)
class BatchTable:
    """A table ``name`` (a view) whose batches are folders under ``root``, listed in the
    catalog table ``<name>_batches``.  ``view`` makes the view's query from the
    columns and the query of the newest edition's batches."""

    name: str
    root: str
    view: Callable[[list[str], str], str] = lambda columns, batches: f"SELECT {', '.join(columns)} FROM ({batches})"

    @property
    def batches(self) -> str:
        return f"{self.name}_batches"

    def editions(self, spark: SparkSession) -> dict[int, list[str]]:
        """The names of the batches of each edition; none for a table without rows yet."""
        if not spark.catalog.tableExists(self.batches):
            return {}
        found: dict[int, list[str]] = {}
        for (spec,) in spark.sql(f"SHOW PARTITIONS {self.batches}").collect():
            edition, batch = re.fullmatch(f"{EDITION}=(.*)/{BATCH}=(.*)", spec).groups()
            found.setdefault(int(edition), []).append(unquote(batch))
        return found

    def exists(self, spark: SparkSession) -> bool:
        return bool(self.editions(spark))

    def columns(self, spark: SparkSession) -> list[str]:
        return [f"`{c}`" for c in spark.table(self.batches).columns if c not in (EDITION, BATCH)]

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows now.  A later change of all contents doesn't alter what this returns."""
        newest = max(self.editions(spark))
        return spark.sql(self.view(self.columns(spark), f"SELECT * FROM {self.batches} WHERE {EDITION} = {newest}"))

    def write(self, rows: DataFrame) -> str:
        """``rows`` as a folder that no reader knows yet."""
        folder = new_run_dir(self.root, BATCH)
        rows.write.parquet(folder)
        return folder

    def add(self, spark: SparkSession, folder: str, edition: int, batch: str) -> bool:
        """Make a written folder part of the table; False if that batch is there already."""
        if not spark.catalog.tableExists(self.batches):
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema.fields)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.batches} ({fields}, {EDITION} int, {BATCH} string) "
                f"USING parquet PARTITIONED BY ({EDITION}, {BATCH}) LOCATION '{self.root}'"
            )
        newest = f"SELECT * FROM {self.batches} WHERE {EDITION} = (SELECT max({EDITION}) FROM {self.batches})"
        spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {self.view(self.columns(spark), newest)}")
        named = batch.replace("\\", "\\\\").replace("'", "\\'")
        try:
            spark.sql(f"ALTER TABLE {self.batches} ADD PARTITION ({EDITION} = {edition}, {BATCH} = '{named}') LOCATION '{folder}'")
            return True
        except AnalysisException as failure:
            if failure.getCondition() == "PARTITIONS_ALREADY_EXIST":
                return False
            raise

    def create(self, spark: SparkSession, folder: str) -> bool:
        """Begin the table with a written folder; False if it has been begun."""
        return not self.exists(spark) and self.add(spark, folder, 1, WHOLE)

    def replace(self, spark: SparkSession, change: Callable[[DataFrame | None], DataFrame]) -> None:
        """Begin a new edition with what ``change`` makes of the contents (None for a new
        table).  ``change`` is called again if another writer came first.  Batches
        appended meanwhile are kept.  The edition before stays for those who still read it."""
        while True:
            editions = self.editions(spark)
            now = max(editions, default=0)
            # Batches that come later are not in ``known`` and so not in what is changed.
            known = editions.get(now, [])
            current = None
            if now:
                listed = spark.table(self.batches).where((F.col(EDITION) == now) & F.col(BATCH).isin(known))
                current = listed.drop(EDITION, BATCH)
            folder = self.write(change(current))
            if self.add(spark, folder, now + 1, WHOLE):
                break
        for batch in set(self.editions(spark).get(now, [])) - set(known):
            self.add(spark, self._folder(spark, now, batch), now + 1, batch)
        old = [(edition, batch) for edition, batches in editions.items() if edition < now for batch in batches]
        for edition in {edition for edition, _ in old}:
            spark.sql(f"ALTER TABLE {self.batches} DROP IF EXISTS PARTITION ({EDITION} = {edition})")

    def _folder(self, spark: SparkSession, edition: int, batch: str) -> str:
        """Where the files of a batch lie."""
        files = spark.table(self.batches).where((F.col(EDITION) == edition) & (F.col(BATCH) == batch)).inputFiles()
        return unquote(files[0].rpartition("/")[0])
