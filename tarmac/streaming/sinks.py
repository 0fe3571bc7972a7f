"""A keyed result table kept current by streaming micro-batches.

Each micro-batch adds only the rows it changed.  The newest row of a key is its current
one, so a micro-batch replayed after a failure leaves the table as it was: together with
the query's checkpoint this gives exactly-once results.  After many changes the table is
rewritten once with its current rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.batch_table import BATCH, WHOLE, BatchTable

# Changes kept apart before the table is rewritten.
CHANGES_KEPT = 50


@dataclass(frozen=True)
class KeyedTable:
    """The current rows by ``keys`` (a missing value is a key like any other)."""

    table: str
    root: str
    keys: tuple[str, ...]

    @property
    def changes(self) -> BatchTable:
        keys = ", ".join(f"`{k}`" for k in self.keys)

        def newest(columns: list[str], batches: str) -> str:
            # The rows that begin an edition are older than its numbered changes.
            order = f"nullif({BATCH}, '{WHOLE}')"
            row = f"max_by(struct({', '.join(columns)}), coalesce({order}, ''))"
            return f"SELECT row.* FROM (SELECT {row} AS row FROM ({batches}) GROUP BY {keys})"

        return BatchTable(self.table, self.root, newest)

    def exists(self, spark: SparkSession) -> bool:
        return self.changes.exists(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.changes.read(spark)

    def replace_keys(self, rows: DataFrame) -> None:
        """Replace the rows of every key present in ``rows``, which holds each key once."""
        spark, changes = rows.sparkSession, self.changes
        folder = changes.write(rows)
        while True:
            editions = changes.editions(spark)
            newest = max(editions, default=1)
            numbers = [int(batch) for batch in editions.get(newest, []) if batch != WHOLE]
            if changes.add(spark, folder, newest, f"{max(numbers, default=0) + 1:09d}"):
                break
        if len(numbers) >= CHANGES_KEPT:
            self.rewrite(spark)

    def rewrite(self, spark: SparkSession) -> None:
        """Write the current rows as one batch.  Changes made meanwhile stay newer."""
        current = self.read(spark)
        self.changes.replace(spark, lambda _: current)
