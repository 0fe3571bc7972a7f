"""Load modes, retries, date replacement and merges on catalog tables."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tarmac.plans.warehouse import (
    DuplicateBatchKeyError,
    TableExistsError,
    WarehouseTarget,
    create_table,
    load_batch,
    repair_duplicate_keys,
    replace_batch_dates,
    upsert_by_key,
)
from tarmac.schemas import STAGED_SCHEMA, WAREHOUSE_SCHEMA

D1, D2, D3 = dt.date(2019, 1, 1), dt.date(2020, 3, 15), dt.date(2021, 7, 4)
BATCH = [
    ("DEN", D3, 1, 0, 0, 0, 0.0, 0.0, 0.0),
    ("ATL", D2, 2, 0, 0, 0, 0.0, 0.0, 0.0),
    ("BOS", D2, 2, 0, 1, 0, 0.0, 50.0, 0.0),
    ("ATL", D1, 3, 2, 1, 0, 66.67, 33.33, 0.0),
    ("BOS", D1, 1, 1, 0, 1, 100.0, 0.0, 100.0),
]
BAD = [(None, D1, 1, 0, 0, 0, 0.0, 0.0, 0.0), ("KATL", D1, 1, 0, 0, 0, 0.0, 0.0, 0.0), ("SFO", None, 1, 0, 0, 0, 0.0, 0.0, 0.0)]


def batch(spark, rows=BATCH):
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def new_target(scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    return WarehouseTarget(name, os.path.join(scratch, name))


def existing(spark, scratch, rows):
    target = new_target(scratch)
    create_table(spark, target, spark.createDataFrame(rows, WAREHOUSE_SCHEMA))
    return target


SEVEN = [(f"X{i}A", D1, 1, 0, 0, 0, None, None, None) for i in range(7)]


def test_first_load_creates_the_table(spark, scratch):
    target = new_target(scratch)
    report = load_batch(spark, batch(spark, BATCH + BAD), target, mode="append")
    assert (report.source_rows, report.quarantined_rows, report.rows_after, report.status) == (5, 3, 5, "match")
    assert report.quarantine_reasons == {"null_airport": 1, "airport_too_long": 1, "null_date": 1}
    assert target.read(spark).schema == WAREHOUSE_SCHEMA or [f.dataType for f in target.read(spark).schema] == [
        f.dataType for f in WAREHOUSE_SCHEMA
    ]


def test_append_twice_duplicates_keys(spark, scratch):
    target = new_target(scratch)
    load_batch(spark, batch(spark), target, mode="append")
    report = load_batch(spark, batch(spark), target, mode="append")
    assert (report.rows_before, report.expected_rows, report.rows_after, report.status) == (5, 10, 10, "match")
    assert target.read(spark).groupBy("airport", "date").count().where("count > 1").count() == 5


def test_retried_append_is_applied_once(spark, scratch):
    target = existing(spark, scratch, SEVEN)
    load_batch(spark, batch(spark), target, mode="append", load_id="batch-1")
    again = load_batch(spark, batch(spark), target, mode="append", load_id="batch-1")
    assert again.details["already_loaded"] == 1
    assert target.count(spark) == 12


def test_overwrite_error_ignore(spark, scratch):
    t1 = existing(spark, scratch, SEVEN)
    assert load_batch(spark, batch(spark), t1, mode="overwrite").rows_after == 5
    t2 = existing(spark, scratch, SEVEN)
    with pytest.raises(TableExistsError) as failed:
        load_batch(spark, batch(spark), t2, mode="error")
    assert failed.value.report.status == "failed"
    assert t2.count(spark) == 7
    t3 = existing(spark, scratch, SEVEN)
    report = load_batch(spark, batch(spark), t3, mode="ignore")
    assert (report.expected_rows, report.rows_after, report.status) == (7, 7, "match")


def test_percentages_are_conformed(spark, scratch):
    target = new_target(scratch)
    load_batch(spark, batch(spark, [("ATL", D1, 3, 2, 1, 0, 66.666, 1234.5, None)]), target, mode="overwrite")
    row = target.read(spark).first()
    assert (float(row["delay_percentage"]), row["cancellation_percentage"], row["diversion_percentage"]) == (66.67, None, None)


def test_replace_batch_dates_keeps_other_dates(spark, scratch):
    old = [("ATL", D1, 9, 9, 9, 9, None, None, None), ("ZZZ", D1, 9, 9, 9, 9, None, None, None), ("ATL", dt.date(2018, 1, 1), 1, 0, 0, 0, None, None, None)]
    target = existing(spark, scratch, old + old[2:])
    report = replace_batch_dates(spark, batch(spark), target)
    rows = target.read(spark)
    assert rows.where(F.col("date") == D1).count() == 2
    assert rows.where(F.col("airport") == "ZZZ").count() == 0
    assert rows.where(F.col("date") == dt.date(2018, 1, 1)).count() == 2
    assert report.details == {"rows_removed": 2, "rows_added": 5}


def test_upsert_replaces_keys_and_is_idempotent(spark, scratch):
    old = [("ATL", D1, 9, 9, 9, 9, None, None, None)] * 2 + [("ZZZ", D1, 9, 9, 9, 9, None, None, None)]
    target = existing(spark, scratch, old)
    report = upsert_by_key(spark, batch(spark), target)
    first = sorted(tuple(r) for r in target.read(spark).collect())
    upsert_by_key(spark, batch(spark), target)
    assert sorted(tuple(r) for r in target.read(spark).collect()) == first
    assert len(first) == 6
    assert report.details["keys_updated"] == 1 and report.details["keys_inserted"] == 4
    assert report.details["keys_untouched"] == 1 and report.details["rows_untouched"] == 1


def test_upsert_rejects_a_batch_with_repeated_keys(spark, scratch):
    target = existing(spark, scratch, SEVEN)
    with pytest.raises(DuplicateBatchKeyError):
        upsert_by_key(spark, batch(spark, BATCH + BATCH[:1]), target)
    assert target.count(spark) == 7


def test_reader_resolved_before_a_load_keeps_its_snapshot(spark, scratch):
    target = existing(spark, scratch, SEVEN)
    before = target.read(spark)
    load_batch(spark, batch(spark), target, mode="overwrite")
    assert before.count() == 7 and target.count(spark) == 5


def test_connector_target_modes(spark, scratch):
    from tarmac.plans.warehouse import ConnectorTarget

    path = os.path.join(scratch, "connector_table")
    target = ConnectorTarget("parquet", {"path": path})
    assert not target.exists(spark)
    first = load_batch(spark, batch(spark, BATCH + BAD), target, mode="append")
    assert (first.rows_before, first.source_rows, first.rows_after, first.status) == (0, 5, 5, "match")
    assert load_batch(spark, batch(spark), target, mode="append").rows_after == 10
    assert load_batch(spark, batch(spark), target, mode="ignore").rows_after == 10
    with pytest.raises(TableExistsError):
        load_batch(spark, batch(spark), target, mode="error")
    assert load_batch(spark, batch(spark), target, mode="overwrite").rows_after == 5
    assert [f.dataType for f in target.read(spark).schema] == [f.dataType for f in WAREHOUSE_SCHEMA]


def test_repair_keeps_the_row_with_most_flights(spark, scratch):
    day = dt.date(2019, 1, 1)
    table = [("ATL", day, 5, 1), ("ATL", day, 7, None), ("ATL", day, 7, 0), ("atl", day, None, 3), ("BOS", day, 1, 1), ("BOS", day, 1, 1)]
    rows = spark.createDataFrame([(*r, 0, 0, None, None, None) for r in table], WAREHOUSE_SCHEMA)
    target = WarehouseTarget(f"repaired_{uuid.uuid4().hex[:8]}", f"{scratch}/repaired")
    create_table(spark, target, rows)
    for before in (6, 3):
        report = repair_duplicate_keys(spark, target)
        assert (report.rows_before, report.rows_after, report.status) == (before, 3, "match")
        assert {tuple(r)[:4] for r in target.read(spark).collect()} == {("ATL", day, 7, 0), ("atl", day, None, 3), ("BOS", day, 1, 1)}


def test_replacing_rows_by_key_runs_no_counts(spark, scratch):
    from tarmac.plans.warehouse import WarehouseTarget, create_table, merge_rows_by_key, replace_rows_by_key
    from tarmac.schemas import WAREHOUSE_COLUMNS

    def rows(*keys, flights):
        values = [(airport, flights, "load") for airport in keys]
        found = spark.createDataFrame(values, "airport string, total_flights int, load_id string")
        missing = [F.lit(None).alias(c) for c in WAREHOUSE_COLUMNS if c not in ("airport", "date", "total_flights")]
        return found.select("*", F.lit("2019-01-01").cast("date").alias("date"), *missing)

    jobs = {}
    for change in (merge_rows_by_key, replace_rows_by_key):
        target = WarehouseTarget(f"t_{change.__name__}_{os.path.basename(scratch).replace('-', '_')}", f"{scratch}/{change.__name__}")
        create_table(spark, target, rows("ATL", "ATL", "BOS", flights=1))
        spark.sparkContext.setJobGroup(target.table, "change")
        change(spark, target, rows("ATL", "DEN", flights=2).select(*WAREHOUSE_COLUMNS, "load_id"))
        jobs[change] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(target.table))
        spark.sparkContext.setJobGroup("", "")
        assert sorted((r.airport, r.total_flights) for r in target.read(spark).collect()) == [("ATL", 2), ("BOS", 1), ("DEN", 2)]
    assert jobs[replace_rows_by_key] < jobs[merge_rows_by_key]
