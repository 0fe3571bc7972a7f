"""Catalog tables keep every row when several sessions change them."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from threading import Barrier

import pytest

from tarmac.plans.batch_table import BatchTable
from tarmac.plans.warehouse import LOAD_ID_COLUMN, WAREHOUSE_SCHEMA, TableExistsError, WarehouseTarget, load_batch
from tarmac.streaming import sinks
from tarmac.streaming.flight_stream import read_flight_stream
from tarmac.streaming.sinks import KeyedTable


def batch(spark, airport: str):
    zero = Decimal("0.00")
    return spark.createDataFrame([(airport, dt.date(2019, 1, 1), 1, 0, 0, 0, zero, zero, zero)], WAREHOUSE_SCHEMA)


@pytest.fixture()
def target(spark, scratch):
    return WarehouseTarget(f"t_{uuid.uuid4().hex}", os.path.join(scratch, "warehouse"))


def test_a_session_sees_and_keeps_what_another_appended(spark, target):
    other = spark.newSession()
    load_batch(spark, batch(spark, "AAA"), target)
    assert target.count(other) == 1
    load_batch(spark, batch(spark, "BBB"), target)
    load_batch(spark, batch(spark, "CCC"), target)
    assert load_batch(other, batch(other, "DDD"), target).status == "match"
    assert target.count(spark) == target.count(other) == 4


def test_appends_at_once_keep_every_row(spark, target):
    load_batch(spark, batch(spark, "AAA"), target)
    sessions = [spark.newSession() for _ in range(3)]
    with ThreadPoolExecutor(3) as pool:
        reports = list(pool.map(lambda s: load_batch(s, batch(s, "BBB"), target), sessions))
    assert [r.status for r in reports] == ["match"] * 3
    assert target.count(spark) == 4


def at_once(spark, jobs):
    """Results or errors of jobs that each have a session and start together."""
    gate = Barrier(len(jobs))

    def run(job):
        session = spark.newSession()
        gate.wait()
        try:
            return job(session)
        except TableExistsError as failed:
            return failed

    with ThreadPoolExecutor(len(jobs)) as pool:
        return list(pool.map(run, jobs))


def test_one_batch_loaded_by_several_at_once_is_there_once(spark, target):
    for new_table in (True, False):
        load_id = f"batch-{new_table}"
        before = target.count(spark)
        reports = at_once(spark, [lambda s: load_batch(s, batch(s, "AAA"), target, load_id=load_id)] * 4)
        assert sum(r.details["already_loaded"] for r in reports) == 3
        assert target.count(spark) == before + 1


def test_only_the_first_of_several_creating_loads_counts(spark, target):
    codes = ["AAA", "BBB", "CCC"]
    results = at_once(spark, [lambda s, c=c: load_batch(s, batch(s, c), target, mode="error") for c in codes])
    winner = [c for c, r in zip(codes, results) if not isinstance(r, TableExistsError)]
    assert len(winner) == 1 and [r.airport for r in target.read(spark).collect()] == winner
    results = at_once(spark, [lambda s, c=c: load_batch(s, batch(s, c), target, mode="ignore") for c in codes])
    assert [r.status for r in results] == ["match"] * 3 and target.count(spark) == 1


def test_a_load_stopped_at_any_step_can_run_again(spark, target, monkeypatch):
    class Stopped(BaseException):
        """Stands for the end of the process."""

    steps = ["write", "create", "add"]
    for k, step in enumerate(steps * 2):
        original = getattr(BatchTable, step)

        def stopped(*args, **kwargs):
            # The folder is written and, from the second table on, the catalog knows the table.
            if step == "write":
                original(*args, **kwargs)
            raise Stopped

        monkeypatch.setattr(BatchTable, step, stopped)
        with pytest.raises(Stopped):
            load_batch(spark, batch(spark, "AAA"), target, load_id=f"load-{k}")
        monkeypatch.undo()
        assert target.count(spark) == k
        assert load_batch(spark, batch(spark, "AAA"), target, load_id=f"load-{k}").status == "match"
        assert target.count(spark) == k + 1


def test_a_change_of_all_rows_keeps_what_was_appended_meanwhile(spark, target):
    load_batch(spark, batch(spark, "AAA"), target)

    def change(current):
        load_batch(spark.newSession(), batch(spark, "BBB"), target)
        return current.unionByName(current)

    target.contents.replace(spark, change)
    assert sorted(r.airport for r in target.read(spark).collect()) == ["AAA", "AAA", "BBB"]


def test_any_program_reads_the_table_by_its_name(spark, target):
    other = spark.newSession()
    for mode, rows in (("append", 1), ("append", 2), ("overwrite", 1), ("append", 2)):
        load_batch(spark, batch(spark, "AAA"), target, mode=mode)
        assert other.table(target.table).drop(LOAD_ID_COLUMN).count() == rows


def test_keyed_tables_are_rewritten_after_many_changes(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "CHANGES_KEPT", 3)
    table = KeyedTable(f"k_{uuid.uuid4().hex}", os.path.join(scratch, "keyed"), ("k",))
    for v in range(9):
        table.replace_keys(spark.createDataFrame([(None, v), (v % 2, v)], "k int, v int"))
        assert (None, v) in set(map(tuple, table.read(spark).collect()))
    assert set(map(tuple, spark.newSession().table(table.table).collect())) == {(None, 8), (0, 8), (1, 7)}
    assert max(table.changes.editions(spark)) > 2


def test_keyed_tables_keep_changes_made_at_once(spark, scratch):
    table = KeyedTable(f"k_{uuid.uuid4().hex}", os.path.join(scratch, "keyed"), ("k",))
    table.replace_keys(spark.createDataFrame([(0, 0)], "k int, v int"))
    sessions = [spark.newSession() for _ in range(3)]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda i: table.replace_keys(sessions[i].createDataFrame([(i, 9)], "k int, v int")), range(3)))
    assert sorted(map(tuple, table.read(spark).collect())) == [(0, 9), (1, 9), (2, 9)]


def test_stream_reads_files_of_any_age(spark, scratch):
    from tarmac.sources.flight_files import LANDING_FILE_COLUMNS

    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    for name, age in (("new", 0), ("old", 400)):
        path = os.path.join(landing, f"{name}.csv")
        with open(path, "w") as f:
            f.write(",".join(LANDING_FILE_COLUMNS) + "\n" + "2019-01-01" + "," * (len(LANDING_FILE_COLUMNS) - 1) + "\n")
        stamp = dt.datetime.now().timestamp() - age * 86400
        os.utime(path, (stamp, stamp))
        query = read_flight_stream(spark, landing).select("FlightDate").writeStream.format("parquet").option("path", out).option("checkpointLocation", os.path.join(scratch, "state")).trigger(availableNow=True).start()
        query.awaitTermination(120)
    assert spark.read.parquet(out).count() == 2
