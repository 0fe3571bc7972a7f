"""File-level behaviour of the output jobs and the command-line entry."""

import glob
import os

from pyspark.sql import functions as F

from tarmac.__main__ import main
from tarmac.operators.stats import airport_daily_stats
from tarmac.plans import quarantine, staging, transform
from tarmac.queries.flights import raw_flights
from tests.test_golden import PART_A, PART_B, write_files


def test_export_is_one_ordered_file_with_header(spark, odd, scratch):
    stats = airport_daily_stats(raw_flights(spark, odd))
    path = transform.export_single_csv(stats, os.path.join(scratch, "export"))
    csv_files = glob.glob(os.path.join(scratch, "export", "**", "*.csv"), recursive=True)
    assert csv_files == [path]
    with open(path, encoding="utf-8") as f:
        header = f.readline().strip()
    assert header.split(",") == stats.columns
    back = transform.read_exported_csv(spark, path).collect()
    keys = [(r["date"], r["airport"]) for r in back]
    dated = [k for k in keys if k[0] is not None]
    assert dated == sorted(dated, key=lambda k: (-k[0].toordinal(), (k[1] is not None, k[1] or "")))
    assert all(k[0] is None for k in keys[len(dated):])
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, stats.collect()), key=repr)


def test_partial_run_is_never_read(spark, scratch):
    location = os.path.join(scratch, "staged")
    stats = spark.createDataFrame([("ATL", None, 1, 0, 0, 0, 0.0, 0.0, 0.0)], "airport string, date date, total_flights long, total_delays long, total_cancellations long, total_diversions long, delay_percentage double, cancellation_percentage double, diversion_percentage double")
    done = transform.stage_statistics(stats, location)
    stopped = os.path.join(location, "run-99999999T999999999999-stopped")
    os.makedirs(stopped)
    with open(os.path.join(stopped, "part-00000.csv"), "w") as f:
        f.write("airport,date\nXXX,2019-01-01\n")
    assert staging.latest_complete_run(spark, location) == done.replace("file:", "")
    assert transform.read_staged_output(spark, location).count() == 1


def test_quarantine_splits_every_row(spark, odd, scratch):
    flights = raw_flights(spark, odd)
    out = os.path.join(scratch, "validated")
    report = quarantine.validate_and_quarantine(flights, out)
    assert report.clean_rows + report.quarantined_rows == flights.count()
    assert quarantine.read_clean(spark, out).count() == report.clean_rows
    bad = quarantine.read_quarantined(spark, out)
    assert bad.where(F.size("reasons") == 0).count() == 0
    assert sum(report.reasons.values()) == bad.select(F.explode("reasons")).count()


def test_command_line_jobs(spark, scratch):
    landing = os.path.join(scratch, "landing")
    write_files(landing, {"part_a.csv": PART_A, "part_b.csv": PART_B})
    staged = os.path.join(scratch, "staged")
    assert main(["transform", "--input", landing, "--staging", staged]) == 0
    full = os.path.join(scratch, "full")
    os.makedirs(full)
    from tarmac.sources.flight_files import LANDING_FILE_COLUMNS

    with open(os.path.join(full, "f.csv"), "w") as f:
        f.write(",".join(LANDING_FILE_COLUMNS) + "\n")
        f.write(",".join("2019-01-01" if c == "FlightDate" else "ATL" if c == "Origin" else "" for c in LANDING_FILE_COLUMNS) + "\n")
    assert main(["transform", "--input", full, "--staging", staged]) == 0
    table = "cli_target"
    root = os.path.join(scratch, "warehouse")
    assert main(["load", "--staging", staged, "--table", table, "--root", root, "--mode", "append"]) == 0
    assert main(["load", "--staging", staged, "--table", table, "--root", root, "--mode", "error"]) == 1
    assert spark.table(table).count() == 1


def test_command_line_loads_a_connector_table(spark, scratch):
    landing, staged = os.path.join(scratch, "landing"), os.path.join(scratch, "staged")
    write_files(landing, {"part_a.csv": PART_A, "part_b.csv": PART_B})
    assert main(["transform", "--input", landing, "--staging", staged, "--date-format", "yyyy-MM-dd"]) == 0

    def load(table, mode):
        return main(["load", "--staging", staged, "--format", "parquet", "--option", f"path={scratch}/tables", "--table", table, "--mode", mode])

    def rows(table):
        return spark.read.parquet(f"{scratch}/tables/{table}").count()

    for mode in ("append", "overwrite", "error", "ignore"):
        assert load(mode, mode) == 0
    loaded = rows("append")
    assert loaded > 0
    assert [load(mode, mode) for mode in ("append", "overwrite", "error", "ignore")] == [0, 0, 1, 0]
    assert [rows(mode) for mode in ("append", "overwrite", "error", "ignore")] == [2 * loaded, loaded, loaded, loaded]


def test_command_line_stream_until_caught_up(spark, scratch):
    from tarmac.sources.flight_files import LANDING_FILE_COLUMNS

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "f.csv"), "w") as f:
        f.write(",".join(LANDING_FILE_COLUMNS) + "\n")
        for day in ("2019-01-01", "2019-01-01", "2019-01-02"):
            f.write(",".join(day if c == "FlightDate" else "ATL" if c == "Origin" else "" for c in LANDING_FILE_COLUMNS) + "\n")
    args = ["stream", "--input", landing, "--table", "cli_live", "--root", os.path.join(scratch, "live"),
            "--checkpoint", os.path.join(scratch, "ck"), "--until-caught-up"]
    assert main(args) == 0
    got = sorted((str(r["date"]), r["total_flights"]) for r in spark.table("cli_live").collect())
    assert got == [("2019-01-01", 2), ("2019-01-02", 1)]


def test_clean_and_quarantined_rows_are_written_without_a_sort(spark, odd, scratch):
    """Each output is a write of its own, so no task sorts its rows by status."""
    flights = raw_flights(spark, odd)
    report = quarantine.validate_and_quarantine(flights, f"{scratch}/out")
    assert all(os.path.exists(f"{scratch}/out/status={status}/_SUCCESS") for status in ("clean", "quarantined"))
    assert report.clean_rows + report.quarantined_rows == flights.count()


def test_repeated_rows_are_grouped_in_tasks_of_bounded_size(spark, monkeypatch):
    from tarmac.operators import profiling

    monkeypatch.setattr(profiling, "ROWS_PER_TASK", 10)
    rows = spark.range(95).select(F.when(F.col("id") % 90 > 0, F.col("id") % 90).alias("a"), (F.col("id") % 90 % 2).alias("b"))
    repeated = profiling.duplicate_raw_rows(rows)
    assert repeated.rdd.getNumPartitions() == 10
    assert sorted(map(tuple, repeated.collect()), key=str) == [(1, 1, 2), (2, 0, 2), (3, 1, 2), (4, 0, 2), (None, 0, 2)]
