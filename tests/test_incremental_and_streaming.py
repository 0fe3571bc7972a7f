"""Incremental runs and streaming jobs over small flight files written by
the test, checked against the batch statistics over all files."""

import os
import time
import uuid

from tarmac.operators.stats import airport_daily_stats
from tarmac.sources.flight_files import read_flight_files
from tarmac.streaming.flight_stream import  read_flight_stream, start_airport_daily_stats
from tarmac.streaming.sinks import KeyedTable
from tarmac.sources.flight_files import LANDING_FILE_COLUMNS

FLAGS = ["True", "False", "1.0", "0.0", "1.00", "0.00", "", "NA", " true"]


def write_file(folder, name, rows):
    """Writes one delivered file with the landing columns (values made up for the test)."""
    os.makedirs(folder, exist_ok=True)
    lines = [",".join(LANDING_FILE_COLUMNS)]
    for i, (date, origin) in enumerate(rows):
        values = {c: "" for c in LANDING_FILE_COLUMNS}
        values.update(
            FlightDate=date, Origin=origin, Carrier="XA", FlightNumber=str(100 + i), Dest="ZZZ", CRSDepTime="900",
            Distance="500.0", DepDel15=FLAGS[i % len(FLAGS)], Cancelled=FLAGS[(i + 1) % len(FLAGS)],
            Diverted=FLAGS[(i + 3) % len(FLAGS)], loaded_at="2020-01-01T00:00:00.000000Z",
        )
        lines.append(",".join(values[c] for c in LANDING_FILE_COLUMNS))
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def delivery(n, day):
    return [(f"2019-01-{day:02d}", ["ATL", "BOS", "ATL ", "", "atl"][i % 5]) for i in range(n)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_streaming_statistics_survive_a_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for k in range(6):
        write_file(landing, f"f{k}.csv", delivery(10 + k, 1 + k % 3))
    sink = KeyedTable(f"s_{uuid.uuid4().hex[:8]}", os.path.join(scratch, "sink"), ("airport", "date"))
    checkpoint = os.path.join(scratch, "checkpoint")
    query = start_airport_daily_stats(read_flight_stream(spark, landing, 1), sink, checkpoint)
    deadline = time.time() + 60
    while (query.lastProgress is None or query.lastProgress["batchId"] < 1) and query.isActive and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    query = start_airport_daily_stats(read_flight_stream(spark, landing, 2), sink, checkpoint)
    query.awaitTermination()
    expected = airport_daily_stats(read_flight_files(spark, landing))
    assert rows(sink.read(spark)) == rows(expected)


def test_watermark_finalises_days_and_drops_late_rows(spark, scratch):
    from tarmac.streaming.flight_stream import start_watermarked_stats

    landing = os.path.join(scratch, "landing")
    write_file(landing, "early.csv", [("2019-01-01", "ATL")] * 3 + [("2019-01-02", "ATL")] * 2)
    write_file(landing, "later.csv", [("2019-03-01", "ATL")] * 4)
    write_file(landing, "next.csv", [("2019-03-02", "ATL")] * 1)
    write_file(landing, "late.csv", [("2019-01-02", "ATL")] * 5)
    # late rows are judged against the watermark of the previous micro-batch
    for i, name in enumerate(["early.csv", "later.csv", "next.csv", "late.csv"]):
        stamp = 1_600_000_000 + 3600 * i
        os.utime(os.path.join(landing, name), (stamp, stamp))
    out = os.path.join(scratch, "final")
    query = start_watermarked_stats(
        read_flight_stream(spark, landing, 1), out, os.path.join(scratch, "checkpoint"), "30 days"
    )
    query.awaitTermination()
    got = {(r["airport"], str(r["date"])): r["total_flights"] for r in spark.read.parquet(out).collect()}
    assert got == {("ATL", "2019-01-01"): 3, ("ATL", "2019-01-02"): 2}


def test_many_folders_are_listed_by_few_tasks(spark, scratch):
    landing, context = os.path.join(scratch, "landing"), spark.sparkContext
    for k in range(100):
        write_file(f"{landing}/src_file={k}.csv", "part-0.csv", delivery(1, 3))
    for read in (read_flight_stream, read_flight_files):
        group = f"listing-{uuid.uuid4().hex[:8]}"
        context.setJobGroup(group, "list the landed files")
        read(spark, landing)
        tracker = context.statusTracker()
        stages = [stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
        assert 0 < max(tracker.getStageInfo(stage).numTasks for stage in stages) <= 64
    context.setLocalProperty("spark.jobGroup.id", None)
