"""Messages of the flight topic: flights land, everything else is kept apart."""

import glob
import json
import os
from tarmac.sources.flight_files import read_flight_files
from tarmac.streaming.topic_ingest import start_topic_ingest


def test_only_flights_land(spark, scratch):
    # Made-up messages: two flights, then texts that are no flight record.
    flight = {"FlightDate": "2019-01-05", "Origin": "ATL", "DepDel15": 1, "Cancelled": False, "Diverted": None}
    good = [json.dumps(flight), json.dumps(flight | {"FlightDate": "NA", "DepDel15": "0.0", "More": [1]})]
    bad = [good[0][:-9], "plain text", "[1, 2]", "{}", json.dumps({"Origin": "ATL"}), "null"]
    os.makedirs(f"{scratch}/messages")
    with open(f"{scratch}/messages/m.txt", "w") as f:
        f.write("\n".join(good + bad) + "\n\n")
    messages = spark.readStream.text(f"{scratch}/messages")
    for query in start_topic_ingest(messages, f"{scratch}/landing", f"{scratch}/rejected", f"{scratch}/state", available_now=True):
        query.awaitTermination()
    rows = read_flight_files(spark, f"{scratch}/landing").select("Origin", "FlightDate", "DepDel15", "Cancelled", "Diverted").collect()
    assert sorted((r[0], str(r[1]), *r[2:]) for r in rows) == [("ATL", "2019-01-05", "1", "false", None), ("ATL", "None", "0.0", "false", None)]
    assert sorted(r["value"] for r in spark.read.parquet(f"{scratch}/rejected").collect()) == sorted([*bad, ""])


def test_landed_flights_are_compressed_and_leave_no_shuffle_files(spark, scratch):
    # Flights made up for the test.
    sent = spark.range(40_000).selectExpr("to_json(named_struct('FlightDate', '2019-01-05', 'Origin', concat('A', id % 90), 'DepDel15', '1.0', 'Cancelled', 'False', 'Diverted', 'False', 'src_file', concat('f', id % 3))) AS value")
    sent.write.parquet(f"{scratch}/messages")
    messages = spark.readStream.schema("value string").parquet(f"{scratch}/messages")
    held = set(shuffle_files(spark))
    for query in start_topic_ingest(messages, f"{scratch}/landing", f"{scratch}/rejected", f"{scratch}/state", available_now=True):
        query.awaitTermination()
    assert not set(shuffle_files(spark)) - held
    landed = glob.glob(f"{scratch}/landing/src_file=*/*.csv.gz")
    assert 0 < sum(map(os.path.getsize, landed)) < 40_000 * 10
    assert read_flight_files(spark, f"{scratch}/landing").where("DepDel15 = '1.0' AND src_file LIKE 'f_'").count() == 40_000


def shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return [path for folder in manager.localDirsString() for path in glob.glob(f"{folder}/*/shuffle_*.data")]
