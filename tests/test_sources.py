"""Flight-file readers: listed files and schema inference."""

import os

import pytest

from tarmac.sources.flight_files import infer_flight_file_schema, read_flight_files, read_listed_flight_files
from tests.test_incremental_and_streaming import delivery, write_file


@pytest.fixture()
def landing(scratch):
    folder = os.path.join(scratch, "landing")
    write_file(folder, "ontime_2019_01_a.csv", delivery(5, 1))
    write_file(folder, "ontime_2019_01_a_rev1.csv", delivery(2, 1))
    write_file(folder, "ontime_2019_02_a.csv", delivery(7, 2))
    return folder


def test_listed_files_only(spark, landing):
    names = ["ontime_2019_01_a.csv", "ontime_2019_01_a_rev1.csv", "ontime_2019_01_a.csv", "ontime_2019_01_missing.csv"]
    df = read_listed_flight_files(spark, landing, names)
    counts = {r["src_file"]: r["count"] for r in df.groupBy("src_file").count().collect()}
    assert counts == {"ontime_2019_01_a.csv": 5, "ontime_2019_01_a_rev1.csv": 2}


def test_no_listed_file_exists(spark, landing):
    with pytest.raises(FileNotFoundError):
        read_listed_flight_files(spark, landing, ["nothing.csv"])


def test_flag_text_kept_and_empty_differs_from_missing(spark, scratch):
    from tarmac.sources.flight_files import LANDING_FILE_COLUMNS

    folder = os.path.join(scratch, "quoted")
    os.makedirs(folder)
    values = {"FlightDate": "2019-01-01", "Origin": "ATL "}
    lines = [",".join(LANDING_FILE_COLUMNS)]
    for flag in ['" true"', '""', "", "NA"]:
        lines.append(",".join(flag if c == "DepDel15" else values.get(c, "") for c in LANDING_FILE_COLUMNS))
    with open(os.path.join(folder, "f.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = read_flight_files(spark, folder).select("DepDel15", "Origin", "TailNumber").collect()
    assert [r["DepDel15"] for r in rows] == [" true", "", None, "NA"]
    assert {r["Origin"] for r in rows} == {"ATL "}
    assert all(r["TailNumber"] is None for r in rows)


def test_inferred_types(spark, landing):
    types = {f.name: f.dataType.simpleString() for f in infer_flight_file_schema(spark, landing).fields}
    assert types["FlightDate"] == "date"
    assert types["FlightNumber"] == "int"
    assert types["Distance"] == "double"
    assert types["Origin"] == "string"
