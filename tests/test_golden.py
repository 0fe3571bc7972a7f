"""Golden case: small flight files with an unused column, NULL flags, a
flight both delayed and diverted, exact repeats, a group spread over two
files and a year outside 2019-2020."""

import datetime as dt
import os

import pytest

from tarmac.operators.stats import airport_daily_stats, order_recent_first
from tarmac.plans.transform import read_staged_output, run_transform
from tarmac.sources.flight_files import MissingColumnError, read_flight_files

HEADER = "FlightDate,Carrier,Origin,Cancelled,Diverted,DepDel15"
PART_A = [
    "2019-01-01,XA,ATL,False,False,1.0",
    "2019-01-01,XA,ATL,True,False,",
    "2019-01-01,XB,BOS,False,True,1.0",
    "2020-03-15,XA,ATL,False,False,0.0",
    "2020-03-15,XA,ATL,False,False,0.0",
]
PART_B = [
    "2019-01-01,XB,ATL,False,False,1.0",
    "2020-03-15,XB,BOS,True,False,",
    "2020-03-15,XB,BOS,,,",
    "2021-07-04,XA,DEN,False,False,0.0",
]
EXPECTED = [
    ("DEN", dt.date(2021, 7, 4), 1, 0, 0, 0, 0.0, 0.0, 0.0),
    ("ATL", dt.date(2020, 3, 15), 2, 0, 0, 0, 0.0, 0.0, 0.0),
    ("BOS", dt.date(2020, 3, 15), 2, 0, 1, 0, 0.0, 50.0, 0.0),
    ("ATL", dt.date(2019, 1, 1), 3, 2, 1, 0, 66.67, 33.33, 0.0),
    ("BOS", dt.date(2019, 1, 1), 1, 1, 0, 1, 100.0, 0.0, 100.0),
]
COLUMNS = ["FlightDate", "Carrier", "Origin", "Cancelled", "Diverted", "DepDel15"]


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join([HEADER, *lines]) + "\n")


@pytest.fixture()
def landing(scratch):
    folder = os.path.join(scratch, "landing")
    write_files(folder, {"part_a.csv": PART_A, "part_b.csv": PART_B})
    return folder


def test_golden_statistics_in_order(spark, landing):
    flights = read_flight_files(spark, landing)
    got = [tuple(r) for r in order_recent_first(airport_daily_stats(flights)).collect()]
    assert got == EXPECTED


def test_flag_encodings_give_the_same_result(spark, scratch):
    recoded = {
        "part_a.csv": [l.replace("True", "1").replace("False", "0") for l in PART_A],
        "part_b.csv": [l.replace("True", "1.00").replace("False", "0.00").replace("1.0,", "1.00,") for l in PART_B],
    }
    folder = os.path.join(scratch, "recoded")
    write_files(folder, recoded)
    got = [tuple(r) for r in order_recent_first(airport_daily_stats(read_flight_files(spark, folder))).collect()]
    assert got == EXPECTED


def test_odd_flag_values_count_only_as_flights(spark, scratch):
    lines = [f"2019-05-05,XA,ATL,{v},{v},{v}" for v in ["2", "-1", "1.5", "NA", "", "yes"]]
    folder = os.path.join(scratch, "odd")
    write_files(folder, {"odd.csv": lines})
    row = airport_daily_stats(read_flight_files(spark, folder)).first()
    assert tuple(row)[2:6] == (6, 0, 0, 0)


def test_rounding_ties(spark, scratch):
    lines = ["2019-05-05,XA,ATL,False,False,1.0"] * 23 + ["2019-05-05,XA,ATL,False,False,0.0"] * 137
    lines += ["2019-05-06,XA,ATL,False,False,1.0"] + ["2019-05-06,XA,ATL,False,False,0.0"] * 31
    folder = os.path.join(scratch, "ties")
    write_files(folder, {"ties.csv": lines})
    got = {r["date"].day: r["delay_percentage"] for r in airport_daily_stats(read_flight_files(spark, folder)).collect()}
    assert got == {5: 14.37, 6: 3.13}


def test_null_keys_form_groups_sorted_last_and_first(spark, scratch):
    lines = ["2019-05-05,XA,,False,False,1.0", ",XA,ATL,False,False,0.0", "2019-05-05,XA,ATL,False,False,0.0", "2019-05-05,XA,KATL,False,False,0.0"]
    folder = os.path.join(scratch, "nulls")
    write_files(folder, {"n.csv": lines})
    got = [(r["airport"], r["date"]) for r in order_recent_first(airport_daily_stats(read_flight_files(spark, folder))).collect()]
    assert got == [(None, dt.date(2019, 5, 5)), ("ATL", dt.date(2019, 5, 5)), ("KATL", dt.date(2019, 5, 5)), ("ATL", None)]


def test_columns_are_found_by_name(spark, scratch):
    folder = os.path.join(scratch, "layouts")
    os.makedirs(folder)
    files = {
        "plain.csv": "FlightDate,Origin,DepDel15,Cancelled,Diverted\n2019-05-05,ATL,1.00,False,False\n",
        "re ordered+.csv": "DIVERTED,Cancelled,Origin,FlightDate,DepDel15\r\nTrue,0.0,ATL,5/5/2019,0.0\r\n\r\nTrue,0.0,ATL\r\n",
        "wider.csv": 'FlightDate,Note,Origin,Remark,Cancelled,Diverted,DepDel15\n2019-05-05,7,001,"a, b",1,0,1\nNA,7,ATL ,,1,0,1\n',
        "header only.csv": "Origin,FlightDate,DepDel15,Cancelled,Diverted,More\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    flights = read_flight_files(spark, folder, ["yyyy-MM-dd", "M/d/yyyy"])
    got = {tuple(r)[:6] for r in airport_daily_stats(flights).collect()}
    day = dt.date(2019, 5, 5)
    assert got == {("ATL", day, 2, 1, 0, 1), ("ATL", None, 1, 0, 0, 1), ("001", day, 1, 1, 1, 0), ("ATL ", None, 1, 1, 1, 0)}
    assert {r[0] for r in flights.select("src_file").distinct().collect()} == {"plain.csv", "re ordered+.csv", "wider.csv"}


def test_missing_column_is_named(spark, scratch):
    folder = os.path.join(scratch, "lacking")
    os.makedirs(folder)
    with open(os.path.join(folder, "f.csv"), "w") as f:
        f.write("FlightDate,Origin,DepDel15,Cancelled\n2019-05-05,ATL,1,0\n")
    with pytest.raises(MissingColumnError, match="Diverted"):
        run_transform(spark, folder, os.path.join(scratch, "staged"))
    assert not os.path.exists(os.path.join(scratch, "staged"))


def test_transform_job_stages_and_reports(spark, landing, scratch):
    staging = os.path.join(scratch, "staged")
    report = run_transform(spark, landing, staging)
    assert (report.input_rows, report.airport_days) == (9, 5)
    staged = sorted(tuple(r) for r in read_staged_output(spark, staging).collect())
    assert staged == sorted(EXPECTED)


def test_empty_input_gives_no_rows_and_all_columns(spark, scratch):
    folder = os.path.join(scratch, "empty")
    write_files(folder, {"e.csv": []})
    stats = airport_daily_stats(read_flight_files(spark, folder))
    assert stats.count() == 0
    assert len(stats.columns) == 9
