"""The typed archive of delivered files.  The files are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from tarmac.plans.archive import MONTH, build_archive, read_archive


def test_archive_keeps_every_flight_once(spark, scratch):
    landing, archive = os.path.join(scratch, "landing"), os.path.join(scratch, "archive")
    os.makedirs(landing)
    for name, text in {
        "a.csv": "FlightDate,Origin,FlightNumber,DepDelayMinutes,DepDel15,Extra\n2019-01-05,ATL ,12,1.5, TRUE,x\n2019-01-05,ATL ,12,1.5, TRUE,x\n2019-02-30,atl,99999999999,NaN,,x\n\n2019-02-01\n",
        "b.csv": "DEPDEL15,flightdate\r\n1.00,1/5/2019\r\n007,\r\n",
        "c.csv": "FlightDate,Origin\n",
    }.items():
        with open(os.path.join(landing, name), "w") as f:
            f.write(text)
    for _ in range(2):
        build_archive(spark, landing, archive, ("yyyy-MM-dd", "M/d/yyyy"))
    columns = ["src_file", "FlightDate", "Origin", "FlightNumber", "DepDelayMinutes", "DepDel15", "Cancelled"]
    day = dt.date(2019, 1, 5)
    assert sorted(map(tuple, read_archive(spark, archive).select(*columns).collect()), key=repr) == sorted(
        [
            *[("a.csv", day, "ATL ", 12, 1.5, " TRUE", None)] * 2,
            ("a.csv", None, "atl", None, None, None, None),
            ("a.csv", dt.date(2019, 2, 1), None, None, None, None, None),
            ("b.csv", day, None, None, None, "1.00", None),
            ("b.csv", None, None, None, None, "007", None),
        ],
        key=repr,
    )
    january = read_archive(spark, archive).where(f"{MONTH} = '2019-01'")
    assert january.count() == 3
    assert f"PartitionFilters: [isnotnull({MONTH}" in january._jdf.queryExecution().executedPlan().toString()
