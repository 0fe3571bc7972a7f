"""The whole refresh from the command line, over files in mixed layouts."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from tarmac.__main__ import main
from tarmac.plans.warehouse import WarehouseTarget


@pytest.fixture()
def job(scratch, spark):
    """Arguments of a refresh over two small files made up for the test, and its table."""
    landing, table = os.path.join(scratch, "landing"), f"t_{uuid.uuid4().hex}"
    os.makedirs(landing)
    for name, text in {
        "a.csv": "FlightDate,Origin,DepDel15,Cancelled,Diverted\n2019-01-05,ATL,1.0,0,0\n2019-01-05,ATL ,0,0,0\n",
        "b.csv": "Extra,ORIGIN,diverted,Cancelled,DepDel15,FlightDate\nx,ATL,0,0,False,1/5/2019\n",
        "c.txt": "no flights here\n",
    }.items():
        with open(os.path.join(landing, name), "w") as f:
            f.write(text)
    arguments = ["--input", landing, "--staging", os.path.join(scratch, "staging"), "--table", table]
    return arguments, WarehouseTarget(table, os.path.join(scratch, "table"))


def test_load_modes_and_date_formats(spark, job, capsys):
    arguments, target = job
    dates = ["--date-format", "yyyy-MM-dd", "--date-format", "M/d/yyyy"]
    for mode, status, rows in (("append", 0, 1), ("append", 0, 2), ("overwrite", 0, 1), ("error", 1, 1), ("ignore", 0, 1)):
        assert main(["refresh", *arguments, "--root", target.root, "--mode", mode, *dates]) == status
        assert target.count(spark) == rows
    row = target.read(spark).first()
    assert (row.airport, row.total_flights, row.total_delays, float(row.delay_percentage)) == ("ATL", 2, 1, 50.0)
    assert json.loads(capsys.readouterr().out.splitlines()[0])["load"]["quarantine_reasons"] == {"airport_too_long": 1}


def test_a_failed_transform_loads_nothing(spark, job):
    arguments, target = job
    assert main(["refresh", *arguments, "--root", target.root]) == 0
    assert main(["refresh", *arguments, "--root", target.root, "--files", "*.txt"]) == 1
    assert target.count(spark) == 1


def test_refresh_through_a_connector(spark, job, scratch):
    arguments, _ = job
    assert main(["refresh", *arguments, "--format", "parquet", "--option", f"path={scratch}/outside"]) == 0
    assert spark.read.parquet(f"{scratch}/outside/{arguments[-1]}").count() == 1
