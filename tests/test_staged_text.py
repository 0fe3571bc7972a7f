"""Typed reading of staged text, permissive and strict."""

import pytest

from tarmac.functions.staged_text import parse_staged_text

TEXT_SCHEMA = (
    "airport string, date string, total_flights string, total_delays string, total_cancellations string, "
    "total_diversions string, delay_percentage string, cancellation_percentage string, diversion_percentage string"
)


def test_fields_that_do_not_parse_become_null(spark):
    rows = [
        ("ATL", "2019-01-01", "3", "2", "1", "0", "66.67", "33.33", "0.0"),
        ("", "bad", "3000000000", "", " 4 ", "x", "12.5.1", " 7.25 ", ""),
        ("ABC ", "2019-02-30", "1.0", "-1", None, "0", "1e3", ".5", "NaN"),
        (None, "2020-1-5", "+2", "0", "0", "0", "0", "0", "0"),
        ("bos", "12/31/2019", "7", "7", "7", "7", "100", "100.", "-0.0"),
        ("BOS", " 2020-03-15 ", "2", "0", "1", "0", "0.0", "50.0", "0.0"),
    ]
    df = spark.createDataFrame(rows, TEXT_SCHEMA)
    got = [tuple(r) for r in parse_staged_text(df).collect()]
    import datetime as dt

    assert got[0] == ("ATL", dt.date(2019, 1, 1), 3, 2, 1, 0, 66.67, 33.33, 0.0)
    assert got[1] == (None, None, None, None, 4, None, None, 7.25, None)
    assert got[2] == ("ABC ", None, None, -1, None, 0, None, 0.5, None)
    assert got[3] == (None, None, 2, 0, 0, 0, 0.0, 0.0, 0.0)
    assert got[4] == ("bos", None, 7, 7, 7, 7, 100.0, 100.0, -0.0)
    assert got[5][1] == dt.date(2020, 3, 15)
