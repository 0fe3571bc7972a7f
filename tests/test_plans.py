"""The physical plans stay the ones wanted at scale: one scan of only the
used columns, map-side combine before a single shuffle, no Python."""

from tarmac.queries import flights


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_airport_daily_stats_plan(spark, sf001):
    df = flights.airport_daily_stats(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    physical = plan_text(df)
    assert physical.count("Exchange") == 1
    assert "partial_count" in physical
    scan = [line for line in physical.splitlines() if "FileScan parquet" in line][0]
    for column in ["FlightDate", "Origin", "Cancelled", "Diverted", "DepDel15"]:
        assert column in scan
    for unused in ["Carrier", "Dest", "OriginCityName", "loaded_at"]:
        assert f"{unused}:" not in scan.split("ReadSchema")[1]


def test_arrival_cutoff_is_pushed_to_the_scan(spark, sf001):
    physical = plan_text(flights.airport_daily_stats_as_of(spark, sf001))
    assert "PushedFilters: [IsNotNull(loaded_at), LessThanOrEqual(loaded_at" in physical


def test_top_k_does_not_sort_everything(spark, sf001):
    physical = plan_text(flights.latest_airport_days(spark, sf001))
    assert "TakeOrderedAndProject" in physical
