"""Laws of the airport-day statistics on generated flight rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.operators.stats import airport_daily_stats, airport_monthly_stats, airport_yearly_stats

SCHEMA = "FlightDate date, Origin string, Cancelled string, Diverted string, DepDel15 string"
flag = st.sampled_from(["True", "False", "1.0", "0.0", "1.00", "0.00", "", "NA", "2", " true", None])
origin = st.sampled_from(["ATL", "BOS", "atl", "ATL ", "KATL", None])
day = st.one_of(st.none(), st.dates(min_value=dt.date(2018, 12, 30), max_value=dt.date(2021, 1, 3)))
rows = st.lists(st.tuples(day, origin, flag, flag, flag), min_size=0, max_size=60)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=15, deadline=None)
@given(rows, st.integers(min_value=1, max_value=5))
def test_statistics_laws(spark, data, splits):
    flights = spark.createDataFrame(data, SCHEMA)
    stats = airport_daily_stats(flights)
    collected = stats.collect()
    assert sum(r["total_flights"] for r in collected) == len(data)
    for r in collected:
        for c in ["total_delays", "total_cancellations", "total_diversions"]:
            assert r[c] is not None and 0 <= r[c] <= r["total_flights"]
    keys = [(r["airport"], r["date"]) for r in collected]
    assert len(keys) == len(set(keys))
    reshuffled = spark.createDataFrame(list(reversed(data)), SCHEMA).repartition(splits)
    assert as_set(airport_daily_stats(reshuffled)) == as_set(stats)
    doubled = airport_daily_stats(flights.unionByName(flights))
    assert sum(r["total_flights"] for r in doubled.collect()) == 2 * len(data)


@settings(max_examples=8, deadline=None)
@given(rows)
def test_months_sum_to_years(spark, data):
    flights = spark.createDataFrame(data, SCHEMA)
    counts = ["total_flights", "total_delays", "total_cancellations", "total_diversions"]
    from_months = airport_monthly_stats(flights).groupBy("airport", "year").agg(*[F.sum(c).alias(c) for c in counts])
    years = airport_yearly_stats(flights).select("airport", "year", *counts)
    assert as_set(from_months) == as_set(years)


def test_preview_rows_are_a_sub_multiset_of_the_input(spark, odd):
    from collections import Counter

    from tarmac.queries.flights import preview_rows, raw_flights
    from tarmac.schemas import STAT_INPUT_COLUMNS

    shown = Counter(tuple(r) for r in preview_rows(spark, odd).collect())
    assert sum(shown.values()) == 5
    source = Counter(tuple(r) for r in raw_flights(spark, odd).select(*STAT_INPUT_COLUMNS).collect())
    assert all(source[row] >= n for row, n in shown.items())
