"""Approximate answers checked against exact ones computed with Spark."""

import math

from pyspark.sql import functions as F

from tarmac.functions.flags import flag_is_set
from tarmac.operators import estimates
from tarmac.operators.stats import airport_daily_stats
from tarmac.queries.flights import raw_flights


def test_approx_airport_day_count_within_5_percent(spark, odd):
    flights = raw_flights(spark, odd)
    exact = flights.select("Origin", "FlightDate").distinct().count()
    est = estimates.approx_airport_day_count(flights).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    doubled = estimates.approx_airport_day_count(flights.unionByName(flights).repartition(5)).first()[0]
    assert doubled == est


def test_quantiles_within_rank_tolerance(spark, sf001):
    flights = raw_flights(spark, sf001)
    got = {r["airport"]: r for r in estimates.approx_delay_rate_quantiles(flights).collect()}
    daily = airport_daily_stats(flights).where(F.col("date").isNotNull())
    values = daily.groupBy("airport").agg(F.sort_array(F.collect_list("delay_percentage")).alias("v")).collect()
    checked = 0
    for row in values:
        v = row["v"]
        r = got[row["airport"]]
        assert r["days"] == len(v)
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * len(v))
            tol = max(1, 0.01 * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
            checked += 1
    assert checked > 0


def test_sampled_rate_within_bound(spark, sf001):
    flights = raw_flights(spark, sf001)
    year = F.year("FlightDate")
    exact = {
        r["y"]: (r["n"], r["d"])
        for r in flights.groupBy(year.alias("y")).agg(F.count(F.lit(1)).alias("n"), F.count_if(flag_is_set("DepDel15")).alias("d")).collect()
    }
    rows = estimates.sampled_national_delay_rate(flights, fraction=0.01, seed=7).collect()
    assert [r["year"] for r in rows] == [2019, 2020]
    for r in rows:
        n, d = exact[r["year"]]
        p = d / n
        bound = 100 * 4 * math.sqrt(p * (1 - p) / (0.01 * n))
        assert abs(r["est_delay_percentage"] - 100 * p) <= bound
        assert r["sampled_rows"] > 0
