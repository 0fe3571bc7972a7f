"""Approximate answers for very large flight tables: sketches and samples.
Each trades a stated error for one cheap pass with small, mergeable state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.flags import flag_is_set
from tarmac.operators.stats import airport_daily_stats


def approx_airport_day_count(flights: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated number of distinct (Origin, FlightDate) pairs, NULL keys
    included, by a HyperLogLog++ sketch.  The pair is counted as a struct, so a
    missing value is a value of its own.  Repeats, order and the split of the
    input never change a sketch."""
    pair = F.struct(F.col("Origin"), F.col("FlightDate"))
    return flights.agg(F.approx_count_distinct(pair, rsd=relative_sd).cast("double").alias("est_airport_days"))


def approx_delay_rate_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per origin airport: days with a date, and approximate median and 90th
    percentile of its daily delay share.  Quantiles are computed over the
    airport-day rows (a few hundred per airport), so the sketch stays small
    even for a hub airport."""
    daily = airport_daily_stats(flights).where(F.col("date").isNotNull())
    q = F.percentile_approx("delay_percentage", [0.5, 0.9], accuracy)
    return (
        daily.groupBy("airport")
        .agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
        .select("airport", "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def sampled_national_delay_rate(
    flights: DataFrame, years: tuple[int, ...] = (2019, 2020), fraction: float = 0.01, seed: int | None = None
) -> DataFrame:
    """Each year's national delay share estimated from a Bernoulli sample in
    which every row (each repeat separately) enters with probability
    ``fraction``.  One row per requested year, NULL share when no row was
    sampled."""
    sample = flights.select("FlightDate", "DepDel15").sample(withReplacement=False, fraction=fraction, seed=seed)
    year = F.year("FlightDate")
    delayed = flag_is_set("DepDel15")
    aggs = []
    for y in years:
        aggs += [F.count_if(year == F.lit(y)).alias(f"n_{y}"), F.count_if((year == F.lit(y)) & delayed).alias(f"d_{y}")]
    totals = sample.agg(*aggs)
    per_year = F.array(
        *[
            F.struct(
                F.lit(y).alias("year"),
                F.col(f"n_{y}").alias("sampled_rows"),
                (F.col(f"d_{y}") / F.when(F.col(f"n_{y}") > 0, F.col(f"n_{y}")) * F.lit(100.0)).alias(
                    "est_delay_percentage"
                ),
            )
            for y in years
        ]
    )
    return totals.select(F.inline(per_year))
