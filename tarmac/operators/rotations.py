"""Delays that an aircraft carries from one flight to its next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.flags import flag_is_set
from tarmac.functions.rates import percentage


def knock_on_delays(flights: DataFrame) -> DataFrame:
    """Per origin airport: how often flights depart late after the same
    aircraft's previous flight of the day arrived late, and after it did not.

    The previous flights are those of the largest scheduled departure time below
    the flight's own.  Cancelled flights and those without a day, an aircraft or
    a time are left out.  Flights of one aircraft, day, time and airport are
    counted together before the window, so a placeholder registration shared by
    very many flights gives it no more rows than a day has departure times and
    airports."""
    flown = flights.where(~flag_is_set("Cancelled") & F.col("FlightDate").isNotNull() & (F.col("TailNumber") != "") & F.col("CRSDepTime").isNotNull())
    slots = flown.groupBy("TailNumber", "FlightDate", "CRSDepTime", "Origin").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(flag_is_set("DepDel15")).alias("delayed"), F.max(flag_is_set("ArrDel15")).alias("late")
    )
    earlier = Window.partitionBy("TailNumber", "FlightDate").orderBy("CRSDepTime").rangeBetween(Window.unboundedPreceding, -1)
    # The largest pair is the latest time, with True if any flight at that time came late.
    after = slots.withColumn("after_late", F.max(F.struct("CRSDepTime", "late")).over(earlier)["late"]).where("after_late is not null")
    counts = after.groupBy(F.col("Origin").alias("airport")).agg(
        F.sum("n").alias("flights"),
        F.sum(F.when(F.col("after_late"), F.col("n")).otherwise(0)).alias("after_late"),
        F.sum(F.when(F.col("after_late"), F.col("delayed")).otherwise(0)).alias("delayed_after_late"),
        F.sum(F.when(F.col("after_late"), 0).otherwise(F.col("delayed"))).alias("delayed_after_on_time"),
    )
    return counts.select(
        "*",
        percentage("delayed_after_late", "after_late").alias("late_percentage"),
        percentage("delayed_after_on_time", F.col("flights") - F.col("after_late")).alias("on_time_percentage"),
    )
