"""Delay model quality on held-out days."""

from pyspark.sql import functions as F

from tarmac.operators import model
from tarmac.queries.flights import raw_flights


def test_model_quality_on_held_out_days(spark, sf001, scratch):
    flights = raw_flights(spark, sf001)
    fitted = model.train_delay_model(flights, f"{scratch}/model")
    reloaded = model.load_delay_model(f"{scratch}/model")
    auc = model.test_day_auc(reloaded, flights)
    assert auc >= 0.60
    per_day = model.expected_delays_by_airport_day(reloaded, flights)
    totals = per_day.agg(F.sum("actual_delays").alias("a"), F.sum("expected_delays").alias("e")).first()
    assert abs(totals["e"] - totals["a"]) <= 0.10 * totals["a"]
    assert per_day.where(F.dayofmonth("date").isin(7, 14, 21, 28) == F.lit(False)).count() == 0
    assert fitted.path == f"{scratch}/model"
