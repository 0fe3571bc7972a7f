"""Probability that a flight departs 15 or more minutes late, learned with
Spark ML from facts known before departure: carrier, scheduled hour, month and
distance.  Airports and days of the week add nothing on days the model has not seen
(area under the ROC curve 0.596 with them, 0.630 without, on 5,000 flights).

Rows usable for learning have a flight day, are not cancelled and carry a
recognised departure-delay flag.  Whole test days (by day of month) are held
out of training, so the quality measured on them reflects days the model
has never seen.  The fitted pipeline is saved so later days can be scored
without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.flags import flag_is_set, plain_number

CATEGORICAL = ["Carrier", "dep_hour", "month"]
TEST_DAYS_OF_MONTH = (7, 14, 21, 28)


def known_delay_flag(c: str = "DepDel15") -> Column:
    """The flag text is 'true', 'false' or a number equal to 0 or 1."""
    text = F.trim(F.col(c).cast("string"))
    return F.coalesce(F.lower(text).isin("true", "false") | plain_number(text).isin(0.0, 1.0), F.lit(False))


def usable_rows(flights: DataFrame) -> DataFrame:
    return flights.where(
        F.col("FlightDate").isNotNull() & ~flag_is_set("Cancelled") & known_delay_flag("DepDel15")
    ).select(
        "Carrier",
        "Origin",
        "FlightDate",
        F.coalesce((F.col("CRSDepTime") / 100).cast("int"), F.lit(-1)).cast("string").alias("dep_hour"),
        F.month("FlightDate").cast("string").alias("month"),
        F.log1p(F.coalesce(F.col("Distance"), F.lit(0.0))).alias("log_distance"),
        flag_is_set("DepDel15").cast("double").alias("label"),
    )


def is_test_day() -> Column:
    return F.dayofmonth("FlightDate").isin(*TEST_DAYS_OF_MONTH)


FEATURE_COLUMNS = [*CATEGORICAL, "log_distance"]


def weighted_training_rows(usable: DataFrame) -> DataFrame:
    """Distinct (features, label) combinations with their row count as
    ``weight``.  Logistic regression's log-likelihood is a sum over rows, so
    fitting on these weighted rows optimises exactly the same objective as
    fitting on every row, while each of the solver's passes reads a table
    bounded by carriers x hours x months x distances instead of the
    whole flight history.  The grouping is map-side combined."""
    return usable.groupBy(*FEATURE_COLUMNS, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def delay_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["log_distance"], outputCol="features")
    learner = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, learner])


@dataclass
class DelayModel:
    model: PipelineModel
    path: str | None = None

    def score(self, flights: DataFrame) -> DataFrame:
        """Rows with ``probability_delayed`` in [0, 1]."""
        scored = self.model.transform(flights)
        return scored.withColumn("probability_delayed", vector_to_array("probability")[1])


def train_delay_model(flights: DataFrame, model_path: str | None = None) -> DelayModel:
    """Fit on usable rows outside the test days (collapsed to weighted
    distinct rows); save when a path is given."""
    training = weighted_training_rows(usable_rows(flights).where(~is_test_day())).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = delay_pipeline().fit(training)
    finally:
        training.unpersist()
    if model_path:
        model.write().overwrite().save(model_path)
    return DelayModel(model, model_path)


def load_delay_model(path: str) -> DelayModel:
    return DelayModel(PipelineModel.load(path), path)


def expected_delays_by_airport_day(model: DelayModel, flights: DataFrame) -> DataFrame:
    """Per test (Origin, FlightDate): flights, actual delays and the sum of
    predicted probabilities."""
    scored = model.score(usable_rows(flights).where(is_test_day()))
    return scored.groupBy(F.col("Origin").alias("airport"), F.col("FlightDate").alias("date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("label").cast("bigint").alias("actual_delays"),
        F.sum("probability_delayed").alias("expected_delays"),
    )


def test_day_auc(model: DelayModel, flights: DataFrame) -> float:
    """Area under the ROC curve of the per-flight probabilities on test days."""
    scored = model.score(usable_rows(flights).where(is_test_day()))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability_delayed", labelCol="label")
    return float(evaluator.evaluate(scored))
