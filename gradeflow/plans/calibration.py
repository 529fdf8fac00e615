"""Grade probabilities from the linear model's prediction, true to the validation fold."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL
from gradeflow.operators.linear import LinearWeights
from gradeflow.plans.common import REQUESTS, fitted_linear, usable_fold
from gradeflow.session import run_dir
from gradeflow.sources.sinks import read_written, write_table
from gradeflow.sources.tables import read_table


def grade_curves(spark: SparkSession, validation: DataFrame, weights: LinearWeights) -> list[IsotonicRegressionModel]:
    """For every grade from 1 to the largest, how the share of rows with at least
    that grade rises with the prediction: the never-falling curve with the least
    squared error.

    Rows are first counted per prediction, in one pass for all grades. The scores and
    these counts are persisted meanwhile, as every curve reads the counts twice.
    """
    scored = validation.select(weights.prediction(guard=False).alias("score"), LABEL).persist()
    try:
        largest = scored.agg(F.max(LABEL)).first()[0]
        if largest is None:
            raise ValueError("no validation rows to calibrate on")
        shares = [F.avg((F.col(LABEL) >= grade).cast("double")).alias(f"share_{grade}") for grade in range(1, largest + 1)]
        by_score = scored.groupBy("score").agg(F.count(F.lit(1)).cast("double").alias("rows"), *shares)
        path = write_table(by_score, run_dir(spark, "validation-shares"))
    finally:
        scored.unpersist()
    counted = read_written(spark, path).persist()
    try:
        return [
            IsotonicRegression(featuresCol="score", labelCol=f"share_{grade}", weightCol="rows", predictionCol=f"at_least_{grade}").fit(counted)
            for grade in range(1, largest + 1)
        ]
    finally:
        counted.unpersist()


def calibrated_grade_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct request the probability of every grade from 0 to the largest of
    the validation fold, null if a measurement is missing."""
    weights = fitted_linear(spark, folder)
    curves = grade_curves(spark, usable_fold(spark, folder, "validation"), weights)
    requests = read_table(spark, folder, REQUESTS)
    # Retries are copies: dropped after scoring, they shuffle one number instead of all measurements.
    graded = requests.select("request_id", weights.prediction().alias("graded")).dropDuplicates(["request_id"])
    scored = graded.withColumn("score", F.coalesce("graded", F.lit(0.0)))
    for curve in curves:
        scored = curve.transform(scored)
    at_least = [F.lit(1.0), *[F.col(curve.getPredictionCol()) for curve in curves], F.lit(0.0)]
    probability = F.array(*[F.greatest(a - b, F.lit(0.0)) for a, b in zip(at_least, at_least[1:])])
    return scored.select("request_id", F.when(F.col("graded").isNotNull(), probability).alias("probability"))
