"""How the linear model would have done, had it been refitted every month.

Refitting for each month would read the growing history once per month.
Least squares needs only counts, means and covariances, and those add up: one
pass takes them per month of receipt, and the model of a month comes from the
months before it. What reaches the driver is one row of 91 numbers per calendar
month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL, MEASUREMENTS, round_half_away, utc_month
from gradeflow.operators.metrics import classification_metrics
from gradeflow.operators.moments import group_moments, total_moments
from gradeflow.plans.common import samples, usable_fold

#: Months with fewer training rows than this get no model.
LEAST_TRAINING_ROWS = 100


def monthly_retraining_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month of measurement on the usable test fold: the training rows
    received before it began, and the rounded accuracy and weighted F1 of the
    linear model fitted on them. Both metrics are null where fewer than
    ``LEAST_TRAINING_ROWS`` had been received."""
    train = usable_fold(spark, folder, "train").withColumn("month", utc_month("received_at"))
    received = group_moments(train, by="month")
    measured = samples(spark, folder).filter(F.col("fold") == "test").select(utc_month("measured_at").alias("month")).distinct()
    models = []
    for (month,) in measured.collect():
        known = total_moments(own for earlier, own in received.items() if earlier < month)
        models.append((month, known.rows, *(known.least_squares() if known.rows >= LEAST_TRAINING_ROWS else (None, None))))
    # One row per calendar month, so always small enough to broadcast.
    models = F.broadcast(spark.createDataFrame(models, "month date, train_rows bigint, intercept double, weights array<double>"))

    test = usable_fold(spark, folder, "test").withColumn("month", utc_month("measured_at")).join(models, "month")
    prediction = F.col("intercept")
    for i, name in enumerate(MEASUREMENTS):
        prediction = prediction + F.col("weights")[i] * F.col(name)
    metrics = classification_metrics(test.select("month", LABEL, round_half_away(prediction).alias("prediction")), by=("month",))
    fitted = F.col("train_rows") >= LEAST_TRAINING_ROWS
    return metrics.join(models, "month").select(
        "month",
        "train_rows",
        "rows",
        F.when(fitted, F.col("accuracy")).alias("accuracy"),
        F.when(fitted, F.col("weighted_f1")).alias("weighted_f1"),
    )
