"""Building blocks shared by the jobs over the lab's measurement table.

A job reads ``wine_samples`` from a data folder, keeps usable rows (a valid
grade and every measurement present), fits on the train fold and judges on a
held-out fold. Each helper returns a lazy DataFrame; only fitted model
parameters ever reach the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL, MEASUREMENTS, in_fold, round_half_away, usable_rows
from gradeflow.operators.linear import LinearWeights, fit_linear
from gradeflow.sources.tables import read_table

SAMPLES = "wine_samples"
REQUESTS = "scoring_requests"
LINES = "csv_lines"


def samples(spark: SparkSession, folder: str) -> DataFrame:
    """The measurement table of a data folder."""
    return read_table(spark, folder, SAMPLES)


def usable_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows of every fold, copies included."""
    return usable_rows(samples(spark, folder))


def usable_fold(spark: SparkSession, folder: str, fold: str) -> DataFrame:
    """Usable rows of one fold (train, validation or test), copies included."""
    return in_fold(usable_samples(spark, folder), fold)


def linear_weights(train: DataFrame, features: Sequence[str] = MEASUREMENTS) -> LinearWeights:
    """Fit the least-squares model and keep its weights."""
    return LinearWeights.of(fit_linear(train, features), features)


def fitted_linear(spark: SparkSession, folder: str) -> LinearWeights:
    """The linear model fitted on usable train rows."""
    return linear_weights(usable_fold(spark, folder, "train"))


def linear_predictions(
    spark: SparkSession,
    folder: str,
    fold: str = "test",
    keep: Sequence[str] = ("sample_id", LABEL),
    weights: LinearWeights | None = None,
) -> DataFrame:
    """Usable rows of a fold with the unrounded linear prediction."""
    w = weights or fitted_linear(spark, folder)
    rows = usable_fold(spark, folder, fold)
    return rows.select(*keep, w.prediction(guard=False).alias("prediction"))


def rounded_linear_predictions(
    spark: SparkSession,
    folder: str,
    fold: str = "test",
    keep: Sequence[str] = ("sample_id", LABEL),
    weights: LinearWeights | None = None,
) -> DataFrame:
    """Usable rows of a fold with the prediction rounded to a whole grade."""
    scored = linear_predictions(spark, folder, fold, keep, weights)
    return scored.withColumn("prediction", round_half_away(F.col("prediction")))


def embedding_rows(spark: SparkSession, folder: str, width: int = 64) -> DataFrame:
    """Embeddings with exactly ``width`` present entries and a label, as a
    feature vector and a double label."""
    emb = read_table(spark, folder, "embeddings")
    entries_ok = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x))
    ok = (F.size("embedding") == width) & entries_ok & F.col("label").isNotNull()
    return emb.filter(F.coalesce(ok, F.lit(False))).select(
        "vec_id", array_to_vector(F.col("embedding")).alias("features"), F.col("label").cast("double").alias("label")
    )
