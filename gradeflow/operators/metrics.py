"""Classification metrics as DataFrames.

Every metric comes from one aggregate of per-class counts: each scored row
contributes to its true class (support) and to its predicted class
(predicted, plus correct when they agree). The aggregation combines counts
inside each task before the shuffle, so a huge group (one winery with a
tenth of all rows) costs one small row per task and class, never a hot
reducer. Accuracy and weighted F1 then follow from the small count table:

    accuracy    = sum(correct) / rows
    weighted_f1 = sum(support * 2 * correct / (support + predicted)) / rows

A class that is never predicted scores 0 and keeps its weight; a class that is
only predicted has weight 0.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL


def class_counts(
    scored: DataFrame,
    label: str = LABEL,
    prediction: str = "prediction",
    by: Sequence[str] = (),
    rows: str | None = None,
) -> DataFrame:
    """One row per group and class: support, predicted and correct counts.
    ``rows`` names a column that says how many rows each one stands for."""
    lab = F.col(label).cast("double")
    pred = F.col(prediction).cast("double")
    one, zero = (F.col(rows) if rows else F.lit(1)).cast("long"), F.lit(0).cast("long")
    sides = F.array(
        F.struct(lab.alias("class"), one.alias("s"), zero.alias("p"), F.when(lab == pred, one).otherwise(zero).alias("tp")),
        F.struct(pred.alias("class"), zero.alias("s"), one.alias("p"), zero.alias("tp")),
    )
    return (
        scored.select(*by, F.inline(sides))
        .groupBy(*by, "class")
        .agg(
            F.sum("s").alias("support"),
            F.sum("p").alias("predicted"),
            F.sum("tp").alias("correct"),
        )
    )


def class_counts_by_model(
    scored: DataFrame, predictions: dict[str, str], label: str = LABEL, model_col: str = "model"
) -> DataFrame:
    """Per-class counts of several models' predictions on the same rows, in
    one pass: ``predictions`` maps a model name to its prediction column."""
    lab = F.col(label).cast("double")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = []
    for name, column in predictions.items():
        pred = F.col(column).cast("double")
        sides += [
            F.struct(F.lit(name).alias(model_col), lab.alias("class"), one.alias("s"), zero.alias("p"), (lab == pred).cast("long").alias("tp")),
            F.struct(F.lit(name).alias(model_col), pred.alias("class"), zero.alias("s"), one.alias("p"), zero.alias("tp")),
        ]
    return (
        scored.select(F.inline(F.array(*sides)))
        .groupBy(model_col, "class")
        .agg(F.sum("s").alias("support"), F.sum("p").alias("predicted"), F.sum("tp").alias("correct"))
    )


def metrics_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """rows, accuracy and weighted F1 per group from per-class counts.

    With no scored row, accuracy is NaN and weighted F1 is 0.0.
    """
    f1_part = F.col("support") * 2.0 * F.col("correct") / (F.col("support") + F.col("predicted"))
    agg = (counts.groupBy(*by) if by else counts).agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("correct"), F.lit(0)).cast("long").alias("correct"),
        F.coalesce(F.sum(f1_part), F.lit(0.0)).alias("f1_sum"),
    )
    rows = F.col("rows")
    return agg.select(
        *by,
        "rows",
        F.when(rows > 0, F.col("correct") / rows).otherwise(F.lit(float("nan"))).alias("accuracy"),
        F.when(rows > 0, F.col("f1_sum") / rows).otherwise(F.lit(0.0)).alias("weighted_f1"),
    )


def classification_metrics(
    scored: DataFrame, label: str = LABEL, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """rows, accuracy and weighted F1 of scored rows, overall or per group."""
    return metrics_from_counts(class_counts(scored, label, prediction, by), by)


def metric_report(metrics: DataFrame) -> DataFrame:
    """Accuracy and F1 with their errors and accuracy as a percentage."""
    return metrics.select(
        "accuracy",
        "weighted_f1",
        (F.lit(1.0) - F.col("accuracy")).alias("accuracy_error"),
        (F.lit(1.0) - F.col("weighted_f1")).alias("f1_error"),
        (F.lit(100.0) * F.col("accuracy")).alias("accuracy_percent"),
    )


def per_class_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Precision, recall and F1 for every class seen as a label or a
    prediction."""
    c = class_counts(scored, label, prediction)
    s, p, tp = F.col("support"), F.col("predicted"), F.col("correct")
    return c.select(
        "class",
        "support",
        "predicted",
        "correct",
        F.when(p > 0, tp / p).otherwise(F.lit(0.0)).alias("precision"),
        F.when(s > 0, tp / s).otherwise(F.lit(0.0)).alias("recall"),
        (tp * 2.0 / (s + p)).alias("f1"),
    )


def confusion_matrix(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Rows per pair of true grade and prediction that occurs."""
    return scored.groupBy(F.col(label).alias(label), F.col(prediction).cast("double").alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def majority_class_baseline(df: DataFrame, label: str = LABEL) -> DataFrame:
    """The most frequent grade (ties to the smaller one), and the accuracy a
    constant guess of it reaches."""
    per_grade = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    agg = per_grade.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.max_by(F.col(label), F.struct(F.col("n"), -F.col(label))).alias("majority_grade"),
        F.max("n").alias("top"),
    )
    return agg.select(
        "rows",
        F.col("majority_grade").cast("int").alias("majority_grade"),
        (F.col("top") / F.col("rows")).alias("share"),
    )


def out_of_range(
    scored: DataFrame, low: float | None, high: float | None, prediction: str = "prediction"
) -> DataFrame:
    """How many rounded predictions fall outside the training grade range."""
    pred = F.col(prediction)
    lo = F.lit(low).cast("double")
    hi = F.lit(high).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pred < lo).alias("below"),
        F.count_if(pred > hi).alias("above"),
        F.min(pred).alias("min_prediction"),
        F.max(pred).alias("max_prediction"),
    )


def residual_summary(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Mean prediction, mean residual and RMSE per true grade."""
    e = F.col(prediction) - F.col(label).cast("double")
    return scored.groupBy(label).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(prediction).alias("mean_prediction"),
        F.avg(e).alias("mean_residual"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )
