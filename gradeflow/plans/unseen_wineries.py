"""How well the linear model grades wineries that it has never seen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL, MEASUREMENTS, round_half_away
from gradeflow.operators.metrics import class_counts, metrics_from_counts
from gradeflow.operators.moments import group_moments, total_moments
from gradeflow.plans.common import usable_fold

GROUPS = 5


def _prediction(intercept: float, weights: list[float]) -> Column:
    return reduce(lambda total, term: total + F.lit(term[1]) * F.col(term[0]), zip(MEASUREMENTS, weights), F.lit(intercept))


def unseen_winery_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per fifth of the wineries, the rounded accuracy and weighted F1 on their
    usable test rows of a linear model trained without them, and of the one
    trained on all.

    One pass over the training rows takes each fifth's moments, which give all
    six models. One pass over the test rows counts grades and predictions.
    """
    group = F.pmod("winery_id", F.lit(GROUPS)).cast("int").alias("winery_group")
    moments = group_moments(usable_fold(spark, folder, "train").select(group, *MEASUREMENTS, LABEL), by="winery_group")

    def model(left_out: int | None) -> Column:
        known = total_moments(own for name, own in moments.items() if name != left_out)
        return round_half_away(_prediction(*known.least_squares()))

    unseen = F.coalesce(*[F.when(F.col("winery_group") == left_out, model(left_out)) for left_out in range(GROUPS)])
    test = usable_fold(spark, folder, "test").select(group, *MEASUREMENTS, LABEL)
    cells = test.groupBy("winery_group", LABEL, unseen.alias("unseen"), model(None).alias("seen")).agg(F.count(F.lit(1)).alias("cell"))
    reports = [
        metrics_from_counts(class_counts(cells, prediction=name, by=["winery_group"], rows="cell"), by=["winery_group"])
        .withColumnsRenamed({"accuracy": f"{name}_accuracy", "weighted_f1": f"{name}_f1"})
        for name in ("unseen", "seen")
    ]
    return reports[0].join(reports[1].drop("rows"), "winery_group")
