"""Least squares that single wrong values cannot pull far.

Features are cut off at limits taken from the training rows, and large errors
count by their size instead of its square.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from typing import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL, MEASUREMENTS
from gradeflow.operators.linear import LinearWeights
from gradeflow.operators.moments import group_moments, total_moments
from gradeflow.operators.splits import melt_features, prefix_sums

#: Errors beyond this count linearly.
LARGE_ERROR = 1.0
MOST_STEPS = 100


def value_limits(df: DataFrame, features: Sequence[str] = MEASUREMENTS, percent: int = 1) -> dict[str, tuple[float, float]]:
    """Per feature its values at the ascending ranks of ``percent`` and ``100 -
    percent`` hundredths of the rows, each rounded up.

    Ranks come from counts per distinct value, summed over ordered ranges, so no
    task sorts a whole feature. Two numbers per feature reach the driver.
    """
    counts = melt_features(df, features, keep=()).groupBy("ordinal", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    up_to = prefix_sums(counts, ["n"])
    low, high = (F.min(F.when(F.col("left_n") * 100 >= F.col("all_n") * share, F.col("value"))) for share in (percent, 100 - percent))
    return {row[0]: (row[1], row[2]) for row in up_to.groupBy("feature").agg(low, high).collect()}


def within_limits(df: DataFrame, limits: dict[str, tuple[float, float]]) -> DataFrame:
    """``df`` with each value beyond a limit set to that limit."""
    return df.withColumns({c: F.least(F.greatest(F.col(c), F.lit(low)), F.lit(high)) for c, (low, high) in limits.items()})


def fit_robust(df: DataFrame, features: Sequence[str] = MEASUREMENTS, label: str = LABEL) -> LinearWeights:
    """Weights and intercept with the least sum of losses, half the squared error
    up to ``LARGE_ERROR`` and linear beyond.

    Each step is one aggregate over the rows. It solves for the rows whose error
    is small while the others pull with constant force, and is halved until the
    sum of losses falls. The rows' split into small and large errors soon stays
    the same, and then the step is exact.
    """
    start = total_moments(group_moments(df, features=features, label=label).values(), len(features) + 1)
    if not start.rows:
        raise ValueError("no rows to fit on")
    spread = np.sqrt(np.diag(start.covariance)[:-1])
    scale = np.where(spread > 0, spread, 1.0)
    intercept, weights = start.least_squares()
    # The model on standardised features, a constant first.
    found = np.array([intercept + np.dot(weights, start.means[:-1]), *(np.array(weights) * scale)])
    inputs = [F.lit(1.0), *[(F.col(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(features, start.means, scale)]]
    names = [f"x{i}" for i in range(len(inputs))]
    rows = df.select(F.col(label).cast("double").alias("y"), *[x.alias(name) for x, name in zip(inputs, names)])
    pairs = list(combinations_with_replacement(range(len(names)), 2))

    def measured(model: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The mean loss, and its gradient and curvature."""
        error = F.col("y") - sum((F.lit(float(w)) * F.col(name) for w, name in zip(model[1:], names[1:])), F.lit(float(model[0])))
        small = F.abs("error") <= LARGE_ERROR
        loss = F.when(small, F.col("error") ** 2 / 2).otherwise(LARGE_ERROR * (F.abs("error") - LARGE_ERROR / 2))
        pull = F.greatest(F.least(F.col("error"), F.lit(LARGE_ERROR)), F.lit(-LARGE_ERROR))
        judged = rows.withColumn("error", error).select(*names, loss.alias("loss"), pull.alias("pull"), small.cast("double").alias("small"))
        sums = judged.agg(
            F.sum("loss"),
            *[F.sum(F.col("pull") * F.col(name)) for name in names],
            *[F.sum(F.col("small") * F.col(names[i]) * F.col(names[j])) for i, j in pairs],
        ).first()
        numbers = np.array(sums, float) / start.rows
        curvature = np.zeros((len(names), len(names)))
        for (i, j), value in zip(pairs, numbers[len(names) + 1 :]):
            curvature[i, j] = curvature[j, i] = value
        return numbers[0], -numbers[1 : len(names) + 1], curvature

    loss, gradient, curvature = measured(found)
    for _ in range(MOST_STEPS):
        step = -np.linalg.lstsq(curvature, gradient, rcond=1e-12)[0]
        if np.abs(step).max() < 1e-12:
            break
        after = measured(found + step)
        while after[0] > loss + 1e-15 and np.abs(step).max() > 1e-12:
            step = step / 2
            after = measured(found + step)
        found, (loss, gradient, curvature) = found + step, after
    weights = found[1:] / scale
    return LinearWeights(tuple(features), tuple(map(float, weights)), float(found[0] - weights @ start.means[:-1]))
