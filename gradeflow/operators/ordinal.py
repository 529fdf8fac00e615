"""A model of ordered classes: one weight per feature and a threshold between
neighbouring classes, P(class <= c) = 1 / (1 + exp(weights . features - threshold c))."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL, MEASUREMENTS
from gradeflow.operators.moments import group_moments
from gradeflow.sources.sinks import read_written, write_table

MOST_STEPS = 100


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of the features and, for every class but the largest, its threshold."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    classes: tuple[int, ...]
    thresholds: tuple[float, ...]

    def probabilities(self) -> Column:
        """The probability of every whole number from 0 to the largest class, 0 for those that are no class."""
        score = sum((F.lit(w) * F.col(c) for c, w in zip(self.features, self.weights)), F.lit(0.0))
        up_to = [*[1 / (1 + F.exp(score - F.lit(t))) for t in self.thresholds], F.lit(1.0)]
        own = dict(zip(self.classes, [up_to[0], *[F.greatest(b - a, F.lit(0.0)) for a, b in zip(up_to, up_to[1:])]]))
        return F.array(*[own.get(value, F.lit(0.0)) for value in range(self.classes[-1] + 1)])


def _log_share(x: np.ndarray) -> np.ndarray:
    """The logarithm of 1 / (1 + exp(-x))."""
    return -np.logaddexp(0.0, -x)


def likelihood_terms(inputs: np.ndarray, place: np.ndarray, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The log-likelihood of rows whose classes have these places, followed by its
    gradient and curvature for all weights and thresholds."""
    width, size = len(weights), len(weights) + len(thresholds)
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    score = inputs @ weights
    below, above = bounds[place] - score, bounds[place + 1] - score
    apart = -np.expm1(bounds[place] - bounds[place + 1])
    total = (_log_share(above) + _log_share(-below) + np.log(apart)).sum()
    # How fast each row's log-likelihood grows with its upper, and falls with its lower threshold.
    up = np.exp(_log_share(-above) - _log_share(-below)) / apart
    down = np.exp(_log_share(below) - _log_share(above)) / apart
    upper, lower = np.zeros((len(place), size)), np.zeros((len(place), size))
    upper[:, :width] = lower[:, :width] = -inputs
    has_upper, has_lower = np.flatnonzero(place < len(thresholds)), np.flatnonzero(place > 0)
    upper[has_upper, width + place[has_upper]] = 1
    lower[has_lower, width + place[has_lower] - 1] = 1
    gradient = up @ upper - down @ lower
    own_up = up * (1 - 2 * np.exp(_log_share(above))) - up**2
    own_down = -down * (1 - 2 * np.exp(_log_share(below))) - down**2
    mixed = upper.T @ ((up * down)[:, None] * lower)
    curvature = upper.T @ (own_up[:, None] * upper) + lower.T @ (own_down[:, None] * lower) + mixed + mixed.T
    return np.concatenate([[total], gradient, curvature.ravel()])


def fit_ordinal(df: DataFrame, features: Sequence[str] = MEASUREMENTS, label: str = LABEL) -> OrdinalModel:
    """The most likely model for rows without missing values, without penalty.

    Each step adds up one row of sums per task and moves to the top of the
    parabola that fits the likelihood best, half as far while that makes the rows
    less likely. Needs at least two classes.
    """
    rows_by_class = df.withColumn("__class", F.col(label).cast("int"))
    groups = group_moments(rows_by_class, by="__class", features=features, label=label)
    classes = sorted(groups)
    if len(classes) < 2:
        raise ValueError(f"rows of at least two classes are needed, found {len(classes)}")
    counts = np.array([groups[c].rows for c in classes], float)
    rows = counts.sum()
    means = sum(groups[c].rows * groups[c].means[:-1] for c in classes) / rows
    variance = sum(groups[c].rows * (np.diag(groups[c].covariance)[:-1] + (groups[c].means[:-1] - means) ** 2) for c in classes) / rows
    scale = np.where(variance > 0, np.sqrt(variance), 1.0)
    width, size = len(features), len(features) + len(classes) - 1

    def measured(model: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        if (np.diff(model[width:]) <= 0).any():
            return -np.inf, model, model

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(1 + size + size * size)
            for batch in batches:
                columns = [batch[c].to_numpy(zero_copy_only=False) for c in features]
                inputs = (np.column_stack(columns) - means) / scale
                place = np.searchsorted(classes, batch["__class"].to_numpy(zero_copy_only=False))
                sums += likelihood_terms(inputs, place, model[:width], model[width:])
            yield pa.RecordBatch.from_pydict({"sums": [sums.tolist()]})

        inputs = rows_by_class.select(*[F.col(c).cast("double").alias(c) for c in features], "__class")
        parts = inputs.mapInArrow(run, "sums array<double>").select(F.posexplode("sums").alias("place", "value"))
        found = np.zeros(1 + size + size * size)
        for place, value in parts.groupBy("place").agg(F.sum("value")).collect():
            found[place] = value / rows
        return found[0], found[1 : 1 + size], found[1 + size :].reshape(size, size)

    shares = np.cumsum(counts)[:-1] / rows
    model = np.concatenate([np.zeros(width), np.log(shares / (1 - shares))])
    likelihood, gradient, curvature = measured(model)
    for _ in range(MOST_STEPS):
        step = -np.linalg.lstsq(curvature, gradient, rcond=1e-13)[0]
        after = measured(model + step)
        while not after[0] >= likelihood - 1e-14 and np.abs(step).max() > 1e-12:
            step = step / 2
            after = measured(model + step)
        model, (likelihood, gradient, curvature) = model + step, after
        if np.abs(step).max() < 1e-10:
            break
    weights = model[:width] / scale
    return OrdinalModel(tuple(features), tuple(map(float, weights)), tuple(classes), tuple(float(t + weights @ means) for t in model[width:]))


def save_ordinal(spark: SparkSession, model: OrdinalModel, path: str) -> str:
    """Write the model as a one-row table at the new folder ``path``."""
    schema = "features array<string>, weights array<double>, classes array<int>, thresholds array<double>"
    row = tuple(list(part) for part in (model.features, model.weights, model.classes, model.thresholds))
    return write_table(spark.createDataFrame([row], schema), path)


def load_ordinal(spark: SparkSession, path: str) -> OrdinalModel:
    """Read a model written by ``save_ordinal``."""
    row = read_written(spark, path).first()
    return OrdinalModel(*(tuple(row[name]) for name in ("features", "weights", "classes", "thresholds")))
