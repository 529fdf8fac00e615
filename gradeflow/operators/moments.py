"""Least squares from counts, means and covariances that add up over groups.

One pass takes the moments per group; models for any union of groups and any
subset of features follow from a few numbers, without reading rows again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from typing import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL, MEASUREMENTS


@dataclass(frozen=True)
class Moments:
    """Number of rows, mean of every column and covariance of every pair, the label's last."""

    rows: int
    means: np.ndarray
    covariance: np.ndarray

    def plus(self, other: "Moments") -> "Moments":
        """The moments of both groups' rows together."""
        if not self.rows or not other.rows:
            return self if self.rows else other
        rows = self.rows + other.rows
        share, apart = other.rows / rows, other.means - self.means
        between = share * (1 - share) * np.outer(apart, apart)
        return Moments(rows, self.means + share * apart, (1 - share) * self.covariance + share * other.covariance + between)

    def least_squares(self, features: Sequence[int] | None = None) -> tuple[float, list[float]]:
        """Intercept and weights of the model on some of the features (default
        all). A feature that never varies gets weight 0."""
        chosen = list(range(len(self.means) - 1) if features is None else features)
        variance = np.diag(self.covariance)[chosen]
        varies = variance > 1e-14 * np.maximum(self.means[chosen] ** 2, 1e-300)
        scale = np.where(varies, np.sqrt(np.abs(variance)), np.inf)
        among, with_label = self.covariance[np.ix_(chosen, chosen)], self.covariance[chosen, -1]
        weights = np.linalg.lstsq(among / np.outer(scale, scale), with_label / scale, rcond=None)[0] / scale
        return float(self.means[-1] - weights @ self.means[chosen]), [float(w) for w in weights]


def group_moments(
    df: DataFrame, by: str | None = None, features: Sequence[str] = MEASUREMENTS, label: str = LABEL
) -> dict[object, Moments]:
    """The moments of each group of rows, or of all rows under the key None.

    Sums are taken of distances from the overall means, which a first pass
    finds, so that columns far from zero lose no digits. Both aggregates stay
    below the 100 columns up to which Spark generates code. One row per group
    reaches the driver.
    """
    names = [*features, label]
    width = len(names)
    values = df.select(*([by] if by else []), *[F.col(c).cast("double").alias(c) for c in names])
    centre = [mean or 0.0 for mean in values.agg(*[F.avg(c) for c in names]).first()]
    near = [F.col(c) - F.lit(mean) for c, mean in zip(names, centre)]
    sums = (values.groupBy(by) if by else values).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).alias(f"sum_{i}") for i, c in enumerate(near)],
        *[F.sum(a * b).alias(f"product_{i}") for i, (a, b) in enumerate(combinations_with_replacement(near, 2))],
    )
    found = {}
    for row in sums.filter("rows > 0").collect():
        numbers = np.array(row[-(width + width * (width + 1) // 2) :]) / row["rows"]
        products = np.zeros((width, width))
        products[np.triu_indices(width)] = numbers[width:]
        covariance = np.triu(products) + np.triu(products, 1).T - np.outer(numbers[:width], numbers[:width])
        found[row[by] if by else None] = Moments(row["rows"], np.array(centre) + numbers[:width], covariance)
    return found


def total_moments(groups: Iterable[Moments], width: int = len(MEASUREMENTS) + 1) -> Moments:
    """The moments of all groups' rows together."""
    return reduce(Moments.plus, groups, Moments(0, np.zeros(width), np.zeros((width, width))))
