"""Exhaustive search for the best single split of a table.

The search is what a depth-1 tree does, done exactly. Rows are first melted
to (feature, value, grade) and aggregated to one row per distinct feature
value, with partial aggregation inside each task, so a heavy value or grade
never crowds one reducer. Prefix sums over the sorted distinct values of each
feature then give the left side of every candidate threshold (the midpoint
between neighbouring distinct values; a row goes left when value <= t). The
prefix sums run over ordered value ranges, so no window ever holds all of a
feature's values.

With counts per side, both impurity gains reduce to one shape:

    gini:      gain = (sum_g L_g^2 / nL + sum_g R_g^2 / nR - sum_g T_g^2 / n) / n
    variance:  gain = (SL^2 / nL + SR^2 / nR - ST^2 / n) / n

where L_g, R_g, T_g are grade counts left, right and overall, and SL, SR,
ST are label sums. Ties go to the smaller feature ordinal, then the smaller
threshold.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradeflow.functions.columns import LABEL, MEASUREMENTS


def _by_value():
    return Window.partitionBy("ordinal").orderBy("value")


def _prefix():
    return _by_value().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole():
    return Window.partitionBy("ordinal")


def melt_features(df: DataFrame, features: Sequence[str] = MEASUREMENTS, keep: Sequence[str] = (LABEL,)) -> DataFrame:
    """One row per input row and feature: ordinal, feature, value, kept
    columns."""
    cells = F.array(
        *[
            F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
            for i, f in enumerate(features)
        ]
    )
    return df.select(*keep, F.inline(cells))


def _sum_of_squares(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, [c * c for c in cols])


def _ranked(candidates: DataFrame) -> DataFrame:
    return candidates.orderBy(F.col("gain").desc(), F.col("ordinal").asc(), F.col("threshold").asc()).limit(1)


def prefix_sums(per_value: DataFrame, sums: Sequence[str], buckets: int = 1024) -> DataFrame:
    """Sums of ``sums`` up to and including each value (``left_``) and over
    the whole feature (``all_``), with the feature's next value, from one row
    per distinct (feature, value).

    An exact prefix sum needs the values in order. Rather than put all of a
    feature's values into one window, the values are cut into ``buckets``
    ordered ranges at approximate quantiles of the distinct values; each
    window then holds one range, and each range adds the total of the ranges
    before it. Both the cut points and the per-range totals are bounded by
    features x buckets rows, so they are broadcast. The result is exact; only
    the balance of the ranges is approximate.
    """
    probs = F.array(*[F.lit(k / buckets) for k in range(1, buckets)])
    cuts = per_value.groupBy("ordinal").agg(F.percentile_approx("value", probs, 10 * buckets).alias("cuts"))
    ranged = per_value.join(F.broadcast(cuts), "ordinal").withColumn(
        "bucket", F.size(F.filter("cuts", lambda c: c < F.col("value")))
    ).drop("cuts")
    inside = Window.partitionBy("ordinal", "bucket").orderBy("value")
    within = ranged.select(
        "ordinal",
        "feature",
        "bucket",
        "value",
        F.lead("value").over(inside).alias("next_in_bucket"),
        *[F.sum(c).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(f"in_{c}") for c in sums],
    )
    per_bucket = ranged.groupBy("ordinal", "bucket").agg(
        F.min("value").alias("first_value"), *[F.sum(c).alias(f"b_{c}") for c in sums]
    )
    order = Window.partitionBy("ordinal").orderBy("bucket")
    offsets = per_bucket.select(
        "ordinal",
        "bucket",
        F.lead("first_value").over(order).alias("next_bucket_value"),
        *[
            F.coalesce(F.sum(f"b_{c}").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"before_{c}")
            for c in sums
        ],
        *[F.sum(f"b_{c}").over(Window.partitionBy("ordinal")).alias(f"all_{c}") for c in sums],
    )
    joined = within.join(F.broadcast(offsets), ["ordinal", "bucket"])
    next_value = F.coalesce(F.col("next_in_bucket"), F.col("next_bucket_value"))
    return joined.select(
        "ordinal",
        "feature",
        "value",
        next_value.alias("next_value"),
        *[(F.col(f"before_{c}") + F.col(f"in_{c}")).alias(f"left_{c}") for c in sums],
        *[F.col(f"all_{c}") for c in sums],
    )


def _with_thresholds(per_value: DataFrame, sums: Sequence[str], buckets: int = 1024) -> DataFrame:
    """Prefix sums at every candidate threshold: the midpoints between
    neighbouring values."""
    midpoint = (F.col("value") + F.col("next_value")) / 2
    return prefix_sums(per_value, sums, buckets).withColumn("threshold", midpoint).filter(F.col("threshold").isNotNull())


def best_gini_split(
    df: DataFrame,
    grades: Sequence[int],
    features: Sequence[str] = MEASUREMENTS,
    label: str = LABEL,
    buckets: int = 1024,
) -> DataFrame:
    """The split with the largest Gini gain for classifying ``label``.

    ``grades`` lists the label values present (a handful; class indices are
    below 100). One row: feature, threshold, left_rows, right_rows, gain.
    """
    melted = melt_features(df, features, (label,))
    counts = [F.count_if(F.col(label) == F.lit(g)).alias(f"c{i}") for i, g in enumerate(grades)]
    per_value = melted.groupBy("ordinal", "feature", "value").agg(F.count(F.lit(1)).alias("n"), *counts)
    names = ["n"] + [f"c{i}" for i in range(len(grades))]
    t = _with_thresholds(per_value, names, buckets)
    n, nl = F.col("all_n"), F.col("left_n")
    nr = n - nl

    left = [F.col(f"left_c{i}").cast("double") for i in range(len(grades))]
    whole = [F.col(f"all_c{i}").cast("double") for i in range(len(grades))]
    right = [w - l for l, w in zip(left, whole)]
    gain = (_sum_of_squares(left) / nl + _sum_of_squares(right) / nr - _sum_of_squares(whole) / n) / n
    candidates = t.select(
        "ordinal", "feature", "threshold", nl.alias("left_rows"), nr.alias("right_rows"), gain.alias("gain")
    )
    return _ranked(candidates).select("feature", "threshold", "left_rows", "right_rows", "gain")


def best_variance_split(
    df: DataFrame, features: Sequence[str] = MEASUREMENTS, label: str = LABEL, buckets: int = 1024
) -> DataFrame:
    """The split with the largest variance reduction for predicting
    ``label`` as a number. One row: feature, threshold, left_rows,
    right_rows, left_mean, right_mean, gain."""
    melted = melt_features(df, features, (label,))
    y = F.col(label).cast("double")
    per_value = melted.groupBy("ordinal", "feature", "value").agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"))
    t = _with_thresholds(per_value, ["n", "sy"], buckets)
    n, nl = F.col("all_n"), F.col("left_n")
    nr = n - nl
    sl = F.col("left_sy")
    sr = F.col("all_sy") - sl
    st = F.col("all_sy")
    gain = (sl * sl / nl + sr * sr / nr - st * st / n) / n
    candidates = t.select(
        "ordinal",
        "feature",
        "threshold",
        nl.alias("left_rows"),
        nr.alias("right_rows"),
        (sl / nl).alias("left_mean"),
        (sr / nr).alias("right_mean"),
        gain.alias("gain"),
    )
    return _ranked(candidates).select("feature", "threshold", "left_rows", "right_rows", "left_mean", "right_mean", "gain")
