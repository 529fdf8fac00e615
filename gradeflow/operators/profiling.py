"""Profiling and cleaning of a measurement table.

Each profile is one scan with one aggregate whose partial results are merged
after the shuffle, so the shuffle carries a few rows per task whatever the
table size. Wide results are turned into one row per column with ``inline``
over an array of structs, which stays inside generated code.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradeflow.functions.columns import LABEL, LABEL_MAX, LABEL_MIN, MEASUREMENTS, is_floating, present


def nan_and_null_counts(df: DataFrame) -> DataFrame:
    """NaN and null counts of every column in one pass.

    One row per column: column_name, ordinal (1-based position), nan_count
    (0 for columns that are not floating point) and null_count (NaN is not
    null).
    """
    aggs: list[Column] = []
    for i, c in enumerate(df.columns):
        nan = F.count_if(F.isnan(F.col(c))) if is_floating(df, c) else F.lit(0).cast("long")
        aggs += [nan.alias(f"n{i}"), F.count_if(F.col(c).isNull()).alias(f"z{i}")]
    wide = df.agg(*aggs)
    return counts_to_rows(wide, df.columns)


def counts_to_rows(wide: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column from a one-row aggregate holding ``n<i>`` (NaN
    count) and ``z<i>`` (null count) for the column at position ``i``."""
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.col(f"n{i}").cast("long").alias("nan_count"),
                F.col(f"z{i}").cast("long").alias("null_count"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows))


def feature_profile(df: DataFrame, features: Sequence[str] = MEASUREMENTS, by: str = "fold") -> DataFrame:
    """Per group and feature: rows, nulls, NaNs, and over the remaining
    values mean, sample deviation, minimum and maximum. Sentinels such as a
    pH of -1 count as values."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(features):
        c = F.col(f).cast("double")
        v = F.when(present(c), c)
        aggs += [
            F.count_if(c.isNull()).alias(f"nul{i}"),
            F.count_if(F.isnan(c)).alias(f"nan{i}"),
            F.avg(v).alias(f"avg{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    wide = df.groupBy(by).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"nul{i}").cast("long").alias("nulls"),
                F.col(f"nan{i}").cast("long").alias("nans"),
                F.col(f"avg{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, f in enumerate(features)
        ]
    )
    out = wide.select(by, "rows", F.inline(rows))
    return out.select(by, "feature", "rows", "nulls", "nans", "mean", "stddev", "min", "max")


def label_distribution(df: DataFrame, label: str = LABEL, by: str = "fold") -> DataFrame:
    """Rows per group and grade, with each grade's share of its group.

    The window runs over the aggregated counts (one row per group and
    grade), never over raw rows.
    """
    counts = df.groupBy(by, label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(by))
    return counts.select(by, label, "rows", (F.col("rows") / total).alias("share"))


def approx_quantiles(
    df: DataFrame,
    features: Sequence[str] = MEASUREMENTS,
    probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of each feature in one pass.

    ``percentile_approx`` keeps a mergeable sketch per task; a rank error of
    at most n / accuracy is guaranteed. One row per feature and probability.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    wide = df.agg(
        *[F.percentile_approx(F.col(f).cast("double"), probs, accuracy).alias(f"q{i}") for i, f in enumerate(features)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.lit(float(p)).alias("p"), F.col(f"q{i}")[j].alias("value"))
            for i, f in enumerate(features)
            for j, p in enumerate(probabilities)
        ]
    )
    return wide.select(F.inline(rows))


def approx_distinct_counts(df: DataFrame, features: Sequence[str] = MEASUREMENTS, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per feature, from mergeable HLL
    sketches (one per task, merged after the shuffle).

    Values are keyed by their exact text form, so NaN counts as one value and
    -0.0 as 0.0. With ``lg_config_k`` 14 the sketch is exact while it holds
    few values and within about 1% (one standard error) beyond that.
    """

    def canonical(f: str) -> Column:
        c = F.col(f).cast("double")
        return F.when(F.isnan(c), F.lit("NaN")).otherwise((c + F.lit(0.0)).cast("string"))

    wide = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(canonical(f), lg_config_k)).alias(f"d{i}") for i, f in enumerate(features)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.col(f"d{i}").cast("long").alias("distinct_values"))
            for i, f in enumerate(features)
        ]
    )
    return wide.select(F.inline(rows))


def quarantine_reason(features: Sequence[str] = MEASUREMENTS, label: str = LABEL) -> Column:
    """Why a row cannot be used, or null when it can: the first of
    label_missing, label_out_of_range, feature_missing, feature_nan."""
    lab = F.col(label)
    any_null = reduce(lambda a, b: a | b, [F.col(f).isNull() for f in features])
    any_nan = reduce(lambda a, b: a | b, [F.isnan(F.col(f)) for f in features])
    return (
        F.when(lab.isNull(), F.lit("label_missing"))
        .when((lab < LABEL_MIN) | (lab > LABEL_MAX), F.lit("label_out_of_range"))
        .when(any_null, F.lit("feature_missing"))
        .when(any_nan, F.lit("feature_nan"))
    )


def deduplicate(df: DataFrame, key: Sequence[str] = ("sample_id",)) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are identical
    copies. ``dropDuplicates`` is an aggregate, so copies are merged inside
    each task before the shuffle and a hot key never fills one reducer."""
    return df.dropDuplicates(list(key))
