"""Feature preparation: choose columns, assemble vectors, scale to unit variance.

Assembly and scaling stay Catalyst expressions wherever the result is a plain
array, so they run inside whole-stage code generation. Model pipelines use
MLlib's ``VectorAssembler`` because its estimators need vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from gradeflow.functions.columns import (
    LABEL,
    MEASUREMENTS,
    all_present,
    is_numeric,
    select_feature_names,
)

FEATURES_COL = "features"


def feature_array(features: Sequence[str] = MEASUREMENTS) -> Column:
    """The listed columns as one ``array<double>``, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in features])


def vector_assembler(
    features: Sequence[str] = MEASUREMENTS,
    output_col: str = FEATURES_COL,
    handle_invalid: str = "error",
) -> VectorAssembler:
    """MLlib stage that packs the feature columns into one vector.

    ``handle_invalid`` is ``error`` (raise on null or NaN), ``skip`` (drop the
    row) or ``keep`` (NaN in the vector).
    """
    return VectorAssembler(inputCols=list(features), outputCol=output_col, handleInvalid=handle_invalid)


def assemble_features(
    df: DataFrame,
    features: Sequence[str] = MEASUREMENTS,
    ids: Sequence[str] = ("sample_id", "fold"),
    label: str = LABEL,
    output_col: str = FEATURES_COL,
) -> DataFrame:
    """One feature array per row that can form one: ids, the array, then the
    label as given. Rows with a null or NaN feature are left out, because a
    model would fail on them."""
    return df.filter(all_present(features)).select(*ids, feature_array(features).alias(output_col), label)


@dataclass(frozen=True)
class ScalerParams:
    """Per-feature statistics a scaler needs; a handful of numbers, so they
    travel to the driver and back into expressions as literals."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    stddevs: tuple[float | None, ...]

    @property
    def scales(self) -> tuple[float, ...]:
        return tuple(1.0 / s if s else 0.0 for s in self.stddevs)

    def scaled_column(self, feature: str) -> Column:
        """value / stddev, or 0.0 where the deviation is zero; no centring."""
        s = self.stddevs[self.features.index(feature)]
        if not s:
            return F.when(F.col(feature).isNotNull(), F.lit(0.0))
        return F.col(feature).cast("double") / F.lit(s)

    def scaled_array(self) -> Column:
        return F.array(*[self.scaled_column(f) for f in self.features])


def scaler_statistics(df: DataFrame, features: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Each feature's mean and sample standard deviation in one pass.

    One row per feature: ordinal, feature, mean, stddev and scale (1 / stddev,
    or 0.0 for a constant feature). The aggregation is a single global
    aggregate with map-side partial sums, so its shuffle is one row per task.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_samp(F.col(f).cast("double")).alias(f"s_{f}")]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f).alias("feature"),
                F.col(f"m_{f}").alias("mean"),
                F.col(f"s_{f}").alias("stddev"),
            )
            for i, f in enumerate(features)
        ]
    )
    out = wide.select(F.inline(rows))
    scale = F.when(F.col("stddev").isNull() | (F.col("stddev") == 0), F.lit(0.0)).otherwise(1.0 / F.col("stddev"))
    return out.select(
        F.col("ordinal").cast("int"), "feature", "mean", "stddev", scale.alias("scale")
    )


def fit_scaler(df: DataFrame, features: Sequence[str] = MEASUREMENTS) -> ScalerParams:
    """Fit a unit-variance scaler: the statistics are computed on Spark and
    only the per-feature numbers come back."""
    stats = {r["feature"]: r for r in scaler_statistics(df, features).collect()}
    return ScalerParams(
        tuple(features),
        tuple(stats[f]["mean"] for f in features),
        tuple(stats[f]["stddev"] for f in features),
    )


def scale_features(
    df: DataFrame, scaler: ScalerParams, keep: Sequence[str] = ("sample_id", "fold"), output_col: str = "scaled"
) -> DataFrame:
    """Append the features divided by their training deviations."""
    return df.select(*keep, scaler.scaled_array().alias(output_col))


def project_vectors(df: DataFrame, scaler: ScalerParams, keep: Sequence[str] = ("sample_id",)) -> DataFrame:
    """The assembled and the scaled feature arrays side by side, for
    inspection."""
    return df.select(
        *keep,
        feature_array(scaler.features).alias(FEATURES_COL),
        scaler.scaled_array().alias("scaled"),
    )


def feature_columns_report(spark: SparkSession, df: DataFrame, label_text: str = LABEL) -> DataFrame:
    """Which columns the project's rule takes as features, and whether each
    can enter a feature vector (only number types can)."""
    kept = select_feature_names(df.columns, label_text)
    schema = StructType(
        [
            StructField("ordinal", IntegerType(), False),
            StructField("column_name", StringType(), False),
            StructField("numeric", BooleanType(), False),
        ]
    )
    return spark.createDataFrame(
        [(i + 1, c, is_numeric(df, c)) for i, c in enumerate(kept)], schema
    )


def rename_last_column(columns: Sequence[str], name: str = LABEL) -> list[str]:
    """Name the last column ``name``, whatever it was called.

    Raises instead of producing a duplicate when another column already has
    that name.
    """
    cols = list(columns)
    if not cols:
        raise ValueError("no columns to rename")
    if name in cols[:-1]:
        raise ValueError(
            f"column {name!r} already exists at position {cols.index(name) + 1}; "
            "renaming the last column would duplicate it"
        )
    return cols[:-1] + [name]


def rename_label(df: DataFrame, name: str = LABEL) -> DataFrame:
    """The DataFrame with its last column renamed to the label name."""
    return df.toDF(*rename_last_column(df.columns, name))
