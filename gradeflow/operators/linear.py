"""Least-squares grading model.

Fitting is MLlib's ``LinearRegression`` with no penalty. With up to 4,096
features it solves the normal equations: one distributed pass builds the
Gram matrix with partial sums per task, and only that small matrix reaches
the driver. Above that MLlib switches to L-BFGS, still distributed.

Scoring does not need the vector machinery: the fitted weights become one
Catalyst expression, ``intercept + w1 * x1 + ...``, which whole-stage code
generation compiles into the scan. A saved model is a ``PipelineModel``
(assembler plus regression) so that it binds input columns by name.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from gradeflow.functions.columns import LABEL, MEASUREMENTS, all_present
from gradeflow.operators.features import FEATURES_COL, vector_assembler

TRAINING_LABEL = "label"

TERMS_SCHEMA = StructType(
    [
        StructField("term", StringType(), False),
        StructField("ordinal", IntegerType(), False),
        StructField("weight", DoubleType(), False),
    ]
)


def linear_estimator(features_col: str = FEATURES_COL, label_col: str = TRAINING_LABEL) -> LinearRegression:
    """Ordinary least squares with an intercept and no penalty."""
    return LinearRegression(
        featuresCol=features_col,
        labelCol=label_col,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
    )


def training_frame(df: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Only the columns a fit reads, with the label as double."""
    return df.select(*features, F.col(label).cast("double").alias(TRAINING_LABEL))


def fit_linear(df: DataFrame, features: Sequence[str] = MEASUREMENTS, label: str = LABEL) -> PipelineModel:
    """Fit the grading model on named feature columns."""
    pipeline = Pipeline(stages=[vector_assembler(features), linear_estimator()])
    return pipeline.fit(training_frame(df, features, label))


def fit_linear_on_vectors(df: DataFrame, features_col: str, label_col: str) -> LinearRegressionModel:
    """Fit on a ready vector column, for wide inputs such as embeddings."""
    return linear_estimator(features_col, label_col).fit(df)


@dataclass(frozen=True)
class LinearWeights:
    """A fitted linear model's parameters, small enough to ship as literals."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float

    @classmethod
    def of(cls, model: PipelineModel | LinearRegressionModel, features: Sequence[str]) -> "LinearWeights":
        reg = model.stages[-1] if isinstance(model, PipelineModel) else model
        if not isinstance(reg, LinearRegressionModel):
            raise TypeError(f"expected a linear regression model, found {type(reg).__name__}")
        coef = tuple(float(x) for x in reg.coefficients.toArray())
        if len(coef) != len(features):
            raise ValueError(f"model has {len(coef)} weights but {len(features)} feature names were given")
        return cls(tuple(features), coef, float(reg.intercept))

    def prediction(self, guard: bool = True) -> Column:
        """intercept + sum of weight * feature. With ``guard`` the result is
        null when any feature is null or NaN; rows already filtered to usable
        ones can skip that check."""
        total = F.lit(self.intercept)
        for f, w in zip(self.features, self.coefficients):
            total = total + F.lit(w) * F.col(f).cast("double")
        return F.when(all_present(self.features), total) if guard else total

    def terms(self, spark: SparkSession, names: Sequence[str] | None = None) -> DataFrame:
        """One row per term: the intercept (ordinal 0), then each feature."""
        names = list(names or self.features)
        rows = [("intercept", 0, self.intercept)] + [
            (n, i + 1, w) for i, (n, w) in enumerate(zip(names, self.coefficients))
        ]
        return spark.createDataFrame(rows, TERMS_SCHEMA)


def score_linear(
    df: DataFrame, weights: LinearWeights, keep: Sequence[str] = ("sample_id",), output_col: str = "prediction"
) -> DataFrame:
    """Append the unrounded prediction."""
    return df.select(*keep, weights.prediction().alias(output_col))


def regression_errors(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Held-out error of unrounded predictions in one pass: rows, RMSE, MAE
    and R squared (against the mean label of the same rows)."""
    y = F.col(label).cast("double")
    e = F.col(prediction) - y
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"),
        F.var_pop(y).alias("var_y"),
    )
    sst = F.col("var_y") * F.col("rows")
    return agg.select(
        "rows",
        F.sqrt("mse").alias("rmse"),
        "mae",
        (F.lit(1.0) - F.col("sse") / sst).alias("r2"),
    )
