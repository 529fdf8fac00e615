"""Column vocabulary and row predicates shared by every job.

The lab's measurement table names eleven measurements and a grade. Jobs that
take another table pass their own feature list; these names are only the
defaults for ``wine_samples``.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

# The eleven lab measurements, in the order the measurement table stores them.
MEASUREMENTS: tuple[str, ...] = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

LABEL = "quality"

# Grades a classifier can take as a class index: whole numbers in [0, 100).
LABEL_MIN = 0
LABEL_MAX = 99


def present(column: str | Column) -> Column:
    """True when a value is neither null nor NaN."""
    c = F.col(column) if isinstance(column, str) else column
    return c.isNotNull() & ~F.isnan(c)


def all_present(columns: Sequence[str]) -> Column:
    """True when every listed column is neither null nor NaN."""
    return reduce(lambda a, b: a & b, [present(c) for c in columns])


def label_in_range(label: str = LABEL) -> Column:
    """True when the grade is known and usable as a class index."""
    c = F.col(label)
    return c.isNotNull() & (c >= LABEL_MIN) & (c <= LABEL_MAX)


def usable_condition(features: Sequence[str] = MEASUREMENTS, label: str = LABEL) -> Column:
    """Rows a model can learn from or be judged on.

    The grade must be a valid class index and no feature may be null or NaN.
    Suspicious but well-formed values (a pH of -1, a density of 0) pass: they
    are data, not parse failures.
    """
    return label_in_range(label) & all_present(features)


def usable_rows(df: DataFrame, features: Sequence[str] = MEASUREMENTS, label: str = LABEL) -> DataFrame:
    """Keep usable rows; every copy of a resent record counts."""
    return df.filter(usable_condition(features, label))


def in_fold(df: DataFrame, fold: str, fold_col: str = "fold") -> DataFrame:
    """Rows of one dataset role (train, validation or test)."""
    return df.filter(F.col(fold_col) == F.lit(fold))


def round_half_away(column: str | Column) -> Column:
    """Nearest whole number, halves away from zero, kept as double.

    Spark's ``round`` uses HALF_UP on the magnitude, so 2.5 -> 3.0 and
    -2.5 -> -3.0. Adding 0.0 turns a rounded -0.0 into 0.0.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.round(c.cast("double"), 0) + F.lit(0.0)


def utc_day(column: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86_400).cast("int"))


def utc_month(column: str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(column), "month")


def is_floating(df: DataFrame, column: str) -> bool:
    """True when the column holds float or double values, the types with NaN."""
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def is_numeric(df: DataFrame, column: str) -> bool:
    """True when the column holds a number type, the only kind a feature vector takes."""
    return isinstance(df.schema[column].dataType, NumericType)


def select_feature_names(columns: Sequence[str], label_text: str = LABEL) -> list[str]:
    """Feature columns by the project's rule: every column whose name lacks
    the label text (case-sensitive substring), in table order."""
    return [c for c in columns if label_text not in c]
