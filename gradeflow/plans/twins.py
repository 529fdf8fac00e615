"""Test samples that repeat a training sample within lab tolerance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeflow.functions.columns import in_fold
from gradeflow.operators.twins import count_twins
from gradeflow.plans.common import usable_samples

#: How far two measurements of the same wine may lie apart.
LAB_TOLERANCES = {
    "fixed_acidity": 0.4,
    "volatile_acidity": 0.04,
    "citric_acid": 0.05,
    "residual_sugar": 0.5,
    "chlorides": 0.01,
    "free_sulfur_dioxide": 5.0,
    "total_sulfur_dioxide": 15.0,
    "density": 0.001,
    "ph": 0.05,
    "sulphates": 0.05,
    "alcohol": 0.2,
}
#: The measurements that tell samples apart; most samples are alike in the others.
GRID = tuple(c for c in LAB_TOLERANCES if c not in ("chlorides", "density"))


def near_equal_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct usable test samples with a twin in the train fold: how many twins,
    and the smallest one's id. Such repeats make test accuracy look too good."""
    usable = usable_samples(spark, folder)
    return count_twins(in_fold(usable, "test"), in_fold(usable, "train"), LAB_TOLERANCES, GRID)
