"""Jobs that inspect how trees can split the usable train fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeflow.functions.columns import LABEL
from gradeflow.operators import forests as RF
from gradeflow.operators import splits as S
from gradeflow.plans.common import usable_fold
from gradeflow.session import run_dir


def train_grades(train: DataFrame) -> list[int]:
    """Distinct grades of usable rows: at most 100 values, by definition of
    a usable grade."""
    return sorted(r[0] for r in train.select(LABEL).distinct().collect())


def best_gini_split(spark: SparkSession, folder: str) -> DataFrame:
    """The single best Gini split for classifying grades."""
    train = usable_fold(spark, folder, "train")
    return S.best_gini_split(train, train_grades(train))


def best_variance_split(spark: SparkSession, folder: str) -> DataFrame:
    """The single best variance-reducing split for predicting grades."""
    return S.best_variance_split(usable_fold(spark, folder, "train"))


def forest_bin_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Thresholds the fitted 32-bin classifier splits at: per measurement and
    threshold, the number of inner nodes in all trees that use it."""
    model = RF.fit_forest_classifier(usable_fold(spark, folder, "train"))
    return RF.used_thresholds(spark, model, f"{run_dir(spark, 'forest-thresholds')}/forest")
