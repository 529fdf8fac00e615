"""Classification and regression metrics against hand-computed values and
MLlib's evaluators."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from gradeflow.operators import metrics as M
from gradeflow.operators.linear import regression_errors

# Made-up grades and predictions: class 7 is never predicted and class 9 is
# never true.
PAIRS = [(5.0, 5.0), (5.0, 5.0), (5.0, 6.0), (6.0, 6.0), (6.0, 5.0), (7.0, 6.0), (7.0, 9.0), (4.0, 4.0)]


@pytest.fixture
def scored(spark):
    return spark.createDataFrame(PAIRS, "quality double, prediction double")


def test_accuracy_and_weighted_f1_by_hand(scored):
    row = M.classification_metrics(scored).first()
    assert row["rows"] == 8
    assert row["accuracy"] == pytest.approx(0.5)
    assert row["weighted_f1"] == pytest.approx(0.475)


def test_metrics_match_mllib_evaluator(scored):
    row = M.classification_metrics(scored).first()
    for metric, ours in (("accuracy", row["accuracy"]), ("f1", row["weighted_f1"])):
        ev = MulticlassClassificationEvaluator(labelCol="quality", predictionCol="prediction", metricName=metric)
        assert ours == pytest.approx(ev.evaluate(scored), abs=1e-12)


def test_regression_errors_by_hand(scored):
    row = regression_errors(scored).first()
    assert row["rmse"] == pytest.approx(math.sqrt(0.875))
    assert row["mae"] == pytest.approx(0.625)
    assert row["r2"] == pytest.approx(1 / 9)


def test_empty_input_gives_nan_accuracy_and_zero_f1(spark):
    empty = spark.createDataFrame([], "quality double, prediction double")
    row = M.classification_metrics(empty).first()
    assert row["rows"] == 0
    assert math.isnan(row["accuracy"])
    assert row["weighted_f1"] == 0.0


def test_per_class_metrics(scored):
    got = {r["class"]: r for r in M.per_class_metrics(scored).collect()}
    assert set(got) == {4.0, 5.0, 6.0, 7.0, 9.0}
    assert (got[7.0]["support"], got[7.0]["predicted"], got[7.0]["f1"]) == (2, 0, 0.0)
    assert (got[9.0]["support"], got[9.0]["precision"], got[9.0]["recall"]) == (0, 0.0, 0.0)
    assert got[5.0]["precision"] == pytest.approx(2 / 3)
    assert got[5.0]["recall"] == pytest.approx(2 / 3)


def test_confusion_counts_sum_to_rows(scored):
    conf = M.confusion_matrix(scored).collect()
    assert sum(r["rows"] for r in conf) == len(PAIRS)
    assert {(r["quality"], r["prediction"]): r["rows"] for r in conf}[(5.0, 5.0)] == 2


def test_grouped_metrics_equal_metrics_of_each_group(spark):
    rows = [("a", q, p) for q, p in PAIRS] + [("b", 5.0, 5.0), ("b", 6.0, 5.0)]
    df = spark.createDataFrame(rows, "g string, quality double, prediction double")
    grouped = {r["g"]: r for r in M.classification_metrics(df, by=("g",)).collect()}
    for g in ("a", "b"):
        alone = M.classification_metrics(df.filter(df.g == g)).first()
        assert grouped[g]["accuracy"] == pytest.approx(alone["accuracy"])
        assert grouped[g]["weighted_f1"] == pytest.approx(alone["weighted_f1"])


def test_majority_baseline_breaks_ties_to_the_smaller_grade(spark):
    df = spark.createDataFrame([(6,), (5,), (6,), (5,), (7,)], "quality int")
    row = M.majority_class_baseline(df).first()
    assert (row["rows"], row["majority_grade"]) == (5, 5)
    assert row["share"] == pytest.approx(0.4)


def test_metric_report_columns(scored):
    row = M.metric_report(M.classification_metrics(scored)).first()
    assert row["accuracy_error"] == pytest.approx(0.5)
    assert row["f1_error"] == pytest.approx(0.525)
    assert row["accuracy_percent"] == pytest.approx(50.0)
