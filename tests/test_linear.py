"""The least-squares model against a brute-force solve."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL, MEASUREMENTS
from gradeflow.operators.linear import LinearWeights, fit_linear
from gradeflow.plans import grading
from gradeflow.plans.common import usable_fold


def _lstsq(pdf, features):
    x = np.c_[np.ones(len(pdf)), pdf[list(features)].to_numpy(dtype=float)]
    y = pdf[LABEL].to_numpy(dtype=float)
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    return w


def test_weights_match_a_direct_solve(spark, medium):
    train = usable_fold(spark, medium, "train")
    expected = _lstsq(train.select(*MEASUREMENTS, LABEL).toPandas(), MEASUREMENTS)
    got = {r["term"]: r["weight"] for r in grading.fit_linear_weights(spark, medium).collect()}
    assert got["intercept"] == pytest.approx(expected[0], abs=1e-7)
    for i, m in enumerate(MEASUREMENTS):
        assert got[m] == pytest.approx(expected[i + 1], abs=1e-7)


def test_predictions_match_a_direct_solve(spark, medium):
    train = usable_fold(spark, medium, "train")
    w = _lstsq(train.select(*MEASUREMENTS, LABEL).toPandas(), MEASUREMENTS)
    test = usable_fold(spark, medium, "test").select("sample_id", *MEASUREMENTS).toPandas()
    expected = w[0] + test[list(MEASUREMENTS)].to_numpy(dtype=float) @ w[1:]
    got = grading.score_linear_test(spark, medium).toPandas()
    assert len(got) == len(test)
    assert np.allclose(np.sort(got["prediction"].to_numpy()), np.sort(expected), atol=1e-8)


def test_constant_shift_of_the_label_moves_only_the_intercept(spark, small):
    train = usable_fold(spark, small, "train")
    a = LinearWeights.of(fit_linear(train), MEASUREMENTS)
    b = LinearWeights.of(fit_linear(train.withColumn(LABEL, F.col(LABEL) + 3)), MEASUREMENTS)
    assert b.intercept == pytest.approx(a.intercept + 3, abs=1e-6)
    assert np.allclose(a.coefficients, b.coefficients, atol=1e-8)


def test_duplicated_and_constant_features_still_fit(spark):
    # Made-up rows: a feature, its exact copy and a constant.
    rows = [(float(i), float(i), 1.0, 2.0 * i + 1.0) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, a2 double, k double, quality double")
    w = LinearWeights.of(fit_linear(df, ["a", "a2", "k"]), ["a", "a2", "k"])
    assert w.coefficients[0] + w.coefficients[1] == pytest.approx(2.0, abs=1e-6)
    assert w.coefficients[2] == pytest.approx(0.0, abs=1e-9)


def test_scaled_model_weights_are_raw_weights_times_deviation(spark, small):
    raw = {r["term"]: r["weight"] for r in grading.fit_linear_weights(spark, small).collect()}
    scaled = {r["term"]: r["weight"] for r in grading.linear_on_scaled_features(spark, small).collect()}
    train = usable_fold(spark, small, "train").select(*MEASUREMENTS).toPandas()
    sd = train.std(ddof=1)
    assert scaled["intercept"] == pytest.approx(raw["intercept"], rel=1e-6)
    for m in MEASUREMENTS:
        assert scaled[m] == pytest.approx(raw[m] * sd[m], rel=1e-5, abs=1e-9)


def test_null_or_nan_features_give_null_predictions(spark):
    w = LinearWeights(("a", "b"), (1.0, 2.0), 0.5)
    df = spark.createDataFrame([(1.0, 1.0), (None, 1.0), (float("nan"), 1.0)], "a double, b double")
    assert [r[0] for r in df.select(w.prediction()).collect()] == [3.5, None, None]


def test_saved_model_weights_equal_the_fit(spark, small):
    fitted = {r["term"]: r["weight"] for r in grading.fit_linear_weights(spark, small).collect()}
    saved = {r["term"]: r["weight"] for r in grading.saved_linear_weights(spark, small).collect()}
    assert saved == pytest.approx(fitted)
