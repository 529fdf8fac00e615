"""Monthly refits, tuning, request monitoring and the jobs that train on delivered files."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL, MEASUREMENTS, round_half_away, utc_day, utc_month
from gradeflow.operators.metrics import classification_metrics, majority_class_baseline
from gradeflow.operators.moments import group_moments, total_moments
from gradeflow.plans import backtest, delivered_files, drift, forests, grading, requests
from gradeflow.plans.common import linear_weights, usable_fold


def test_each_month_is_graded_by_a_fit_on_earlier_receipts(spark, medium):
    rows = sorted(backtest.monthly_retraining_backtest(spark, medium).collect())
    train, test = usable_fold(spark, medium, "train"), usable_fold(spark, medium, "test")
    assert sum(r["rows"] for r in rows) == test.count()
    assert [r["train_rows"] for r in rows] == sorted(r["train_rows"] for r in rows)
    assert rows[0]["month"] == dt.date(2024, 1, 1)
    assert (rows[0]["train_rows"], rows[0]["accuracy"], rows[0]["weighted_f1"]) == (0, None, None)
    for r in (rows[2], rows[-1]):
        known = train.filter(F.col("received_at") < F.lit(r["month"]).cast("timestamp"))
        assert known.count() == r["train_rows"]
        month = test.filter(utc_month("measured_at") == F.lit(r["month"]))
        prediction = round_half_away(linear_weights(known).prediction())
        direct = classification_metrics(month.select(LABEL, prediction.alias("prediction"))).first()
        assert (r["rows"], r["accuracy"]) == (direct["rows"], pytest.approx(direct["accuracy"]))
        assert r["weighted_f1"] == pytest.approx(direct["weighted_f1"])


def test_least_squares_from_moments_equals_a_direct_solve(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(1, 0.003, 400), rng.normal(100, 900, 400), np.full(400, 7.0)])
    y = 3 + 50 * x[:, 0] - 0.01 * x[:, 1] + rng.normal(0, 0.1, 400)
    rows = [(i % 3, *map(float, row), float(label)) for i, (row, label) in enumerate(zip(x, y))]
    groups = group_moments(spark.createDataFrame(rows, "part int, a double, b double, c double, y double"), "part", ["a", "b", "c"], "y")
    assert sorted(groups) == [0, 1, 2]
    whole = total_moments(groups.values(), 4)
    intercept, weights = whole.least_squares()
    direct = np.linalg.lstsq(np.column_stack([np.ones(400), x[:, :2]]), y, rcond=None)[0]
    assert (whole.rows, weights[2]) == (400, 0.0)
    assert np.allclose(intercept + x @ weights, direct[0] + x[:, :2] @ direct[1:], atol=1e-9)
    one, (weight,) = whole.least_squares([1])
    direct = np.linalg.lstsq(np.column_stack([np.ones(400), x[:, 1]]), y, rcond=None)[0]
    assert (one, weight) == (pytest.approx(direct[0]), pytest.approx(direct[1]))


def test_days_and_months_are_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = spark.sql("SELECT timestamp_seconds(v) AS at FROM VALUES (1706745600L), (1706745599L), (-1L) AS t(v)")
        found = at.select(utc_day("at"), utc_month("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in found] == [
        (dt.date(2024, 2, 1), dt.date(2024, 2, 1)),
        (dt.date(2024, 1, 31), dt.date(2024, 1, 1)),
        (dt.date(1969, 12, 31), dt.date(1969, 12, 1)),
    ]


def test_bins_follow_exact_ranks_and_equal_cuts_leave_bins_empty(spark):
    # Made-up values: one value fills more than half of the table.
    values = [1.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    found = drift.training_bins(spark.createDataFrame([(v,) for v in values], "a double"), ["a"]).first()
    cuts = [values[math.ceil(k * len(values) / 10) - 1] for k in range(1, 10)]
    assert found["cuts"] == cuts
    bins = [sum(c < v for c in cuts) for v in values]
    assert found["shares"] == pytest.approx([bins.count(b) / len(values) for b in range(10)])


def test_unchanged_values_have_no_drift(spark, small):
    train = usable_fold(spark, small, "train")
    bins = drift.training_bins(train)
    same = drift.melt_features(train.withColumn("month", F.lit(dt.date(2024, 1, 1))), keep=("month",))
    rows = drift.stability_index(same, bins).collect()
    assert len(rows) == len(MEASUREMENTS)
    assert all(abs(r["psi"]) < 1e-12 for r in rows)


def test_grade_counts_add_up_to_the_graded_requests(spark, small):
    counts = requests.request_grade_distribution(spark, small)
    graded = requests.bulk_score_requests(spark, small)
    by_grade = {r[0]: r[1] for r in counts.groupBy("grade").agg(F.sum("requests")).collect()}
    assert by_grade == {r[0]: r[1] for r in graded.groupBy("grade").count().collect()}


def test_training_on_delivered_files_validates_both_models(spark, medium):
    row = delivered_files.train_and_validate_from_files(spark, medium).first()
    schema = delivered_files.training_schema(spark, medium)
    lines = delivered_files.lines(spark, medium)
    typed = {role: delivered_files.D.read_lines_by_position(lines, schema, roles=(role,)) for role in ("train", "validation")}
    features = [n for n, _ in schema if n != LABEL]
    usable = {role: delivered_files.usable_rows(df, features, LABEL) for role, df in typed.items()}
    prediction = round_half_away(linear_weights(usable["train"], features).prediction())
    direct = classification_metrics(usable["validation"].select(LABEL, prediction.alias("prediction"))).first()
    assert (row["rows"], row["linear_accuracy"], row["linear_f1"]) == pytest.approx(tuple(direct))
    assert 0 < row["forest_f1"] <= 1 and 0 < row["forest_accuracy"] <= 1


def test_files_without_held_out_rows_still_give_a_report(spark, small, scratch):
    lines = delivered_files.lines(spark, small)
    lines.filter(F.col("file_name").contains("TrainingDataset")).write.parquet(str(scratch / "csv_lines.parquet"))
    row = delivered_files.train_and_validate_from_files(spark, str(scratch)).first()
    assert (row["rows"], row["forest_f1"], row["linear_f1"]) == (0, 0.0, 0.0)
    assert math.isnan(row["forest_accuracy"]) and math.isnan(row["linear_accuracy"])
    row = delivered_files.grade_with_forest_regressor_from_files(spark, str(scratch)).first()
    assert row["rows"] == 0 and math.isnan(row["accuracy"]) and row["weighted_f1"] == 0.0


def test_preview_shows_two_scored_rows(spark, small):
    scored = {tuple(r) for r in grading.round_linear_test(spark, small).select("sample_id", "prediction").collect()}
    rows = grading.preview_test_predictions(spark, small).collect()
    assert len(rows) == 2
    assert all((r["sample_id"], r["prediction"]) in scored for r in rows)


def test_request_probabilities_cover_every_complete_request_once(spark, small):
    rows = forests.request_grade_probabilities(spark, small).collect()
    sent = forests.read_table(spark, small, "scoring_requests").filter(forests.all_present(MEASUREMENTS))
    assert sorted(r["request_id"] for r in rows) == sorted(r[0] for r in sent.select("request_id").distinct().collect())
    for r in rows:
        assert sum(r["probability"]) == pytest.approx(1.0)
        assert r["probability"][int(r["prediction"])] == max(r["probability"])
