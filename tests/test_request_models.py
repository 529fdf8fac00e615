"""Models for requests and graded samples beyond the plain linear fit, against direct calculations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL, MEASUREMENTS
from gradeflow.operators import twins
from gradeflow.operators.asof import latest_before
from gradeflow.operators.forests import fit_forest_regressor, regress
from gradeflow.operators.ordinal import fit_ordinal
from gradeflow.operators.robust import value_limits, within_limits
from gradeflow.operators.twins import count_twins
from gradeflow.plans import calibration, forests, grading, requests, unseen_wineries
from gradeflow.plans.common import fitted_linear, linear_weights, usable_fold
from gradeflow.plans.twins import near_equal_samples
from gradeflow.sources.tables import read_table


def _arrays(df):
    rows = df.select(*MEASUREMENTS, LABEL).toPandas().to_numpy(float)
    return rows[:, :-1], rows[:, -1]


def test_latest_record_across_stretches_and_ties(spark):
    rng = np.random.default_rng(3)
    records = [(int(g), int(t), i) for i, (g, t) in enumerate(zip(rng.integers(0, 3, 300), rng.integers(0, 2000, 300)))]
    events = [(int(g), int(t), i) for i, (g, t) in enumerate(zip(rng.integers(0, 4, 200), rng.integers(0, 2000, 200)))]
    seconds = lambda rows, name: spark.createDataFrame(rows, f"g int, t long, {name} int").withColumn("t", F.timestamp_seconds("t"))
    found = latest_before(seconds(events, "event"), seconds(records, "record").withColumnRenamed("t", "r"), "g", "t", "r", ["record"], stretch=50)
    got = {row["event"]: row["latest"] and row["latest"]["record"] for row in found.collect()}
    wanted = {i: max(((rt, r) for rg, rt, r in records if rg == g and rt <= t), default=(0, None))[1] for g, t, i in events}
    assert got == wanted


def test_incomplete_requests_get_the_model_of_what_they_have(spark, medium):
    rows = {row["request_id"]: row for row in requests.grade_every_request(spark, medium).collect()}
    given = read_table(spark, medium, "scoring_requests").dropDuplicates(["request_id"])
    assert len(rows) == given.count() and all(row["prediction"] is not None for row in rows.values())
    full = given.select("request_id", fitted_linear(spark, medium).prediction().alias("p")).collect()
    for row in full:
        assert (row["p"] is None) == bool(rows[row["request_id"]]["missing"])
        assert row["p"] is None or rows[row["request_id"]]["prediction"] == pytest.approx(row["p"], abs=1e-6)
    some = next(row for row in rows.values() if row["missing"] == ["citric_acid"])
    rest = [c for c in MEASUREMENTS if c != "citric_acid"]
    weights = linear_weights(usable_fold(spark, medium, "train"), rest)
    direct = given.filter(F.col("request_id") == some["request_id"]).select(weights.prediction()).first()[0]
    assert some["prediction"] == pytest.approx(direct, abs=1e-6)


def test_a_request_without_measurements_gets_the_mean_grade(spark, small):
    train = usable_fold(spark, small, "train")
    nothing = spark.createDataFrame([(1, *[None] * 11)], "request_id long, " + ", ".join(f"{c} double" for c in MEASUREMENTS))
    moments = requests.total_moments(requests.group_moments(train).values())
    row = requests.grade_incomplete_requests(nothing, moments).first()
    assert row["missing"] == list(MEASUREMENTS)
    assert row["prediction"] == pytest.approx(train.agg(F.avg(LABEL)).first()[0])


def test_unseen_wineries_are_graded_by_the_others(spark, medium):
    rows = {row["winery_group"]: row for row in unseen_wineries.unseen_winery_validation(spark, medium).collect()}
    test, train = usable_fold(spark, medium, "test"), usable_fold(spark, medium, "train")
    assert sum(row["rows"] for row in rows.values()) == test.count()
    inside = F.col("winery_id") % 5 == 2
    right = F.round(linear_weights(train.filter(~inside)).prediction()) == F.col(LABEL)
    assert rows[2]["unseen_accuracy"] == pytest.approx(test.filter(inside).agg(F.avg(right.cast("int"))).first()[0])
    right = F.round(linear_weights(train).prediction()) == F.col(LABEL)
    assert rows[2]["seen_accuracy"] == pytest.approx(test.filter(inside).agg(F.avg(right.cast("int"))).first()[0])


def test_robust_weights_balance_the_cut_off_errors(spark, medium):
    train = usable_fold(spark, medium, "train")
    terms = {row["term"]: row for row in grading.robust_linear_fit(spark, medium).collect()}
    x, y = _arrays(train)
    n = len(y)
    for i, name in enumerate(MEASUREMENTS):
        ordered = np.sort(x[:, i])
        low, high = ordered[math.ceil(n / 100) - 1], ordered[math.ceil(99 * n / 100) - 1]
        assert (terms[name]["lower_limit"], terms[name]["upper_limit"]) == (low, high)
        x[:, i] = np.clip(x[:, i], low, high)
    error = y - terms["intercept"]["weight"] - x @ [terms[name]["weight"] for name in MEASUREMENTS]
    pull = np.clip(error, -1, 1)
    # At the least loss, errors cut off at 1 balance in every direction.
    spread = np.column_stack([np.ones(n), (x - x.mean(axis=0)) / x.std(axis=0)])
    assert np.abs(spread.T @ pull / n).max() < 1e-9
    limits = value_limits(train)
    assert within_limits(train, limits).agg(F.max("total_sulfur_dioxide")).first()[0] == limits["total_sulfur_dioxide"][1]


def test_ordinal_model_is_the_most_likely(spark, medium):
    train = usable_fold(spark, medium, "train")
    model = fit_ordinal(train)
    x, y = _arrays(train)
    assert model.classes == tuple(sorted(set(y.astype(int)))) and list(model.thresholds) == sorted(model.thresholds)
    place, scale = np.searchsorted(model.classes, y), x.std(axis=0)

    def likelihood(weights, thresholds):
        upper = np.append(thresholds, np.inf)[place] - x @ weights
        lower = np.insert(thresholds, 0, -np.inf)[place] - x @ weights
        return np.log(1 / (1 + np.exp(-upper)) - 1 / (1 + np.exp(-lower))).mean()

    weights, thresholds = np.array(model.weights), np.array(model.thresholds)
    best = likelihood(weights, thresholds)
    for i in range(len(MEASUREMENTS)):
        for step in (1e-3, -1e-3):
            assert likelihood(weights + np.eye(11)[i] * step / scale[i], thresholds) < best
    for i in range(len(thresholds)):
        for step in (1e-2, -1e-2):
            assert likelihood(weights, thresholds + np.eye(len(thresholds))[i] * step) < best


def test_ordinal_grades_have_whole_probabilities(spark, small):
    rows = grading.ordinal_grade_model(spark, small).collect()
    assert len(rows) == usable_fold(spark, small, "test").count()
    for row in rows:
        assert sum(row["probability"]) == pytest.approx(1) and min(row["probability"]) >= 0
        assert row["prediction"] == int(np.argmax(row["probability"]))


def test_calibrated_probabilities_match_pooled_shares(spark, medium):
    weights = fitted_linear(spark, medium)
    held = usable_fold(spark, medium, "validation").select(weights.prediction().alias("s"), LABEL).toPandas().sort_values("s")
    scores, at = np.unique(held["s"].to_numpy(), return_inverse=True)
    curves = []
    for grade in range(1, int(held[LABEL].max()) + 1):
        pools = []  # sum, rows, scores
        for total, rows in zip(np.bincount(at, held[LABEL] >= grade), np.bincount(at)):
            pools.append([total, rows, 1])
            while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last)]
        curves.append(np.repeat([p[0] / p[1] for p in pools], [p[2] for p in pools]))
    asked = read_table(spark, medium, "scoring_requests").dropDuplicates(["request_id"]).select("request_id", weights.prediction().alias("s"))
    asked = {row["request_id"]: row["s"] for row in asked.collect()}
    rows = calibration.calibrated_grade_probabilities(spark, medium).collect()
    assert len(rows) == len(asked)
    for row in rows:
        score = asked[row["request_id"]]
        if score is None:
            assert row["probability"] is None
            continue
        at_least = np.array([1.0, *[np.interp(score, scores, curve) for curve in curves], 0.0])
        assert row["probability"] == pytest.approx(at_least[:-1] - at_least[1:], abs=1e-9)
        assert sum(row["probability"]) == pytest.approx(1)


def test_curves_read_the_validation_rows_once(spark, small):
    weights = fitted_linear(spark, small)
    validation = usable_fold(spark, small, "validation").select(*MEASUREMENTS, LABEL)
    read = spark.sparkContext.accumulator(0)

    def watched(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    curves = calibration.grade_curves(spark, validation.mapInPandas(watched, validation.schema), weights)
    assert len(curves) == validation.agg(F.max(LABEL)).first()[0]
    assert read.value == validation.count() > 0
    with pytest.raises(ValueError, match="no validation rows"):
        calibration.grade_curves(spark, validation.limit(0), weights)


def test_retries_are_dropped_by_their_score_alone(spark, small):
    plan = calibration.calibrated_grade_probabilities(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "first(graded" in plan and not any(f"first({name}" in plan for name in MEASUREMENTS)


def test_contributions_lead_from_the_mean_to_the_prediction(spark, small):
    rows = {row["request_id"]: row for row in forests.forest_grade_explanations(spark, small).collect()}
    model = fit_forest_regressor(usable_fold(spark, small, "train"))
    given = read_table(spark, small, "scoring_requests").dropDuplicates(["request_id"])
    complete = given.dropna(subset=list(MEASUREMENTS)).filter(~F.exists(F.array(*MEASUREMENTS), F.isnan))
    predictions = {row["request_id"]: row["prediction"] for row in regress(model, complete, keep=("request_id",)).collect()}
    assert {name for name, row in rows.items() if row["prediction"] is not None} == set(predictions)
    for name, prediction in predictions.items():
        assert rows[name]["prediction"] == pytest.approx(prediction)
        assert rows[name]["base"] + sum(rows[name]["contributions"]) == pytest.approx(prediction)


def test_twins_within_tolerance_however_many_are_equal(spark):
    rng = np.random.default_rng(4)
    # Made-up values on a coarse raster, so that many are equal or exactly a tolerance apart.
    tolerances = {"a": 0.2, "b": 5.0}
    draw = lambda first: [(first + i, float(a) / 10, float(b)) for i, (a, b) in enumerate(zip(rng.integers(-9, 9, 150), rng.integers(0, 60, 150)))]
    asked, known = draw(0), draw(1000)
    frames = [spark.createDataFrame(rows, "sample_id long, a double, b double") for rows in (asked, known)]
    got = {row["sample_id"]: (row["twins"], row["first_twin"]) for row in count_twins(*frames, tolerances, ["a", "b"]).collect()}
    wanted = {}
    for name, a, b in asked:
        twins = [other for other, c, d in known if round(abs(a - c), 6) <= 0.2 and round(abs(b - d), 6) <= 5]
        if twins:
            wanted[name] = (len(twins), min(twins))
    assert got == wanted


def test_copies_are_one_twin_also_in_cells_shared_out_by_key(spark, monkeypatch):
    monkeypatch.setattr(twins, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(twins, "_CELL_SAMPLED", 10)
    # Made-up values: most rows are equal, so that no cut can part them, and all rows come twice.
    known = [(100 + i, 1.0, 1.0) for i in range(60)] + [(200 + i, float(i), 50.0) for i in range(40)] + [(300, None, 1.0)]
    asked = [(1, 1.0, 1.0), (2, 1.0, 1.0), (3, 1.1, 1.5), (4, 7.0, 50.0), (5, 7.5, 50.0), (6, None, 1.0)]
    frames = [spark.createDataFrame(rows * 2, "sample_id long, a double, b double").repartition(3) for rows in (asked, known)]
    found = sorted(map(tuple, count_twins(*frames, {"a": 0.2, "b": 1.0}, ["a", "b"]).collect()))
    assert found == [(1, 60, 100), (2, 60, 100), (3, 60, 100), (4, 1, 207)]


def test_samples_are_shuffled_once_to_meet_their_twins(spark, small):
    found = near_equal_samples(spark, small)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Both sides by cell, the twins' totals, and the distinct samples. The join that names the samples is a broadcast here.
    assert plan.count("Exchange hashpartitioning") == 4


def test_few_pairs_are_compared_to_find_all_twins():
    rng = np.random.default_rng(5)
    ours, theirs = rng.random((1000, 4)), rng.random((20_000, 4))
    reach, columns = np.full(4, 0.02), [0, 1, 2, 3]
    got = sorted(pair for a, b in twins._near_pairs(ours, theirs, reach, columns) for pair in zip(a.tolist(), b.tolist()))
    near = np.all(np.abs(ours[:, None] - theirs) <= reach, axis=2)
    assert got == list(zip(*(places.tolist() for places in np.nonzero(near)))) and got
    cuts = twins._halved(theirs, reach, columns, 100)
    known = {cell: len(rows) for cell, rows in twins._dealt(cuts, theirs, np.zeros(4), np.arange(len(theirs)))}
    assert sum(known.values()) == len(theirs) and max(known.values()) <= 100
    assert sum(len(rows) * known[cell] for cell, rows in twins._dealt(cuts, ours, reach, np.arange(len(ours))) if len(rows)) < 0.05 * near.size
