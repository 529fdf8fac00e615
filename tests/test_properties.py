"""Property tests: the Spark metrics and rounding against plain Python on
random inputs."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gradeflow.functions.columns import round_half_away
from gradeflow.operators.metrics import classification_metrics, per_class_metrics

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

pairs = st.lists(st.tuples(st.integers(0, 9), st.integers(-2, 11)), min_size=0, max_size=40)


def _python_metrics(rows):
    n = len(rows)
    if not n:
        return 0, math.nan, 0.0
    classes = {q for q, _ in rows} | {p for _, p in rows}
    f1 = 0.0
    for c in classes:
        s = sum(1 for q, _ in rows if q == c)
        p = sum(1 for _, x in rows if x == c)
        tp = sum(1 for q, x in rows if q == c and x == c)
        f1 += s * 2 * tp / (s + p)
    return n, sum(1 for q, p in rows if q == p) / n, f1 / n


@SETTINGS
@given(rows=pairs)
def test_metrics_equal_a_direct_count(spark, rows):
    df = spark.createDataFrame([(q, float(p)) for q, p in rows], "quality int, prediction double")
    got = classification_metrics(df).first()
    n, acc, f1 = _python_metrics(rows)
    assert got["rows"] == n
    assert (math.isnan(got["accuracy"]) and math.isnan(acc)) or got["accuracy"] == pytest.approx(acc, abs=1e-12)
    assert got["weighted_f1"] == pytest.approx(f1, abs=1e-12)
    per = {r["class"]: r for r in per_class_metrics(df).collect()}
    assert sum(r["support"] for r in per.values()) == n
    assert sum(r["predicted"] for r in per.values()) == n


@SETTINGS
@given(values=st.lists(st.integers(-2000, 2000), min_size=1, max_size=30))
def test_rounding_of_halves_and_near_halves(spark, values):
    xs = [v / 2 for v in values] + [v / 2 + 1e-9 for v in values] + [v / 2 - 1e-9 for v in values]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_away("x")).collect()]
    want = [math.copysign(math.floor(abs(x) + 0.5), x) + 0.0 for x in xs]
    assert got == want
