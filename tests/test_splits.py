"""The best single split against a brute-force search in Python."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gradeflow.operators.splits import best_gini_split, best_variance_split


def _brute(pdf: pd.DataFrame, features, impurity):
    n = len(pdf)
    y = pdf["quality"].to_numpy()

    def imp(v):
        if impurity == "gini":
            _, counts = np.unique(v, return_counts=True)
            return 1.0 - ((counts / len(v)) ** 2).sum()
        return ((v - v.mean()) ** 2).mean()

    best = None
    whole = imp(y)
    for o, f in enumerate(features):
        values = np.unique(pdf[f].to_numpy())
        for a, b in zip(values[:-1], values[1:]):
            t = (a + b) / 2
            left = pdf[f].to_numpy() <= t
            gain = whole - left.sum() / n * imp(y[left]) - (~left).sum() / n * imp(y[~left])
            key = (-round(gain, 12), o, t)
            if best is None or key < best[0]:
                best = (key, f, t, int(left.sum()), gain)
    return best


@pytest.fixture
def table(spark):
    rng = np.random.default_rng(7)
    # Made-up measurements with repeated values and a grade that depends on them.
    a = rng.integers(0, 12, 300).astype(float)
    b = np.round(rng.normal(0, 1, 300), 1)
    c = np.full(300, 2.0)
    q = (3 + (a > 6) + (b > 0.3) + rng.integers(0, 2, 300)).astype(int)
    pdf = pd.DataFrame({"a": a, "b": b, "c": c, "quality": q})
    return pdf, spark.createDataFrame(pdf)


@pytest.mark.parametrize("buckets", [1024, 3])
def test_gini_split_matches_brute_force(table, buckets):
    pdf, df = table
    _, f, t, left, gain = _brute(pdf, ["a", "b", "c"], "gini")
    row = best_gini_split(df, sorted(pdf["quality"].unique().tolist()), ["a", "b", "c"], buckets=buckets).first()
    assert (row["feature"], row["threshold"], row["left_rows"]) == (f, t, left)
    assert row["right_rows"] == len(pdf) - left
    assert row["gain"] == pytest.approx(gain, abs=1e-12)


@pytest.mark.parametrize("buckets", [1024, 3])
def test_variance_split_matches_brute_force(table, buckets):
    pdf, df = table
    _, f, t, left, gain = _brute(pdf, ["a", "b", "c"], "variance")
    row = best_variance_split(df, ["a", "b", "c"], buckets=buckets).first()
    assert (row["feature"], row["threshold"], row["left_rows"]) == (f, t, left)
    assert row["gain"] == pytest.approx(gain, abs=1e-12)
    y = pdf["quality"].to_numpy()
    assert row["left_mean"] == pytest.approx(y[pdf[f].to_numpy() <= t].mean())


def test_every_candidate_threshold_matches_a_direct_count(table):
    from pyspark.sql import functions as F

    from gradeflow.operators.splits import _with_thresholds, melt_features

    pdf, df = table
    per_value = melt_features(df, ["b"], ("quality",)).groupBy("ordinal", "feature", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    got = sorted((r["threshold"], r["left_n"], r["all_n"]) for r in _with_thresholds(per_value, ["n"], 4).collect())
    values = np.unique(pdf["b"])
    want = sorted(((a + b) / 2, int((pdf["b"] <= a).sum()), len(pdf)) for a, b in zip(values[:-1], values[1:]))
    assert got == want
