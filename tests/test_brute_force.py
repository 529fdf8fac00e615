"""Jobs without reference SQL, checked against plain numpy / pandas / Python
re-computations on the same tables."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from gradeflow.functions.columns import MEASUREMENTS
from gradeflow.plans import delivered_files, grading, profiling, requests
from gradeflow.sources.tables import read_table


def _round_half_away(x):
    return np.sign(x) * np.floor(np.abs(x) + 0.5) + 0.0


@pytest.fixture(scope="module")
def expected(spark, medium):
    t = read_table(spark, medium, "wine_samples").toPandas()
    ok = t["quality"].notna() & t["quality"].between(0, 99)
    for m in MEASUREMENTS:
        ok &= t[m].notna() & ~np.isnan(t[m].astype(float))
    u = t[ok]
    train, test = u[u.fold == "train"], u[u.fold == "test"].copy()
    x = np.c_[np.ones(len(train)), train[list(MEASUREMENTS)].to_numpy(float)]
    w, *_ = np.linalg.lstsq(x, train["quality"].to_numpy(float), rcond=None)
    test["raw"] = w[0] + test[list(MEASUREMENTS)].to_numpy(float) @ w[1:]
    test["pred"] = _round_half_away(test["raw"].to_numpy())
    return {"train": train, "test": test, "w": w}


def _metrics(df):
    y, p = df["quality"].astype(float), df["pred"]
    n = len(df)
    acc = float((y == p).mean()) if n else math.nan
    f1 = 0.0
    for c in set(y) | set(p):
        s, q, tp = (y == c).sum(), (p == c).sum(), ((y == c) & (p == c)).sum()
        f1 += s * 2 * tp / (s + q)
    return n, acc, f1 / n if n else 0.0


def test_metric_report(spark, medium, expected):
    n, acc, f1 = _metrics(expected["test"])
    row = grading.linear_test_report(spark, medium).first()
    assert row["accuracy"] == pytest.approx(acc, abs=1e-12)
    assert row["weighted_f1"] == pytest.approx(f1, abs=1e-12)
    assert row["accuracy_percent"] == pytest.approx(100 * acc)


def test_confusion_and_per_class(spark, medium, expected):
    t = expected["test"]
    want = t.groupby(["quality", "pred"]).size().to_dict()
    got = {(r["quality"], r["prediction"]): r["rows"] for r in grading.linear_test_confusion(spark, medium).collect()}
    assert got == want
    per = {r["class"]: r for r in grading.linear_test_per_class(spark, medium).collect()}
    for c, r in per.items():
        s, p = (t.quality == c).sum(), (t.pred == c).sum()
        assert (r["support"], r["predicted"]) == (s, p)


@pytest.mark.parametrize("group", ["color", "winery_id"])
def test_metrics_per_group(spark, medium, expected, group):
    t = expected["test"].copy()
    if group == "color":
        t["color"] = t["color"].str.strip(" ").str.lower()
        job = grading.linear_test_metrics_by_color
    else:
        job = grading.linear_test_metrics_by_winery
    got = {r[group]: r for r in job(spark, medium).collect()}
    keys = t[group].where(t[group].notna(), None)
    for key, part in t.groupby(keys.fillna("<null>"), dropna=False):
        n, acc, f1 = _metrics(part)
        r = got[None if key == "<null>" else key]
        assert r["rows"] == n
        assert r["accuracy"] == pytest.approx(acc, abs=1e-12)
        assert r["weighted_f1"] == pytest.approx(f1, abs=1e-12)
    assert len(got) == t[group].nunique(dropna=False)


def test_errors_residuals_and_range(spark, medium, expected):
    t, train = expected["test"], expected["train"]
    e = t["raw"] - t["quality"]
    row = grading.evaluate_linear_test(spark, medium).first()
    assert row["rmse"] == pytest.approx(float(np.sqrt((e**2).mean())), abs=1e-9)
    assert row["mae"] == pytest.approx(float(e.abs().mean()), abs=1e-9)
    assert row["r2"] == pytest.approx(1 - float((e**2).sum() / ((t.quality - t.quality.mean()) ** 2).sum()), abs=1e-9)
    res = {r["quality"]: r for r in grading.linear_test_residuals_by_grade(spark, medium).collect()}
    for q, part in t.groupby("quality"):
        assert res[q]["mean_residual"] == pytest.approx(float((part.raw - q).mean()), abs=1e-9)
    rng = grading.linear_test_out_of_range(spark, medium).first()
    assert rng["below"] == (t.pred < train.quality.min()).sum()
    assert rng["above"] == (t.pred > train.quality.max()).sum()


def test_request_grades(spark, medium, expected):
    w = expected["w"]
    req = read_table(spark, medium, "scoring_requests").toPandas().drop_duplicates("request_id")
    raw = w[0] + req[list(MEASUREMENTS)].to_numpy(float) @ w[1:]
    want = dict(zip(req.request_id, raw))
    got = requests.bulk_score_requests(spark, medium).collect()
    assert len(got) == len(req)
    for r in got:
        if np.isnan(want[r["request_id"]]):
            assert r["prediction"] is None and r["grade"] is None
        else:
            assert r["prediction"] == pytest.approx(want[r["request_id"]], abs=1e-8)
            assert r["grade"] == int(_round_half_away(np.array([r["prediction"]]))[0])


def test_quantiles_within_rank_tolerance(spark, medium, expected):
    train = expected["train"]
    n = len(train)
    for r in profiling.train_feature_quantiles(spark, medium).collect():
        values = np.sort(train[r["feature"]].to_numpy(float))
        lo = np.searchsorted(values, r["value"], "left") + 1
        hi = np.searchsorted(values, r["value"], "right")
        target = r["p"] * n
        assert hi >= lo
        assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n


def test_distinct_values_within_five_percent(spark, medium):
    t = read_table(spark, medium, "wine_samples").toPandas()
    for r in profiling.sample_distinct_values(spark, medium).collect():
        col = t[r["feature"]].dropna().astype(float)
        exact = col[~np.isnan(col)].nunique() + (1 if np.isnan(col).any() else 0)
        assert abs(r["distinct_values"] - exact) <= 0.05 * exact


def test_wide_embedding_weights(spark, medium):
    emb = read_table(spark, medium, "embeddings").toPandas()
    ok = emb["label"].notna() & emb["embedding"].map(lambda e: e is not None and len(e) == 64 and all(v is not None and not np.isnan(v) for v in e))
    e = emb[ok]
    x = np.c_[np.ones(len(e)), np.stack(e["embedding"].to_numpy()).astype(float)]
    w, *_ = np.linalg.lstsq(x, e["label"].to_numpy(float), rcond=None)
    got = {r["ordinal"]: r["weight"] for r in grading.embeddings_linear_weights(spark, medium).collect()}
    assert len(got) == 65
    assert max(abs(got[i] - w[i]) for i in range(65)) <= 1e-4


_WHOLE = re.compile(r"^[+-]?[0-9]+$")
_NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _parse(cell, kind):
    if cell is None:
        return None
    cell = cell.strip(" ")
    if kind == "int":
        return int(cell) if _WHOLE.match(cell) and -(2**31) <= int(cell) < 2**31 else None
    if cell == "NaN":
        return math.nan
    return float(cell) if _NUMBER.match(cell) else None


def test_held_out_parse_by_position(spark, medium):
    lines = read_table(spark, medium, "csv_lines").toPandas().sort_values(["file_name", "line_no"])
    lines["text"] = lines["line"].str.replace(r"\r\Z", "", regex=True)
    kinds = [t for _, t in delivered_files.training_schema(spark, medium)]
    names = [n for n, _ in delivered_files.training_schema(spark, medium)]
    want = {}
    for name, f in lines.groupby("file_name"):
        if "TrainingDataset" in name:
            continue
        header = f[f.line_no == 1]["text"].iloc[0]
        for _, r in f[f.line_no > 1].iterrows():
            if r.text.strip(" ") == "" or r.text == header:
                continue
            cells = r.text.split(";")
            want[(name, r.line_no)] = tuple(_parse(cells[i] if i < len(cells) else None, k) for i, k in enumerate(kinds))
    got = {}
    for r in delivered_files.held_out_rows_by_position(spark, medium).collect():
        got[(r["file_name"], r["line_no"])] = tuple(r[n] for n in names)
    assert set(got) == set(want)

    def same(a, b):
        return (a is None and b is None) or (a is not None and b is not None and (a == b or (a != a and b != b)))

    for k in want:
        assert all(same(a, b) for a, b in zip(got[k], want[k])), k


def test_winery_grade_drift(spark, medium, expected):
    from gradeflow.plans.quality_checks import winery_grade_drift

    t = expected["test"].copy()
    t["month"] = t["measured_at"].dt.to_period("M").dt.start_time.dt.date
    got = {(r["winery_id"], r["month"]): r for r in winery_grade_drift(spark, medium).collect()}
    assert len(got) == t.groupby(["winery_id", "month"]).ngroups
    for (w, m), part in t.groupby(["winery_id", "month"]):
        r = got[(w, m)]
        assert r["rows"] == len(part)
        assert r["mean_prediction"] == pytest.approx(float(part.raw.mean()), abs=1e-9)
        assert r["accuracy"] == pytest.approx(float((part.pred == part.quality).mean()), abs=1e-12)
