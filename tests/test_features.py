"""Feature assembly, scaling, column choice and label renaming."""

from __future__ import annotations


import pytest

from gradeflow.operators.features import (
    assemble_features,
    feature_columns_report,
    fit_scaler,
    rename_label,
    rename_last_column,
    scaler_statistics,
)


# The rows in these tests are made up for them.


def test_scaling_divides_by_sample_deviation_and_zeroes_constants(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    scaler = fit_scaler(df, ["a", "b"])
    assert scaler.stddevs[0] == pytest.approx(1.0)
    assert scaler.stddevs[1] == 0.0
    got = [r[0] for r in df.select(scaler.scaled_array()).collect()]
    assert got == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]
    stats = {r["feature"]: r for r in scaler_statistics(df, ["a", "b"]).collect()}
    assert stats["a"]["scale"] == pytest.approx(1.0)
    assert stats["b"]["scale"] == 0.0
    assert (stats["a"]["ordinal"], stats["b"]["ordinal"]) == (1, 2)


def test_assembly_leaves_out_rows_with_null_or_nan(spark):
    df = spark.createDataFrame(
        [(1, "train", 1.0, 2.0, 5), (2, "test", None, 2.0, 6), (3, "test", float("nan"), 1.0, None), (4, "test", 3.0, 4.0, None)],
        "sample_id long, fold string, a double, b double, quality int",
    )
    out = assemble_features(df, ["a", "b"]).orderBy("sample_id").collect()
    assert [(r["sample_id"], r["features"], r["quality"]) for r in out] == [(1, [1.0, 2.0], 5), (4, [3.0, 4.0], None)]
    assert assemble_features(df, ["a", "b"]).columns == ["sample_id", "fold", "features", "quality"]


def test_rename_last_column_refuses_to_duplicate():
    assert rename_last_column(["a", "b", '""""y"""""']) == ["a", "b", "quality"]
    with pytest.raises(ValueError, match="already exists"):
        rename_last_column(["quality", "a", "y"])


def test_rename_label_on_dataframe(spark):
    df = spark.createDataFrame([(1.5, 2, 5)], "a double, c int, `\"y\"` int")
    assert rename_label(df).columns == ["a", "c", "quality"]


def test_feature_columns_report_flags_numbers(spark):
    df = spark.createDataFrame([(1, "x", 2.0, 3, 4)], "id long, color string, alcohol double, cork_quality int, quality int")
    rows = feature_columns_report(spark, df).collect()
    assert [(r["ordinal"], r["column_name"], r["numeric"]) for r in rows] == [
        (1, "id", True),
        (2, "color", False),
        (3, "alcohol", True),
    ]
