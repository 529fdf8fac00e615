"""Row-level helpers: rounding, usable rows, feature choice, cell parsing."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gradeflow.functions import cells as C
from gradeflow.functions.columns import (
    MEASUREMENTS,
    round_half_away,
    select_feature_names,
    usable_condition,
)


def test_rounding_goes_half_away_from_zero(spark):
    df = spark.createDataFrame([(4.5,), (5.5,), (-2.5,), (-0.2,), (2.4999,), (7.0,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x")).collect()]
    assert got == [5.0, 6.0, -3.0, 0.0, 2.0, 7.0]
    assert math.copysign(1.0, got[3]) == 1.0


def test_usable_rows_need_a_valid_grade_and_every_feature(spark):
    base = {m: 1.0 for m in MEASUREMENTS}
    rows = [
        {**base, "quality": 5},
        {**base, "quality": None},
        {**base, "quality": -1},
        {**base, "quality": 100},
        {**base, "quality": 0},
        {**base, "ph": None, "quality": 5},
        {**base, "density": float("nan"), "quality": 5},
        {**base, "ph": -1.0, "quality": 6},
    ]
    schema = ", ".join(f"{m} double" for m in MEASUREMENTS) + ", quality int"
    df = spark.createDataFrame([tuple(r[c] for c in [*MEASUREMENTS, "quality"]) for r in rows], schema)
    kept = [r["quality"] for r in df.filter(usable_condition()).collect()]
    assert kept == [5, 0, 6]


def test_feature_rule_drops_every_name_containing_the_label():
    cols = ["sample_id", "cork_quality", "alcohol", "quality", "air_quality", "Quality"]
    assert select_feature_names(cols) == ["sample_id", "alcohol", "Quality"]


@pytest.mark.parametrize(
    "cell,as_int,as_double",
    [
        ("12", 12, 12.0),
        (" 7.4 ", None, 7.4),
        ("7,4", None, None),
        ("34.5", None, 34.5),
        ("NaN", None, "nan"),
        ("x", None, None),
        ("n/a", None, None),
        ("-", None, None),
        ("?", None, None),
        ("", None, None),
        ("2147483648", None, 2147483648.0),
        ("-3", -3, -3.0),
        ("1d", None, None),
    ],
)
def test_cell_parsing(spark, cell, as_int, as_double):
    df = spark.createDataFrame([(cell,)], "c string")
    c = F.trim(F.col("c"))
    row = df.select(C.parse_int(c).alias("i"), C.parse_double(c).alias("d")).first()
    assert row["i"] == as_int
    if as_double == "nan":
        assert math.isnan(row["d"])
    else:
        assert row["d"] == as_double


def test_header_names_lose_quotes_and_spaces(spark):
    # Made up for this test: a header quoted the way the training exports are.
    header = '"""""a b"""";""""c"""";  """"y"""""  '
    df = spark.createDataFrame([(header,)], "h string")
    assert df.select(C.header_names("h")).first()[0] == ["a b", "c", "y"]


def test_one_trailing_carriage_return_is_dropped(spark):
    df = spark.createDataFrame([("1;2\r",), ("1;2\r\r",), ("1;2",)], "l string")
    assert [r[0] for r in df.select(C.drop_trailing_cr("l")).collect()] == ["1;2", "1;2\r", "1;2"]
