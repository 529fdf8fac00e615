"""Parsing delivered ';' files kept as a table of lines."""

from __future__ import annotations

import math

import pytest

from gradeflow.sources import delimited as D

# Made-up delivered files: a training file with the lab's stray header
# quoting, and held-out files with the dirt the lab sees (padding, decimal
# commas, short and long lines, repeated headers, swapped columns).
TRAIN_HEADER = '""""a""""";""""b"""";""""n"""";""""q""""'
FILES = {
    "in/TrainingDataset-0.csv": [
        TRAIN_HEADER,
        "1.5;2;7;5",
        "1.5;2;7;5",
        "NaN;;8;6\r",
        "2.0;3.5;9;7",
    ],
    "in/TestDataset-0.csv": [
        '"a";"b";"n";"q"',
        " 1.0 ;2;34.5;5",
        "7,4;x;3;6",
        "1;2",
        "1;2;3;4;5",
        "",
        '"a";"b";"n";"q"',
        "NaN;NaN;NaN;6",
    ],
    "in/ValidationDataset-0.csv": [
        "b;a;n;q",
        "2;1.0;3;5",
        "2;1.0;3;5",
    ],
}
MEASURES = ["a", "b", "n"]


@pytest.fixture
def lines(spark):
    rows = [(f, i + 1, text) for f, content in FILES.items() for i, text in enumerate(content)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_training_header_and_types(lines):
    assert D.training_header(lines) == ["a", "b", "n", "q"]
    types = {r["column_name"]: r["inferred_type"] for r in D.infer_column_types(lines).collect()}
    assert types == {"a": "double", "b": "double", "n": "int", "q": "int"}
    struct = D.as_struct(D.inferred_schema(lines))
    assert [(f.name, f.dataType.simpleString()) for f in struct.fields] == [
        ("a", "double"), ("b", "double"), ("n", "int"), ("q", "int")
    ]


def test_held_out_rows_bind_by_position(lines):
    schema = [("a", "double"), ("b", "double"), ("n", "int"), ("q", "int")]
    rows = D.read_lines_by_position(lines, schema).orderBy("file_name", "line_no").collect()
    got = {(r["file_name"], r["line_no"]): (r["a"], r["b"], r["n"], r["q"]) for r in rows}
    test = "in/TestDataset-0.csv"
    assert got[(test, 2)] == (1.0, 2.0, None, 5)
    assert got[(test, 3)] == (None, None, 3, 6)
    assert got[(test, 4)] == (1.0, 2.0, None, None)
    assert got[(test, 5)] == (1.0, 2.0, 3, 4)
    a, b, n, q = got[(test, 8)]
    assert math.isnan(a) and math.isnan(b) and n is None and q == 6
    assert (test, 6) not in got and (test, 7) not in got
    # Position binding ignores the validation file's swapped header.
    assert got[("in/ValidationDataset-0.csv", 2)] == (2.0, 1.0, 3, 5)


def test_header_report(lines):
    rows = {r["file_name"]: r for r in D.header_report(lines).collect()}
    assert rows["in/TrainingDataset-0.csv"]["matches"]
    assert rows["in/TestDataset-0.csv"]["matches"]
    val = rows["in/ValidationDataset-0.csv"]
    assert (val["role"], val["matches"], val["first_mismatch"], val["header_cells"]) == ("validation", False, 1, 4)


def test_parse_report(lines):
    rows = {r["file_name"]: r for r in D.parse_report(lines).collect()}
    t = rows["in/TestDataset-0.csv"]
    assert (t["data_lines"], t["blank_lines"], t["repeated_headers"]) == (5, 1, 1)
    assert (t["short_lines"], t["long_lines"]) == (1, 1)
    # '34.5' and 'NaN' in whole-number columns, '7,4' and 'x' anywhere.
    assert t["bad_cells"] == 4
    tr = rows["in/TrainingDataset-0.csv"]
    assert (tr["data_lines"], tr["empty_cells"], tr["bad_cells"], tr["repeated_lines"]) == (4, 1, 0, 1)
    assert rows["in/ValidationDataset-0.csv"]["repeated_lines"] == 1


def test_parse_report_with_stated_kinds(lines):
    # The training file has only whole numbers in column n; the lab allows decimals there.
    stated = [("a", "double"), ("b", "double"), ("n", "double"), ("q", "bigint")]
    rows = {r["file_name"]: r["bad_cells"] for r in D.parse_report(lines, stated).collect()}
    assert rows["in/TestDataset-0.csv"] == 2


def test_ingest_binds_by_name_and_quarantines_the_rest(lines):
    tagged = D.ingest_by_header(lines, MEASURES, "q")
    clean = {(r["file_name"], r["line_no"]): r for r in D.clean_rows(tagged, MEASURES, "q").collect()}
    quarantined = {(r["file_name"], r["line_no"]): r["reason"] for r in D.quarantined_lines(tagged).collect()}
    val = ("in/ValidationDataset-0.csv", 2)
    assert (clean[val]["a"], clean[val]["b"]) == (1.0, 2.0)
    train_nan = clean[("in/TrainingDataset-0.csv", 4)]
    assert math.isnan(train_nan["a"]) and train_nan["b"] is None and train_nan["q"] == 6
    assert clean[("in/TestDataset-0.csv", 2)]["n"] == 34.5
    assert quarantined[("in/TestDataset-0.csv", 3)] == "bad_measurement"
    assert quarantined[("in/TestDataset-0.csv", 4)] == "cell_count"
    assert quarantined[("in/TestDataset-0.csv", 5)] == "cell_count"
    data = D.classified_lines(lines).filter("is_data").count()
    assert len(clean) + len(quarantined) == data


def test_ingest_rejects_files_whose_header_lacks_a_column(spark):
    rows = [("in/TestDataset-1.csv", 1, "a;b;z;q"), ("in/TestDataset-1.csv", 2, "1;2;3;4")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    tagged = D.ingest_by_header(lines, MEASURES, "q").collect()
    assert [(r["status"], r["reason"]) for r in tagged] == [("quarantined", "header_mismatch")]


def test_files_on_storage_read_with_inferred_and_imposed_schema(spark, scratch):
    # A made-up dirty held-out file, read with a schema by position.
    held_out = scratch / "held_out.csv"
    held_out.write_text("b;a;y\n1;2;5\nx;2;6\n1;2.5;6\n1;2\n1;2;3;4\n;2;5\nNaN;2;5\n")
    from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

    schema = StructType([StructField("a", DoubleType()), StructField("b", IntegerType()), StructField("y", IntegerType())])
    rows = D.read_delimited(spark, str(held_out), schema=schema).collect()
    got = [(r["a"], r["b"], r["y"]) for r in rows]
    assert got[0] == (1.0, 2, 5)
    assert got[1] == (None, 2, 6)
    assert got[2] == (1.0, None, 6)
    assert got[3] == (1.0, 2, None)
    assert got[4] == (1.0, 2, 3)
    assert got[5] == (None, 2, 5)
    assert math.isnan(got[6][0])
    # Made up for this test: a training file with the exports' stray quoting.
    train = scratch / "train.csv"
    train.write_text('"""""a b"""";""""c"""";""""y"""""\n1.5;2;5\n')
    inferred = D.read_delimited(spark, str(train))
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["double", "int", "int"]
    assert inferred.columns == ["a b", "c", "y"]


def test_export_round_trips_every_double(spark, scratch):
    values = [(0.1, 1e-300, -0.0, 5), (1 / 3, 123456789.123456789, 2.5e-7, 6)]
    df = spark.createDataFrame(values, "a double, b double, c double, quality int")
    back = D.export_delimited(spark, df, str(scratch / "export"))
    assert sorted(back.collect()) == sorted(df.collect())
    header = next((scratch / "export").glob("part-*.csv")).read_text().splitlines()[0]
    assert header == "a;b;c;quality"
