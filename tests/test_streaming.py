"""Streams end equal to their batch jobs, across restarts and late files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gradeflow.functions.columns import MEASUREMENTS
from gradeflow.operators.profiling import nan_and_null_counts
from gradeflow.plans import delivered_files, grading
from gradeflow.plans.common import fitted_linear
from gradeflow.plans.requests import grade_requests
from gradeflow.sources import delimited as D
from gradeflow.sources.tables import read_table, stream_files
from gradeflow.streaming.ingest import ingested_clean_rows, ingested_quarantine, start_line_ingest
from gradeflow.streaming.metrics import read_running_metrics, start_running_class_counts
from gradeflow.streaming.profile import read_nan_counts, start_nan_counts
from gradeflow.streaming.scoring import start_request_grading


def _canonical(rows):
    """Rows as sortable tuples with NaN made comparable."""
    def cell(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


def _split_into_files(df, folder, pieces, order_col):
    """Write ``df`` as ``pieces`` Parquet files, in ``order_col`` order, one
    folder write per piece so later pieces arrive as new files."""
    bounds = df.approxQuantile(order_col, [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *bounds, None]
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(order_col) <= edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(folder)


def test_nan_counts_stream_equals_batch_after_a_restart(spark, small, scratch):
    table = read_table(spark, small, "wine_samples")
    source = str(scratch / "source")
    _split_into_files(table.filter(F.col("fold") == "train"), source, 2, "sample_id")
    stream = stream_files(spark, source, table.schema, max_files_per_trigger=1)
    out, ck = str(scratch / "counts"), str(scratch / "ck")
    start_nan_counts(stream, out, ck)
    # Stop, then more files arrive (the other folds), then restart.
    _split_into_files(table.filter(F.col("fold") != "train"), source, 2, "sample_id")
    start_nan_counts(stream_files(spark, source, table.schema, max_files_per_trigger=1), out, ck)
    got = sorted(read_nan_counts(spark, out, table.columns).collect())
    assert got == sorted(nan_and_null_counts(table).collect())


def test_running_metrics_equal_batch_metrics(spark, small, scratch):
    table = read_table(spark, small, "wine_samples")
    weights = fitted_linear(spark, small)
    source = str(scratch / "source")
    _split_into_files(table, source, 3, "sample_id")
    out, ck = str(scratch / "counts"), str(scratch / "ck")
    start_running_class_counts(stream_files(spark, source, table.schema, 1), weights, out, ck)
    start_running_class_counts(stream_files(spark, source, table.schema, 1), weights, out, ck)
    streamed = read_running_metrics(spark, out).first()
    batch = grading.linear_test_report(spark, small).first()
    assert streamed["accuracy"] == pytest.approx(batch["accuracy"], abs=1e-12)
    assert streamed["weighted_f1"] == pytest.approx(batch["weighted_f1"], abs=1e-12)


def test_request_stream_grades_each_request_once(spark, small, scratch):
    requests = read_table(spark, small, "scoring_requests")
    weights = fitted_linear(spark, small)
    source = str(scratch / "source")
    _split_into_files(requests, source, 2, "request_id")
    out, ck = str(scratch / "graded"), str(scratch / "ck")
    start_request_grading(stream_files(spark, source, requests.schema, 1), weights, out, ck)
    # Retries of already graded requests and a late copy arrive after a restart.
    requests.limit(40).coalesce(1).write.mode("append").parquet(source)
    start_request_grading(stream_files(spark, source, requests.schema, 1), weights, out, ck)
    got = spark.read.parquet(out)
    assert got.count() == got.select("request_id").distinct().count()
    expected = grade_requests(requests.dropDuplicates(["request_id"]), weights)
    assert _canonical(got.collect()) == _canonical(expected.collect())
    nulls = got.filter(F.col("prediction").isNull()).count()
    incomplete = requests.dropDuplicates(["request_id"]).filter(
        F.exists(F.array(*[F.col(m).isNull() | F.isnan(m) for m in MEASUREMENTS]), lambda x: x)
    )
    assert nulls == incomplete.count()


def test_line_ingest_stream_equals_batch_ingest(spark, small, scratch):
    lines = read_table(spark, small, "csv_lines")
    source = str(scratch / "source")
    # Three files in line order: a file's header can arrive a batch before
    # its data lines.
    _split_into_files(lines, source, 3, "line_id")
    out, ck = str(scratch / "out"), str(scratch / "ck")
    start_line_ingest(stream_files(spark, source, lines.schema, 1), out, ck)
    start_line_ingest(stream_files(spark, source, lines.schema, 1), out, ck)
    streamed = ingested_clean_rows(spark, out)
    batch = delivered_files.ingest_delivered_files(spark, small)
    assert _canonical(streamed.collect()) == _canonical(batch.collect())
    tagged = D.ingest_by_header(lines, MEASUREMENTS, "quality")
    assert ingested_quarantine(spark, out).count() == D.quarantined_lines(tagged).count()


def test_a_running_stream_picks_up_new_files(spark, small, scratch):
    table = read_table(spark, small, "wine_samples")
    source = str(scratch / "source")
    _split_into_files(table, source, 2, "sample_id")
    out, ck = str(scratch / "counts"), str(scratch / "ck")
    late = spark.createDataFrame(table.orderBy("sample_id").limit(10).collect(), table.schema)
    query = start_nan_counts(stream_files(spark, source, table.schema), out, ck, every="1 second")
    try:
        query.processAllAvailable()
        late.coalesce(1).write.mode("append").parquet(source)
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(read_nan_counts(spark, out, table.columns).collect())
    assert got == sorted(nan_and_null_counts(table.unionByName(late)).collect())


def test_request_stream_with_rocksdb_state(spark, small, scratch):
    requests = read_table(spark, small, "scoring_requests")
    weights = fitted_linear(spark, small)
    source = str(scratch / "source")
    _split_into_files(requests, source, 2, "request_id")
    out, ck = str(scratch / "graded"), str(scratch / "ck")
    previous = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    try:
        start_request_grading(stream_files(spark, source, requests.schema, 1), weights, out, ck, rocksdb_state=True)
        requests.limit(25).coalesce(1).write.mode("append").parquet(source)
        start_request_grading(stream_files(spark, source, requests.schema, 1), weights, out, ck, rocksdb_state=True)
    finally:
        if previous:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", previous)
        else:
            spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    got = spark.read.parquet(out)
    assert got.count() == got.select("request_id").distinct().count() == requests.select("request_id").distinct().count()
