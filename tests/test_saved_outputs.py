"""Jobs that load a saved model without training, and jobs that write two tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest

from gradeflow.functions.columns import LABEL, MEASUREMENTS, usable_rows
from gradeflow.operators.forests import fit_forest_classifier
from gradeflow.operators.linear import LinearWeights, fit_linear
from gradeflow.operators.metrics import classification_metrics
from gradeflow.plans import delivered_files, profiling
from gradeflow.plans.common import samples, usable_fold
from gradeflow.sources.delimited import classified_lines
from gradeflow.sources.models import load_linear, save_model
from gradeflow.sources.versions import current_version, new_version


def test_quarantine_writes_two_tables(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(profiling, "run_dir", lambda *_: str(scratch / "samples"))
    rejected = profiling.quarantine_samples(spark, small)
    usable = spark.read.parquet(str(scratch / "samples" / "usable"))
    table = samples(spark, small)
    assert usable.columns == table.columns
    assert rejected.columns == ["sample_id", "fold", "reason"]
    assert usable.count() + rejected.count() == table.count()
    assert usable.filter(F.col(LABEL).isNull()).isEmpty()


def test_ingest_writes_two_tables(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(delivered_files, "run_dir", lambda *_: str(scratch / "lines"))
    clean = delivered_files.ingest_delivered_files(spark, small)
    put_aside = spark.read.parquet(str(scratch / "lines" / "quarantined"))
    assert clean.columns == ["file_name", "line_no", *MEASUREMENTS, LABEL]
    assert put_aside.columns == ["file_name", "line_no", "line", "reason"]
    data = classified_lines(delivered_files.lines(spark, small)).filter("is_data").count()
    assert clean.count() + put_aside.count() == data


def test_the_second_model_saved_in_a_folder_is_loaded(spark, small, scratch):
    folder = str(scratch / "model")
    train = usable_fold(spark, small, "train")
    models = [fit_linear(train), fit_linear(train.filter("color = 'red'"))]
    weights = []
    for model in models:
        with new_version(spark, folder) as path:
            save_model(model, path)
        weights.append(LinearWeights.of(load_linear(spark, folder), MEASUREMENTS))
    assert weights == [LinearWeights.of(model, MEASUREMENTS) for model in models]
    assert weights[0] != weights[1]


def test_a_failed_version_leaves_the_earlier_one(spark, scratch):
    folder = str(scratch / "table")
    with new_version(spark, folder) as first:
        spark.range(3).write.parquet(first)
    with pytest.raises(RuntimeError), new_version(spark, folder):
        raise RuntimeError("stopped while writing")
    assert current_version(spark, folder) == first
