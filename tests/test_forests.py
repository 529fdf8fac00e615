"""Forest models: probability laws, soft vote, repeatability, persistence."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeflow.operators import forests as RF
from gradeflow.operators.metrics import classification_metrics, majority_class_baseline
from gradeflow.plans import forests as jobs
from gradeflow.plans.common import usable_fold
from gradeflow.session import run_dir
from gradeflow.sources.models import ModelKindError, load_forest_classifier, load_forest_regressor, save_model


@pytest.fixture(scope="module")
def folds(spark, medium):
    return usable_fold(spark, medium, "train"), usable_fold(spark, medium, "test")


@pytest.fixture(scope="module")
def classifier(folds):
    return RF.fit_forest_classifier(folds[0])


def test_tree_shapes_respect_the_settings(spark, classifier):
    rows = RF.tree_shapes(spark, classifier).collect()
    assert [r["tree_id"] for r in rows] == list(range(10))
    for r in rows:
        assert 0 <= r["depth"] <= 5
        assert r["nodes"] % 2 == 1 and r["nodes"] <= 63
        assert r["leaves"] == (r["nodes"] + 1) // 2


def test_probabilities_cover_every_class_index_and_sum_to_one(folds, classifier):
    train, test = folds
    top = train.agg(F.max("quality")).first()[0]
    scored = RF.classify(classifier, test).toPandas()
    probs = np.stack(scored["probability"].to_numpy())
    assert probs.shape[1] == top + 1
    assert np.allclose(probs.sum(axis=1), 1.0)
    assert ((probs >= 0) & (probs <= 1)).all()
    assert (probs.argmax(axis=1) == scored["prediction"].to_numpy()).all()


def test_classifier_beats_the_majority_grade(folds, classifier):
    test = folds[1]
    scored = RF.classify(classifier, test, keep=("quality",))
    accuracy = classification_metrics(scored).first()["accuracy"]
    assert accuracy > majority_class_baseline(test).first()["share"]


def test_regressor_stays_within_training_grades(spark, folds):
    train, test = folds
    lo, hi = train.agg(F.min("quality"), F.max("quality")).first()
    model = RF.fit_forest_regressor(train)
    preds = [r[0] for r in RF.regress(model, test).select("prediction").collect()]
    assert min(preds) >= lo and max(preds) <= hi
    shapes = RF.tree_shapes(spark, model).collect()
    assert len(shapes) == 5 and all(r["depth"] <= 3 and r["nodes"] <= 15 for r in shapes)


def test_same_rows_in_another_layout_grow_the_same_forest(folds, classifier):
    train, test = folds
    other = RF.fit_forest_classifier(train.repartition(5).orderBy(F.rand(3)))
    a = RF.classify(classifier, test).orderBy("sample_id", "prediction").collect()
    b = RF.classify(other, test).orderBy("sample_id", "prediction").collect()
    assert [r["prediction"] for r in a] == [r["prediction"] for r in b]


def test_save_and_load_keep_every_prediction(spark, folds, classifier):
    test = folds[1]
    path = save_model(classifier, f"{run_dir(spark, 'test-forest')}/model")
    save_model(classifier, path, replace=True)
    with pytest.raises(Exception):
        save_model(classifier, path)
    loaded = load_forest_classifier(spark, path)
    a = RF.classify(classifier, test).select("sample_id", "prediction").orderBy("sample_id", "prediction").collect()
    b = RF.classify(loaded, test).select("sample_id", "prediction").orderBy("sample_id", "prediction").collect()
    assert a == b


def test_loading_a_regressor_as_a_classifier_fails_clearly(spark, folds):
    model = RF.fit_forest_regressor(folds[0])
    path = save_model(model, f"{run_dir(spark, 'test-regressor')}/model")
    with pytest.raises(ModelKindError, match="RandomForestRegressionModel"):
        load_forest_classifier(spark, path)
    assert len(load_forest_regressor(spark, path).stages[-1].trees) == 5
    with pytest.raises(ModelKindError):
        load_forest_classifier(spark, f"{run_dir(spark, 'test-missing')}/nothing")


def test_round_trip_job_agrees_row_by_row(spark, small):
    rows = jobs.saved_forest_round_trip(spark, small).collect()
    assert rows and all(r["prediction_before"] == r["prediction_after"] for r in rows)


def test_importances_sum_to_one_and_rank(spark, classifier):
    rows = RF.feature_importances(spark, classifier).collect()
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert sorted(r["rank"] for r in rows) == list(range(1, 12))
    best = min(rows, key=lambda r: r["rank"])
    assert best["importance"] == max(r["importance"] for r in rows)


def test_wide_embeddings_forest_obeys_probability_laws(spark, small):
    scored = jobs.embeddings_forest_scores(spark, small).toPandas()
    probs = np.stack(scored["probability"].to_numpy())
    assert np.allclose(probs.sum(axis=1), 1.0)
    assert (probs.argmax(axis=1) == scored["prediction"].to_numpy()).all()


def test_a_huge_group_of_copies_becomes_one_weighted_row(spark):
    # Made-up rows: one sample resent 500 times next to 1,000 single samples.
    rows = [(1, 1.0, 2.0, 5)] * 500 + [(i, float(i % 7), float(i % 3), 3 + i % 4) for i in range(2, 1002)]
    df = spark.createDataFrame(rows, "sample_id long, a double, b double, quality int")
    weighted = RF.weighted_training_rows(df, ["a", "b"], "quality", ("sample_id",))
    assert weighted.count() == 1001
    hot = weighted.filter("sample_id = 1").first()
    assert (hot[RF.WEIGHT], hot["label"]) == (500.0, 5.0)
    assert weighted.agg(F.sum(RF.WEIGHT)).first()[0] == len(rows)
    model = RF.fit_forest_classifier(df, ["a", "b"])
    probs = np.stack(RF.classify(model, df.limit(50)).toPandas()["probability"].to_numpy())
    assert np.allclose(probs.sum(axis=1), 1.0)


def test_forest_confusion_matrix_counts_every_test_row(spark, small):
    from gradeflow.plans.quality_checks import forest_confusion_matrix

    rows = forest_confusion_matrix(spark, small).collect()
    assert sum(r["rows"] for r in rows) == usable_fold(spark, small, "test").count()
    assert all(float(r["prediction"]).is_integer() for r in rows)


def test_trees_do_not_depend_on_shuffle_partitions(spark, medium):
    train = usable_fold(spark, medium, "train")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    trees = []
    try:
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            trees.append(RF.forest_of(RF.fit_forest_classifier(train)).toDebugString.split("\n", 1)[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert trees[0] == trees[1]


def test_each_copy_of_a_large_group_is_a_training_row(spark):
    rows = [(1, 1.0, 2.0, 5)] * 500 + [(i, float(i), 0.0, 6) for i in range(2, 1002)]
    df = spark.createDataFrame(rows, "sample_id long, a double, b double, quality int")
    frame = RF.training_rows(df, ["a", "b"], "quality", ("sample_id",), 8)
    assert frame.count() == 1500
    hot = frame.filter("sample_id = 1").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in hot) == 500
    assert len(hot) > 1


def test_used_thresholds_add_up_to_the_inner_nodes(spark, medium, tmp_path):
    model = RF.fit_forest_classifier(usable_fold(spark, medium, "train"))
    used = RF.used_thresholds(spark, model, str(tmp_path / "forest")).collect()
    inner = sum((tree.numNodes - 1) // 2 for tree in RF.forest_of(model).trees)
    assert sum(row["splits"] for row in used) == inner


def test_partitions_hold_a_bounded_number_of_rows():
    sizes = [10, 10**4, 10**7, 10**9, 10**11, 10**12]
    partitions = [RF.training_partitions(rows) for rows in sizes]
    assert all(rows / count <= RF.MOST_PARTITION_ROWS for rows, count in zip(sizes, partitions))
    assert partitions[:3] == [1, 4, 99]
