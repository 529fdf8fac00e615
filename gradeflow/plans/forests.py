"""Jobs that fit, apply, save and inspect the forest models.

Forests are fitted on usable train rows in the canonical layout (hash
partitioned and sorted by ``sample_id``), with seed 42, so a rerun on the
same rows grows the same trees whatever the input's order or file layout.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.columns import MEASUREMENTS, all_present
from gradeflow.operators import forests as RF
from gradeflow.operators.features import FEATURES_COL
from gradeflow.operators.forest_walk import explain_predictions
from gradeflow.plans.common import REQUESTS, embedding_rows, usable_fold
from gradeflow.session import job_dir, run_dir
from gradeflow.sources.models import load_forest_classifier, save_model
from gradeflow.sources.sinks import read_written, write_table
from gradeflow.sources.tables import read_table
from gradeflow.sources.versions import new_version


def forest_classifier_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of each of the classifier's ten trees."""
    return RF.tree_shapes(spark, RF.fit_forest_classifier(usable_fold(spark, folder, "train")))


def forest_classifier_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities and the winning class for usable test rows."""
    model = RF.fit_forest_classifier(usable_fold(spark, folder, "train"))
    return RF.classify(model, usable_fold(spark, folder, "test"))


def forest_regressor_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of each of the regression forest's five trees."""
    return RF.tree_shapes(spark, RF.fit_forest_regressor(usable_fold(spark, folder, "train")))


def forest_regressor_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded regression-forest predictions for usable test rows."""
    model = RF.fit_forest_regressor(usable_fold(spark, folder, "train"))
    return RF.regress(model, usable_fold(spark, folder, "test"))


def _predict_with_both(first, second, df: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Predictions of two pipelines side by side, in one pass over ``df``."""
    a = first.transform(df).select("sample_id", *MEASUREMENTS, F.col("prediction").alias(names[0]))
    b = second.transform(a)
    return b.select("sample_id", names[0], F.col("prediction").alias(names[1]))


def saved_forest_round_trip(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Save the fitted classifier in place of any earlier one, read it back,
    and put both models' predictions side by side for every usable test row."""
    model = RF.fit_forest_classifier(usable_fold(spark, folder, "train"))
    reloaded = load_forest_classifier(spark, _save_forest(spark, model, model_dir))
    return _predict_with_both(model, reloaded, usable_fold(spark, folder, "test"), ("prediction_before", "prediction_after"))


def _save_forest(spark: SparkSession, model, model_dir: str | None) -> str:
    with new_version(spark, model_dir or job_dir(spark, "forest-model")) as path:
        return save_model(model, path)


def train_and_save_forest(spark: SparkSession, folder: str, model_dir: str | None = None) -> str:
    """Fit the classifier on usable train rows and save it in ``model_dir`` (by
    default the job's own folder) in place of any earlier one; returns where
    this very model lies."""
    model = RF.fit_forest_classifier(usable_fold(spark, folder, "train"))
    return _save_forest(spark, model, model_dir)


def score_with_saved_forest(spark: SparkSession, model_dir: str, rows: DataFrame) -> DataFrame:
    """Score rows with a saved classifier; no training data, no refit. A
    directory with another kind of model raises ``ModelKindError``."""
    model = load_forest_classifier(spark, model_dir)
    return RF.classify(model, rows).select("sample_id", "prediction")


def loaded_forest_test_scores(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Score the usable test fold with the classifier saved at ``model_dir``;
    without one, the classifier is first trained and saved."""
    path = model_dir or train_and_save_forest(spark, folder)
    return score_with_saved_forest(spark, path, usable_fold(spark, folder, "test"))


def forest_importances(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven measurements ranked by importance in the classifier."""
    model = RF.fit_forest_classifier(usable_fold(spark, folder, "train"))
    return RF.feature_importances(spark, model)


def repeatable_forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the classifier on the train rows as stored and on the same rows
    reshuffled into another partitioning and order; both must grade every
    test row alike."""
    train = usable_fold(spark, folder, "train")
    shuffled = train.repartitionByRange(F.col("sample_id").desc())
    first = RF.fit_forest_classifier(train)
    second = RF.fit_forest_classifier(shuffled)
    return _predict_with_both(first, second, usable_fold(spark, folder, "test"), ("prediction_a", "prediction_b"))


def embeddings_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the 10-tree classifier on 64-wide embeddings and score the same
    rows: shape and probability laws hold even where accuracy is at chance.

    Embedding keys are unique, so rows go straight into the repeatable
    layout without collapsing copies.
    """
    rows = embedding_rows(spark, folder).filter((F.col("label") >= 0) & (F.col("label") <= 99))
    partitions = RF.training_partitions(rows.count())
    rows = RF.canonical_layout(rows, ["vec_id"], partitions)
    forest = RandomForestClassifier(
        featuresCol=FEATURES_COL, labelCol="label", seed=RF.DEFAULT_SEED, **RF.CLASSIFIER_PARAMS
    ).fit(rows)
    scored = forest.transform(rows)
    return scored.select(
        "vec_id",
        F.col("prediction").cast("double").alias("prediction"),
        vector_to_array(F.col("probability")).alias("probability"),
    )


def request_grade_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Forest grade and class probabilities for every distinct scoring
    request with all eleven measurements; written as a table and read back."""
    model = RF.fit_forest_classifier(usable_fold(spark, folder, "train"))
    requests = read_table(spark, folder, "scoring_requests")
    complete = requests.dropDuplicates(["request_id"]).filter(all_present(MEASUREMENTS))
    scored = RF.classify(model, complete, keep=("request_id",)).select("request_id", "prediction", "probability")
    out = write_table(scored, f"{run_dir(spark, 'request-probabilities')}/graded")
    return read_written(spark, out)


def forest_grade_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct request the regression forest's prediction, the mean grade it
    starts from, and how much each measurement raised or lowered it. All three are
    null if a measurement is missing."""
    model = RF.fit_forest_regressor(usable_fold(spark, folder, "train"))
    requests = read_table(spark, folder, REQUESTS).dropDuplicates(["request_id"])
    return explain_predictions(model, requests, run_dir(spark, "explained-forest"), keep=["request_id"])
