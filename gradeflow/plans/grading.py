"""Jobs that grade the held-out fold with the linear model and report on it.

Each function takes a Spark session and the folder holding the lab's tables
and returns a lazy DataFrame. The model is least squares with an intercept,
fitted on usable train rows; predictions are rounded to whole grades, halves
away from zero, and never clamped to the grade range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL, MEASUREMENTS, round_half_away
from gradeflow.operators import metrics as M
from gradeflow.operators.features import fit_scaler
from gradeflow.operators.linear import LinearWeights, fit_linear, fit_linear_on_vectors, regression_errors
from gradeflow.operators.ordinal import fit_ordinal, load_ordinal, save_ordinal
from gradeflow.operators.robust import fit_robust, value_limits, within_limits
from gradeflow.session import job_dir
from gradeflow.sources.models import load_linear, save_model
from gradeflow.sources.versions import new_version
from gradeflow.plans.common import (
    embedding_rows,
    fitted_linear,
    linear_predictions,
    rounded_linear_predictions,
    usable_fold,
)


def fit_linear_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted weights: one row per term (intercept first, then each
    measurement in table order)."""
    return fitted_linear(spark, folder).terms(spark)


def saved_linear_weights(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Fit the linear model, save it in place of any earlier one in
    ``model_dir`` (by default the job's own folder), and report the weights
    read back from there."""
    model = fit_linear(usable_fold(spark, folder, "train"))
    with new_version(spark, model_dir or job_dir(spark, "linear-model")) as path:
        save_model(model, path)
    return LinearWeights.of(load_linear(spark, path), MEASUREMENTS).terms(spark)


def embeddings_linear_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares on 64-wide embedding vectors; terms e1 to e64."""
    rows = embedding_rows(spark, folder)
    model = fit_linear_on_vectors(rows, "features", "label")
    names = [f"e{i + 1}" for i in range(model.numFeatures)]
    return LinearWeights.of(model, names).terms(spark)


def score_linear_test(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded predictions for usable test rows, with the grade as double."""
    scored = linear_predictions(spark, folder)
    return scored.select("sample_id", F.col(LABEL).cast("double").alias(LABEL), "prediction")


def evaluate_linear_test(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MAE and R squared of unrounded predictions on the test fold."""
    return regression_errors(linear_predictions(spark, folder))


def round_linear_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test-fold predictions rounded to whole grades."""
    return rounded_linear_predictions(spark, folder, keep=("sample_id",))


def raw_and_rounded_test(spark: SparkSession, folder: str) -> DataFrame:
    """Each unrounded test prediction beside its rounded grade."""
    scored = linear_predictions(spark, folder, keep=("sample_id",))
    return scored.select("sample_id", "prediction", round_half_away(F.col("prediction")).alias("grade"))


def label_and_prediction_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows narrowed to the grade (as double) and rounded prediction."""
    scored = rounded_linear_predictions(spark, folder, keep=(LABEL,))
    return scored.select(F.col(LABEL).cast("double").alias(LABEL), "prediction")


def preview_test_predictions(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """A quick look at ``n`` rounded test predictions; which rows is not
    defined, so no sort is paid for."""
    return rounded_linear_predictions(spark, folder).limit(n)


def linear_test_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of usable test rows graded correctly."""
    return M.classification_metrics(rounded_linear_predictions(spark, folder)).select("accuracy")


def linear_test_weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted F1 of the rounded grades on the usable test fold."""
    return M.classification_metrics(rounded_linear_predictions(spark, folder)).select("weighted_f1")


def linear_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, weighted F1, their errors and accuracy as a percentage."""
    return M.metric_report(M.classification_metrics(rounded_linear_predictions(spark, folder)))


def linear_test_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per true grade and rounded prediction."""
    return M.confusion_matrix(rounded_linear_predictions(spark, folder))


def linear_test_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 per grade."""
    return M.per_class_metrics(rounded_linear_predictions(spark, folder))


def majority_grade_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The accuracy of always guessing the most frequent test grade."""
    return M.majority_class_baseline(usable_fold(spark, folder, "test"))


def linear_test_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded test predictions below or above the grades seen in training."""
    train = usable_fold(spark, folder, "train")
    bounds = train.agg(F.min(LABEL).alias("lo"), F.max(LABEL).alias("hi")).first()
    weights = fitted_linear(spark, folder)
    scored = rounded_linear_predictions(spark, folder, weights=weights)
    return M.out_of_range(scored, bounds["lo"], bounds["hi"])


def linear_test_residuals_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Mean prediction, residual and RMSE per true grade, unrounded."""
    return M.residual_summary(linear_predictions(spark, folder))


def linear_test_metrics_by_color(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted F1 per wine color, with dirty spellings
    ('WHITE', ' white') folded together and null color as its own group."""
    scored = rounded_linear_predictions(spark, folder, keep=(LABEL, "color"))
    scored = scored.withColumn("color", F.lower(F.regexp_replace("color", r"^\s+|\s+$", "")))
    return M.classification_metrics(scored, by=("color",))


def linear_test_metrics_by_winery(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted F1 per winery. Per-class counts are combined
    inside each task first, so the winery that sends a tenth of all rows
    never lands whole on one reducer."""
    scored = rounded_linear_predictions(spark, folder, keep=(LABEL, "winery_id"))
    return M.classification_metrics(scored, by=("winery_id",))


def linear_on_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the model fitted on unit-variance features (no centring).

    Each weight is the raw model's weight times that feature's deviation;
    the intercept and every prediction stay the same.
    """
    train = usable_fold(spark, folder, "train")
    scaler = fit_scaler(train)
    scaled_names = [f"scaled_{f}" for f in MEASUREMENTS]
    scaled = train.select(
        *[scaler.scaled_column(f).alias(n) for f, n in zip(MEASUREMENTS, scaled_names)], LABEL
    )
    weights = LinearWeights.of(fit_linear(scaled, scaled_names), scaled_names)
    return weights.terms(spark, names=list(MEASUREMENTS))


def robust_linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of a linear model that lab errors and placeholder grades do not
    distort, with the limits that its features are cut off at."""
    train = usable_fold(spark, folder, "train")
    limits = value_limits(train)
    terms = fit_robust(within_limits(train, limits)).terms(spark)
    bounds = spark.createDataFrame(
        [(name, low, high) for name, (low, high) in limits.items()], "term string, lower_limit double, upper_limit double"
    )
    return terms.join(F.broadcast(bounds), "term", "left")


def ordinal_grade_model(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Fit a model of grades as ordered classes, save it in ``model_dir`` (by
    default the job's own folder) in place of any earlier one, load it, and give
    usable test rows a probability for every grade and the most probable one."""
    with new_version(spark, model_dir or job_dir(spark, "ordinal-model")) as path:
        save_ordinal(spark, fit_ordinal(usable_fold(spark, folder, "train")), path)
    probability = load_ordinal(spark, path).probabilities()
    scored = usable_fold(spark, folder, "test").select("sample_id", LABEL, probability.alias("probability"))
    # Of equally probable grades the first, the smallest, is taken.
    best = F.array_position("probability", F.array_max("probability")) - 1
    return scored.select("sample_id", LABEL, best.cast("int").alias("prediction"), "probability")
