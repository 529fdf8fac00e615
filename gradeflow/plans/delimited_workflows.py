"""The project's jobs on ';' files on storage, as its users run them.

Training files are read with an inferred schema and their last column is
named as the label; held-out files are read with that schema imposed by
position. Features follow the project's rule (every column whose name lacks
the label text, in file order) and are widened to double, so a column
inferred as integer does not turn held-out decimals into nulls. Rows with a
missing or NaN feature or an invalid grade are left out of fits and scores.
The typed training rows are written once to the session's shared folder, so
that a fit's passes over them do not parse the file again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gradeflow.functions.columns import LABEL, round_half_away, select_feature_names, usable_rows
from gradeflow.operators import forests as RF
from gradeflow.operators.features import rename_label
from gradeflow.operators.linear import LinearWeights, fit_linear
from gradeflow.operators.metrics import classification_metrics
from gradeflow.plans.workflows import save_models, saved_model, validation_report
from gradeflow.session import run_dir
from gradeflow.sources.delimited import read_delimited
from gradeflow.sources.models import load_forest_classifier
from gradeflow.sources.sinks import read_written, write_table


def read_training_file(spark: SparkSession, path: str) -> DataFrame:
    """Training rows with inferred types and the label named."""
    return rename_label(read_delimited(spark, path))


def held_out_schema(training: DataFrame) -> StructType:
    """The training schema with every feature widened to double."""
    features = set(select_feature_names(training.columns))
    return StructType(
        [StructField(f.name, DoubleType(), True) if f.name in features else f for f in training.schema.fields]
    )


def read_held_out_file(spark: SparkSession, path: str, training: DataFrame) -> DataFrame:
    """Held-out rows bound by position to the training columns."""
    return rename_label(read_delimited(spark, path, schema=held_out_schema(training)))


def _prepared(df: DataFrame, features: list[str]) -> DataFrame:
    typed = df.select(*[F.col(c).try_cast("double").alias(c) for c in features], LABEL)
    return usable_rows(typed, features, LABEL)


def _training_and_held_out(spark: SparkSession, train_path: str, held_out_path: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Usable rows of both files and the names of their features."""
    training = read_training_file(spark, train_path)
    features = select_feature_names(training.columns)
    train = write_table(_prepared(training, features), f"{run_dir(spark, 'training-file')}/rows")
    held_out = _prepared(read_held_out_file(spark, held_out_path, training), features)
    return read_written(spark, train), held_out, features


def _fit_and_save(spark: SparkSession, train: DataFrame, features: list[str], model_dir: str):
    """The forest classifier and the linear model, saved in ``model_dir``."""
    forest = RF.fit_forest_classifier(train, features, key=None)
    linear = fit_linear(train, features)
    save_models(spark, {"forest_classifier": forest, "linear": linear}, model_dir)
    return forest, linear


def train_and_validate_delimited(spark: SparkSession, train_path: str, validation_path: str, model_dir: str) -> DataFrame:
    """Fit both models on the training file, save them in ``model_dir`` in
    place of any earlier ones, and report each one's rows, accuracy, weighted
    F1 and error on the validation file."""
    train, validation, features = _training_and_held_out(spark, train_path, validation_path)
    forest, linear = _fit_and_save(spark, train, features, model_dir)
    return validation_report(forest, linear, validation, features)


def grade_with_forest_regressor_delimited(spark: SparkSession, train_path: str, test_path: str, model_dir: str) -> DataFrame:
    """Fit the regression forest on the training file, save it in
    ``model_dir`` in place of any earlier one, and report the rows, accuracy and
    weighted F1 of its rounded grades on the test file."""
    train, test, features = _training_and_held_out(spark, train_path, test_path)
    model = RF.fit_forest_regressor(train, features, key=None)
    save_models(spark, {"forest_regressor": model}, model_dir)
    scored = RF.regress(model, test, keep=(LABEL,))
    return classification_metrics(scored.withColumn("prediction", round_half_away(F.col("prediction"))))


def train_and_test_delimited(spark: SparkSession, train_path: str, test_path: str, model_dir: str) -> DataFrame:
    """Fit the forest classifier and the linear model on the training file,
    save both in ``model_dir`` in place of any earlier ones, and report the
    rounded linear model's rows, accuracy and weighted F1 on the test file."""
    train, test, features = _training_and_held_out(spark, train_path, test_path)
    _, linear = _fit_and_save(spark, train, features, model_dir)
    weights = LinearWeights.of(linear, features)
    scored = test.select(LABEL, round_half_away(weights.prediction(guard=False)).alias("prediction"))
    return classification_metrics(scored)


def score_saved_forest_delimited(spark: SparkSession, model_dir: str, test_path: str) -> DataFrame:
    """Load the saved forest classifier (no refit) and report its rows,
    accuracy and weighted F1 on a labelled file read with inferred types."""
    model = load_forest_classifier(spark, saved_model(spark, model_dir, "forest_classifier"))
    held_out = rename_label(read_delimited(spark, test_path))
    features = select_feature_names(held_out.columns)
    scored = RF.classify(model, _prepared(held_out, features), keep=(LABEL,))
    return classification_metrics(scored)
