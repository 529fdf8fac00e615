"""Jobs over delivered ';' files, kept as a table of lines.

The lines table holds every line of every delivered file with its file name
and line number. Training files define the schema (names from their shared
header, types inferred from their cells); held-out files are read with it by
position, as the original job did, or by header name in the ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions import cells as C
from gradeflow.functions.columns import LABEL, MEASUREMENTS, round_half_away, usable_rows
from gradeflow.operators import forests as RF
from gradeflow.operators.features import rename_last_column
from gradeflow.operators.linear import LinearWeights, fit_linear
from gradeflow.operators.metrics import classification_metrics
from gradeflow.operators.profiling import nan_and_null_counts
from gradeflow.plans.common import LINES
from gradeflow.plans.workflows import save_models, saved_model, validation_report
from gradeflow.session import job_dir, run_dir
from gradeflow.sources import delimited as D
from gradeflow.sources.models import load_forest_classifier
from gradeflow.sources.sinks import read_written, write_table
from gradeflow.sources.tables import read_table

#: The lab's delivered columns in file order; these two hold whole numbers only.
_WHOLE_NUMBERS = ("total_sulfur_dioxide", LABEL)
STATED_SCHEMA = [(name, "bigint" if name in _WHOLE_NUMBERS else "double") for name in (*MEASUREMENTS, LABEL)]

#: What tells one delivered line from another.
LINE_KEY = ("file_name", "line_no")


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The table of delivered file lines of a data folder."""
    return read_table(spark, folder, LINES)


def training_schema(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Inferred training schema with its last column named as the label."""
    schema = D.inferred_schema(lines(spark, folder))
    names = rename_last_column([n for n, _ in schema], LABEL)
    return [(n, t) for n, (_, t) in zip(names, schema)]


def inferred_training_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Names and inferred types of the training files' columns."""
    return D.infer_column_types(lines(spark, folder))


def held_out_rows_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Validation and test lines typed with the training schema by position."""
    return D.read_lines_by_position(lines(spark, folder), training_schema(spark, folder)).drop("role")


def renamed_training_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Training columns after naming the last one as the label; fails rather
    than duplicate an existing label column."""
    cols = D.infer_column_types(lines(spark, folder))
    names = [r["column_name"] for r in cols.orderBy("ordinal").select("column_name").collect()]
    rename_last_column(names, LABEL)
    last = len(names)
    return cols.select(
        F.col("ordinal").cast("int").alias("ordinal"),
        F.when(F.col("ordinal") == last, F.lit(LABEL)).otherwise(F.col("column_name")).alias("column_name"),
    )


def delivered_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's header against the training header."""
    return D.header_report(lines(spark, folder))


def delivered_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and cells per file that fail to parse as the columns' stated kinds."""
    return D.parse_report(lines(spark, folder), STATED_SCHEMA)


def training_file_nan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NaN and null cells per column of the training files, typed as
    inferred and with the label renamed."""
    schema = training_schema(spark, folder)
    rows = D.read_lines_by_position(lines(spark, folder), schema, roles=("train",))
    return nan_and_null_counts(rows.select(*[n for n, _ in schema]))


def ingest_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every delivered file by header name, writing a table of typed
    rows (``clean``) and one of the other data lines with the reason each was
    put aside (``quarantined``). Returns the clean rows read back."""
    out = run_dir(spark, "ingest")
    # Parsing costs more than writing, so lines are parsed once for both tables.
    tagged = read_written(spark, write_table(D.ingest_by_header(lines(spark, folder), MEASUREMENTS, LABEL), f"{out}/tagged"))
    write_table(D.quarantined_lines(tagged), f"{out}/quarantined")
    return read_written(spark, write_table(D.clean_rows(tagged, MEASUREMENTS, LABEL), f"{out}/clean"))


def _typed_folds(spark: SparkSession, folder: str, held_out: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Usable training rows, usable rows of the ``held_out`` files bound to
    the training schema by position, and the names of the features.

    Lines are parsed once: the typed rows are written to the shared folder, so the forest's passes over its input read Parquet instead
    of text, and a lost executor recomputes from that table.
    """
    schema = training_schema(spark, folder)
    features = [n for n, _ in schema if n != LABEL]
    typed = D.read_lines_by_position(lines(spark, folder), schema, roles=("train", held_out)).select(
        "role", *LINE_KEY, *[F.col(f).cast("double").alias(f) for f in features], LABEL
    )
    path = write_table(usable_rows(typed, features, LABEL), run_dir(spark, "delivered-rows"), partition_by=("role",))
    # The schema is stated because a table without rows has no files to tell it.
    rows = spark.read.schema(typed.schema).parquet(path)
    return rows.filter(F.col("role") == "train"), rows.filter(F.col("role") == held_out), features


def _fit_and_save(spark: SparkSession, train: DataFrame, features: list[str], model_dir: str):
    """The forest classifier and the linear model, saved in ``model_dir``."""
    forest = RF.fit_forest_classifier(train, features, key=LINE_KEY)
    linear = fit_linear(train, features)
    save_models(spark, {"forest_classifier": forest, "linear": linear}, model_dir)
    return forest, linear


def train_and_test_from_files(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """The documented job from delivered files: infer the training schema,
    read test files with it by position, fit and save both models, and
    report the rounded linear model's accuracy and weighted F1."""
    train, test, features = _typed_folds(spark, folder, "test")
    _, linear = _fit_and_save(spark, train, features, model_dir or job_dir(spark, "train-and-test-files"))
    weights = LinearWeights.of(linear, features)
    scored = test.select(LABEL, round_half_away(weights.prediction()).alias("prediction"))
    return classification_metrics(scored)


def train_and_validate_from_files(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save both models on the delivered training files, and report
    each one's accuracy and weighted F1 on the validation files in one row.
    Without validation rows, accuracies are NaN and F1 values 0."""
    train, validation, features = _typed_folds(spark, folder, "validation")
    models = _fit_and_save(spark, train, features, model_dir or job_dir(spark, "train-and-validate-files"))
    report = validation_report(*models, validation, features)

    def of(model: str, metric: str, otherwise: float) -> Column:
        return F.coalesce(F.max(F.when(F.col("model") == model, F.col(metric))), F.lit(otherwise))

    return report.agg(
        F.coalesce(F.max("rows"), F.lit(0)).cast("long").alias("rows"),
        of("forest_classifier", "accuracy", float("nan")).alias("forest_accuracy"),
        of("forest_classifier", "weighted_f1", 0.0).alias("forest_f1"),
        of("linear", "accuracy", float("nan")).alias("linear_accuracy"),
        of("linear", "weighted_f1", 0.0).alias("linear_f1"),
    )


def grade_with_forest_regressor_from_files(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the regression forest on the delivered training files,
    round its predictions for the test files to grades, and report their
    accuracy and weighted F1."""
    train, test, features = _typed_folds(spark, folder, "test")
    model = RF.fit_forest_regressor(train, features, key=LINE_KEY)
    save_models(spark, {"forest_regressor": model}, model_dir or job_dir(spark, "forest-regressor-files"))
    scored = RF.regress(model, test, keep=(LABEL,))
    return classification_metrics(scored.withColumn("prediction", round_half_away("prediction")))


def score_saved_model_from_files(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Load the forest classifier that ``train_and_validate_from_files`` saved
    in ``model_dir`` and report its accuracy and weighted F1 for every delivered
    test file; nothing is fitted. Without a directory, that job runs first.

    Lines are parsed by header name, so files with swapped columns score right.
    A test file without a usable row has 0 rows, accuracy NaN and F1 0.
    """
    if model_dir is None:
        model_dir = f"{run_dir(spark, 'file-models')}"
        train_and_validate_from_files(spark, folder, model_dir)
    model = load_forest_classifier(spark, saved_model(spark, model_dir, "forest_classifier"))
    delivered = lines(spark, folder).filter(C.file_role("file_name") == "test")
    rows = usable_rows(D.clean_rows(D.ingest_by_header(delivered, MEASUREMENTS, LABEL), MEASUREMENTS, LABEL))
    report = classification_metrics(RF.classify(model, rows, keep=("file_name", LABEL)), by=("file_name",))
    return (
        delivered.select("file_name")
        .distinct()
        .join(report, "file_name", "left")
        .select("file_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.coalesce("accuracy", F.lit(float("nan"))).alias("accuracy"), F.coalesce("weighted_f1", F.lit(0.0)).alias("weighted_f1"))
    )
