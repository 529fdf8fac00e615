"""Jobs that profile, clean and prepare the lab's measurement table.

Each function takes a Spark session and the folder holding the lab's tables
and returns a lazy DataFrame. Jobs that write tables put them in a new
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL, MEASUREMENTS, in_fold
from gradeflow.operators import profiling as P
from gradeflow.operators.features import (
    assemble_features,
    feature_columns_report,
    fit_scaler,
    project_vectors,
    scale_features,
    scaler_statistics,
)
from gradeflow.plans.common import samples, usable_fold, usable_samples
from gradeflow.session import job_dir, run_dir
from gradeflow.sources.delimited import export_delimited
from gradeflow.sources.sinks import read_written, write_table
from gradeflow.sources.versions import new_version


def sample_nan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NaN and null counts of every column of the measurement table."""
    return P.nan_and_null_counts(samples(spark, folder))


def sample_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values, mean, deviation, minimum and maximum of each
    measurement per fold, over every row and copy."""
    return P.feature_profile(samples(spark, folder))


def sample_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per fold and grade, placeholders and null grades kept."""
    return P.label_distribution(samples(spark, folder))


def train_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles, quartiles and median of each measurement over usable train
    rows."""
    return P.approx_quantiles(usable_fold(spark, folder, "train"))


def sample_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of each measurement over the whole table."""
    return P.approx_distinct_counts(samples(spark, folder))


def assembled_samples(spark: SparkSession, folder: str) -> DataFrame:
    """One feature array per row that has all eleven measurements."""
    return assemble_features(samples(spark, folder))


def train_scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, sample deviation and scale of each measurement over usable
    train rows."""
    return scaler_statistics(usable_fold(spark, folder, "train"))


def scaled_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows of every fold scaled by train-fold deviations."""
    scaler = fit_scaler(usable_fold(spark, folder, "train"))
    return scale_features(usable_samples(spark, folder), scaler)


def sample_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and scaled feature arrays of every usable row, for inspection."""
    scaler = fit_scaler(usable_fold(spark, folder, "train"))
    return project_vectors(usable_samples(spark, folder), scaler)


def sample_feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The columns the project's rule picks as features: every column whose
    name lacks 'quality', so the grade and the cork score both drop out."""
    return feature_columns_report(spark, samples(spark, folder))


def quarantine_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Write usable rows as one table (``usable``) and, as another
    (``quarantined``), the key, fold and reason of every other row. Returns
    the quarantined rows read back."""
    out = run_dir(spark, "quarantine")
    tagged = samples(spark, folder).withColumn("reason", P.quarantine_reason())
    write_table(tagged.filter(F.col("reason").isNull()).drop("reason"), f"{out}/usable")
    rejected = tagged.filter(F.col("reason").isNotNull()).select("sample_id", "fold", "reason")
    return read_written(spark, write_table(rejected, f"{out}/quarantined"))


def deduplicated_samples(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sample, resent copies dropped, written as a table and
    read back."""
    out = run_dir(spark, "deduplicated")
    table = samples(spark, folder)
    write_table(P.deduplicate(table), out)
    return read_written(spark, out).select(*table.columns)


def export_training_delimited(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write usable train rows as ';' files with a header, grade last, in place
    of any earlier export in ``out`` (by default the job's own folder), and
    read them back with an explicit schema."""
    train = in_fold(usable_samples(spark, folder), "train").select(*MEASUREMENTS, LABEL)
    with new_version(spark, out or job_dir(spark, "training-export")) as path:
        return export_delimited(spark, train, path)
