"""Data-quality reports on the lab's measurement table.

Lab errors are kept as sent: a pH of -1 means "not measured", a density of
0 is a failed reading, and a total sulfur dioxide above 1000 mg/l was sent in
the wrong unit. Such rows are well formed, so usable-row filtering lets them
through; these reports show how many there are and how records arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL, round_half_away, utc_month
from gradeflow.operators import forests as RF
from gradeflow.operators.metrics import confusion_matrix
from gradeflow.plans.common import linear_predictions, samples, usable_fold

# Values beyond these are lab errors rather than wine: pH is reported as -1
# when not measured, density as 0 on a failed reading, and total sulfur
# dioxide above 1000 mg/l has been sent in ug/l.
PH_NOT_MEASURED = -1.0
FAILED_DENSITY = 0.0
MAX_TOTAL_SULFUR_DIOXIDE = 1000.0

LATE_AFTER_DAYS = 5


def sentinel_values(df: DataFrame, by: str = "fold") -> DataFrame:
    """Per group: rows, and rows holding each known lab-error value."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ph") == PH_NOT_MEASURED).alias("ph_not_measured"),
        F.count_if(F.col("density") == FAILED_DENSITY).alias("density_zero"),
        F.count_if(F.col("total_sulfur_dioxide") > MAX_TOTAL_SULFUR_DIOXIDE).alias("sulfur_dioxide_wrong_unit"),
    )


def arrival_profile(df: DataFrame, by: str = "fold", late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per group: rows, distinct samples, resent copies, records that arrived
    more than ``late_after_days`` after measurement, and the longest delay in
    days. Distinct samples are counted exactly after a map-side
    de-duplication of (group, sample)."""
    delay_days = (F.unix_micros("received_at") - F.unix_micros("measured_at")) / F.lit(86_400_000_000.0)
    per_sample = df.groupBy(by, "sample_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(delay_days > late_after_days).alias("late"),
        F.max(delay_days).alias("delay"),
    )
    return per_sample.groupBy(by).agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("samples"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("resent_copies"),
        F.sum("late").cast("long").alias("late_records"),
        F.max("delay").alias("max_delay_days"),
    )


def sentinel_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lab-error values per fold."""
    return sentinel_values(samples(spark, folder))


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Resent copies and late arrivals per fold."""
    return arrival_profile(samples(spark, folder))


def forest_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per true grade and forest classifier prediction on the usable
    test fold."""
    model = RF.fit_forest_classifier(usable_fold(spark, folder, "train"))
    scored = RF.classify(model, usable_fold(spark, folder, "test"), keep=(LABEL,))
    return confusion_matrix(scored)


def grade_drift(scored: DataFrame, by: tuple[str, ...] = ("winery_id", "month")) -> DataFrame:
    """Per group: rows, mean grade, mean unrounded prediction, mean residual
    and the share of rounded predictions that hit the grade. One aggregate
    with partial sums inside each task, so a producer sending a large share
    of all samples costs one row per task and month."""
    y = F.col(LABEL).cast("double")
    p = F.col("prediction")
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(y).alias("mean_grade"),
        F.avg(p).alias("mean_prediction"),
        F.avg(p - y).alias("mean_residual"),
        F.avg((round_half_away(p) == y).cast("double")).alias("accuracy"),
    )


def winery_grade_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per winery and month of measurement, how the linear model's grades on
    the usable test fold compare with the lab's: producers whose wines the
    model keeps over- or under-grading stand out."""
    scored = linear_predictions(spark, folder, keep=("winery_id", "measured_at", LABEL))
    return grade_drift(scored.select("winery_id", utc_month("measured_at").alias("month"), LABEL, "prediction"))
