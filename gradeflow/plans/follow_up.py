"""Requests beside what the lab knew before them and what tasters said after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.columns import LABEL, label_in_range, utc_month
from gradeflow.operators.asof import latest_before
from gradeflow.operators.metrics import class_counts, metrics_from_counts
from gradeflow.plans.common import REQUESTS, fitted_linear, samples
from gradeflow.plans.requests import grade_requests
from gradeflow.sources.tables import read_table

TASTINGS = "request_grades"


def latest_sample_before_request(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct request with its winery's last lab sample received by then,
    of any fold and graded or not; nulls if the winery had sent nothing."""
    requests = read_table(spark, folder, REQUESTS).select("request_id", "winery_id", "submitted_at")
    known = latest_before(
        requests.dropDuplicates(["request_id"]),
        samples(spark, folder),
        by="winery_id",
        event_time="submitted_at",
        record_time="received_at",
        keep=["sample_id", LABEL],
    )
    return known.select("request_id", "winery_id", "submitted_at", "latest.sample_id", "latest.received_at", f"latest.{LABEL}")


def true_grades(tastings: DataFrame) -> DataFrame:
    """Per request the tasters' latest valid grade."""
    latest = F.max_by(LABEL, F.struct("graded_at", "grade_id"))
    return tastings.filter(label_in_range()).groupBy("request_id").agg(latest.alias(LABEL))


def request_accuracy_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month of submission: distinct requests, those with both a linear
    grade and a tasted one, and how well the two agree (null without any).

    Requests are first counted per month, grade sent back and grade tasted; all
    measures come from that small table.
    """
    requests = read_table(spark, folder, REQUESTS).dropDuplicates(["request_id"])
    graded = grade_requests(requests, fitted_linear(spark, folder))
    beside = graded.join(true_grades(read_table(spark, folder, TASTINGS)), "request_id", "left")
    cells = (
        beside.groupBy(utc_month("submitted_at").alias("month"), LABEL, "grade")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum(F.col("prediction") - F.col(LABEL)).alias("error"))
        .withColumn("both", F.when(F.col(LABEL).isNotNull() & F.col("grade").isNotNull(), F.col("requests")).otherwise(0))
    )
    months = cells.groupBy("month").agg(
        F.sum("requests").alias("requests"), F.sum("both").alias("graded"), (F.sum("error") / F.sum("both")).alias("mean_error")
    )
    agreement = metrics_from_counts(class_counts(cells.filter("both > 0"), prediction="grade", by=["month"], rows="both"), by=["month"])
    return months.join(agreement, "month", "left").select("month", "requests", "graded", "accuracy", "weighted_f1", "mean_error")
