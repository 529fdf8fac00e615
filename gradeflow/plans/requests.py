"""Grading scoring requests: samples sent in without a grade.

Requests name the same eleven measurements as the lab table, in another
column order; every step binds them by name. A retried request repeats its
key with identical values and is graded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.columns import MEASUREMENTS, present, round_half_away, utc_day
from gradeflow.operators.linear import LinearWeights
from gradeflow.operators.moments import Moments, group_moments, total_moments
from gradeflow.plans.common import REQUESTS, fitted_linear, usable_fold
from gradeflow.session import job_dir
from gradeflow.sources.sinks import read_written, write_table
from gradeflow.sources.tables import read_table
from gradeflow.sources.versions import new_version

GRADED_COLUMNS = ("request_id", "winery_id", "submitted_at", "prediction", "grade")


def grade_requests(requests: DataFrame, weights: LinearWeights) -> DataFrame:
    """Linear prediction and whole grade (int, halves away from zero) per
    request; a request with a missing or NaN measurement keeps a row with
    null prediction and grade."""
    prediction = weights.prediction()
    return requests.select(
        "request_id",
        "winery_id",
        "submitted_at",
        prediction.alias("prediction"),
        round_half_away(prediction).cast("int").alias("grade"),
    )


def bulk_score_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Grade every distinct request with the linear model fitted on usable
    train rows, write the graded table in place of any earlier one in ``out``
    (by default the job's own folder) and return it read back.

    Retries are dropped with ``dropDuplicates`` (an aggregate merged inside
    each task before the shuffle) before scoring.
    """
    weights = fitted_linear(spark, folder)
    requests = read_table(spark, folder, REQUESTS).dropDuplicates(["request_id"])
    with new_version(spark, out or job_dir(spark, "graded-requests")) as path:
        write_table(grade_requests(requests, weights), path)
    return read_written(spark, path).select(*GRADED_COLUMNS)


def request_grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests per UTC day of submission, winery and linear grade,
    to watch what the lab sends back. Requests that cannot be graded count
    under a null grade."""
    requests = read_table(spark, folder, REQUESTS).dropDuplicates(["request_id"])
    graded = grade_requests(requests, fitted_linear(spark, folder))
    return graded.groupBy(utc_day("submitted_at").alias("submitted_on"), "winery_id", "grade").agg(
        F.count(F.lit(1)).alias("requests")
    )


def grade_incomplete_requests(requests: DataFrame, train: Moments) -> DataFrame:
    """Each request graded by least squares on exactly the measurements it has,
    the mean grade if it has none: ``request_id``, the ``missing`` measurements'
    names, ``prediction`` and ``grade``.

    All models come from the training rows' moments. There is one per set of
    measurements that occurs, 2,048 at most, so their table can be broadcast.
    """
    held = F.array(*[present(c) for c in MEASUREMENTS])
    values = F.array(*[F.when(present(c), F.col(c)).otherwise(0.0) for c in MEASUREMENTS])
    marked = requests.select("request_id", held.alias("held"), values.alias("values"))
    models = []
    for (flags,) in marked.select("held").distinct().collect():
        features = [i for i, flag in enumerate(flags) if flag]
        intercept, found = train.least_squares(features)
        weights = dict(zip(features, found))
        missing = [name for name, flag in zip(MEASUREMENTS, flags) if not flag]
        models.append((flags, missing, intercept, [weights.get(i, 0.0) for i in range(len(flags))]))
    schema = "held array<boolean>, missing array<string>, intercept double, weights array<double>"
    table = F.broadcast(requests.sparkSession.createDataFrame(models, schema))
    prediction = F.col("intercept")
    for i in range(len(MEASUREMENTS)):
        prediction = prediction + F.col("weights")[i] * F.col("values")[i]
    scored = marked.join(table, "held").select("request_id", "missing", prediction.alias("prediction"))
    return scored.withColumn("grade", round_half_away("prediction").cast("int"))


def grade_every_request(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Grade every distinct request from whatever measurements it has, write the
    table in place of any earlier one in ``out`` (by default the job's own folder)
    and return it read back."""
    train = total_moments(group_moments(usable_fold(spark, folder, "train")).values())
    requests = read_table(spark, folder, REQUESTS).dropDuplicates(["request_id"])
    with new_version(spark, out or job_dir(spark, "every-graded-request")) as path:
        write_table(grade_incomplete_requests(requests, train), path)
    return read_written(spark, path)
