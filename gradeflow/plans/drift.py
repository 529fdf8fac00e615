"""How far the samples sent for grading have moved from the training samples.

The measure is the population stability index: each measurement's training
values are cut into ten equally full bins, and the shares of a month's requests
in these bins are compared with the training shares.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.columns import MEASUREMENTS, present, utc_month
from gradeflow.operators.splits import melt_features, prefix_sums
from gradeflow.plans.common import REQUESTS, usable_fold
from gradeflow.sources.tables import read_table

BINS = 10
#: Shares below this count as this much, so that an empty bin has a logarithm.
LEAST_SHARE = 0.0001


def training_bins(train: DataFrame, features: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Per feature, the nine values at the exact ranks k * n / 10 (rounded up)
    and the share of the n training values in each bin between them.

    Ranks come from counts per distinct value, summed over ordered ranges, so
    no task sorts a whole feature.
    """
    counts = melt_features(train, features, keep=()).groupBy("ordinal", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    up_to = prefix_sums(counts, ["n"])
    at_rank = [
        F.min(F.when(F.col("left_n") * BINS >= F.col("all_n") * k, F.struct("value", "left_n"))) for k in range(1, BINS)
    ]
    cuts = up_to.groupBy("feature").agg(F.array(*at_rank).alias("cuts"), F.max("all_n").alias("n"))
    ends = [F.lit(0), *[F.col("cuts")[k]["left_n"] for k in range(BINS - 1)], F.col("n")]
    shares = F.array(*[(high - low) / F.col("n") for low, high in zip(ends, ends[1:])])
    return cuts.select("feature", F.col("cuts.value").alias("cuts"), shares.alias("shares"))


def stability_index(values: DataFrame, bins: DataFrame) -> DataFrame:
    """Per month and feature of ``values`` (month, feature, value), the number
    of values and their index against ``bins``, one small row per feature."""
    smaller_cuts = reduce(add, [(F.col("cuts")[k] < F.col("value")).cast("int") for k in range(BINS - 1)])
    binned = values.join(F.broadcast(bins), "feature").select("month", "feature", smaller_cuts.alias("bin"))
    counts = binned.groupBy("month", "feature").agg(
        F.count(F.lit(1)).alias("requests"), *[F.count_if(F.col("bin") == b).alias(f"in_{b}") for b in range(BINS)]
    )
    terms = []
    for b in range(BINS):
        now = F.greatest(F.col(f"in_{b}") / F.col("requests"), F.lit(LEAST_SHARE))
        then = F.greatest(F.col("shares")[b], F.lit(LEAST_SHARE))
        terms.append((now - then) * F.log(now / then))
    return counts.join(F.broadcast(bins), "feature").select("month", "feature", "requests", reduce(add, terms).alias("psi"))


def request_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stability index of every measurement per UTC month of submission.
    A retried request counts once, and missing values are left out. Without
    training rows there is nothing to compare with and the report is empty."""
    found = training_bins(usable_fold(spark, folder, "train")).collect()
    bins = spark.createDataFrame(found, "feature string, cuts array<double>, shares array<double>")
    requests = read_table(spark, folder, REQUESTS).dropDuplicates(["request_id"])
    values = melt_features(requests.withColumn("month", utc_month("submitted_at")), keep=("month",))
    return stability_index(values.filter(present("value")), bins)
