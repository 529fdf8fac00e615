"""Joining each event with the latest earlier record of its group."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of the stretches of time that a group is cut into.
STRETCH_SECONDS = 7 * 86_400


def latest_before(
    events: DataFrame,
    records: DataFrame,
    by: str,
    event_time: str,
    record_time: str,
    keep: Sequence[str],
    stretch: int = STRETCH_SECONDS,
) -> DataFrame:
    """Every event with the latest record of the same ``by`` whose time is not
    after the event's, as a struct ``latest`` of ``record_time`` and ``keep``;
    null if there is none.

    Of records with equal times the largest ``keep`` wins. Each stretch of a
    group's time is sorted by itself, so one large group is spread over many
    tasks. What a stretch inherits from those before it comes from a summary with
    one row per group and stretch.
    """
    record = F.struct(record_time, *keep)
    both = events.select(by, F.col(event_time).alias("__time"), F.struct(*events.columns).alias("__event")).unionByName(
        records.select(by, F.col(record_time).alias("__time"), record.alias("__record")), allowMissingColumns=True
    )
    placed = both.withColumn("__stretch", F.floor(F.unix_seconds("__time") / stretch))

    earlier = Window.partitionBy(by).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    summary = placed.groupBy(by, "__stretch").agg(F.max("__record").alias("__last"))
    inherited = summary.select(by, "__stretch", F.max("__last").over(earlier).alias("__inherited"))

    so_far = Window.partitionBy(by, "__stretch").orderBy("__time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = placed.withColumn("__own", F.max("__record").over(so_far)).filter(F.col("__event").isNotNull())
    joined = within.join(inherited, [by, "__stretch"], "left")
    return joined.select("__event.*", F.coalesce("__own", "__inherited").alias("latest"))
