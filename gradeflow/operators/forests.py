"""Random-forest grading models on MLlib.

MLlib grows every tree level by level: one distributed pass per level
computes split statistics (per-bin histograms) for all open nodes with
partial aggregation inside each task, and only the chosen splits return to
the driver. The fitted pipeline (assembler plus forest) is the saved unit,
so a reloaded model binds features by name.

Copies. Identical training rows (a resent record, a repeated line) travel as
one row with the number of copies, counted with partial aggregation inside
each task. A large number is split into blocks of ``COPIES_PER_BLOCK``, which
partition apart, so a huge group never fills one partition. Where trees are
trained, blocks become rows again and bootstrap draws each copy by itself.

Repeatability. A forest draws its bootstrap samples per partition, in row
order, so the same seed on a differently partitioned input grows different
trees. The training frame removes that dependence: rows are hash-partitioned
by key and sorted, into a number of partitions that follows from the number of
rows alone. No session setting changes the trees. The price is two shuffles of
the training columns and one counting pass.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from gradeflow.functions.columns import LABEL, MEASUREMENTS
from gradeflow.operators.features import FEATURES_COL, vector_assembler

TRAINING_LABEL = "label"
WEIGHT = "copies"
DEFAULT_SEED = 42
#: Copies of one training row that stay together in a partition.
COPIES_PER_BLOCK = 100
#: Training rows in one partition, about 200 MB of eleven measurements and a grade.
MOST_PARTITION_ROWS = 2_000_000

# The project's forest settings: a 10-tree classifier at MLlib's defaults
# (depth 5, 32 bins, Gini, square-root feature subsets) and a small 5-tree
# regression forest (depth 3, 10 bins, variance, one-third subsets).
CLASSIFIER_PARAMS = dict(
    numTrees=10,
    maxDepth=5,
    maxBins=32,
    impurity="gini",
    featureSubsetStrategy="auto",
    bootstrap=True,
    subsamplingRate=1.0,
    minInstancesPerNode=1,
    minInfoGain=0.0,
)
REGRESSOR_PARAMS = dict(
    numTrees=5,
    maxDepth=3,
    maxBins=10,
    impurity="variance",
    featureSubsetStrategy="auto",
    bootstrap=True,
    subsamplingRate=1.0,
    minInstancesPerNode=1,
    minInfoGain=0.0,
)

TREE_SHAPE_SCHEMA = StructType(
    [
        StructField("tree_id", IntegerType(), False),
        StructField("depth", IntegerType(), False),
        StructField("nodes", IntegerType(), False),
        StructField("leaves", IntegerType(), False),
    ]
)


def canonical_layout(
    df: DataFrame, key: Sequence[str], partitions: int, order: Sequence[str] | None = None
) -> DataFrame:
    """Rows hash-partitioned by ``key`` into a fixed number of partitions and
    sorted by ``order`` (default ``key``) inside each, independent of how
    they arrived."""
    return df.repartition(partitions, *key).sortWithinPartitions(*(order or key))


def weighted_training_rows(
    df: DataFrame, features: Sequence[str], label: str, key: Sequence[str] | None = None
) -> DataFrame:
    """One row per distinct (key, features, label) with the number of copies
    as its weight; the label is cast to double."""
    cols = [*(key or ()), *features, F.col(label).cast("double").alias(TRAINING_LABEL)]
    return df.select(*cols).groupBy(*(key or ()), *features, TRAINING_LABEL).agg(
        F.count(F.lit(1)).cast("double").alias(WEIGHT)
    )


def training_partitions(rows: int) -> int:
    """Partitions for ``rows`` training rows, whatever the session's settings.
    Their number and their size grow with the square root of the rows until a
    partition holds ``MOST_PARTITION_ROWS``; from there only their number does."""
    return max(1, math.ceil(math.sqrt(rows) / 32), math.ceil(rows / MOST_PARTITION_ROWS))


def training_rows(
    df: DataFrame,
    features: Sequence[str] = MEASUREMENTS,
    label: str = LABEL,
    key: Sequence[str] | None = ("sample_id",),
    partitions: int | None = None,
) -> DataFrame:
    """Rows in the repeatable layout that forests are grown on. Jobs that fit
    several models on the same rows persist this frame and hand it to
    ``grow_classifier``, ``grow_regressor`` or another fit; each copy is a row."""
    if partitions is None:
        # The input's row count, copies included, fixes the layout: it does
        # not depend on how the rows arrived and needs only a scan.
        partitions = training_partitions(df.count())
    rows = weighted_training_rows(df, features, label, key)
    values = [*features, TRAINING_LABEL]
    # Copies travel as counts, a large group in several blocks, and become
    # rows again where they are trained on: each is drawn by itself.
    copies = F.col(WEIGHT).cast("long")
    blocks = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((copies - 1) / COPIES_PER_BLOCK))))
    partition_key = [*(key or values), "block"]
    laid = canonical_layout(blocks, partition_key, partitions, order=[*(key or ()), *values, "block"])
    size = F.least(F.lit(COPIES_PER_BLOCK).cast("long"), copies - F.col("block") * COPIES_PER_BLOCK)
    return laid.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).select(*(key or ()), *values)


def fit_forest_classifier(
    df: DataFrame,
    features: Sequence[str] = MEASUREMENTS,
    label: str = LABEL,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] | None = ("sample_id",),
    partitions: int | None = None,
    rows: DataFrame | None = None,
    **overrides,
) -> PipelineModel:
    """Fit the 10-tree classifier; the grade is the class index, so classes
    run from 0 to the largest training grade. ``rows`` are the ``training_rows``
    of ``df`` where a job has them already."""
    if rows is None:
        rows = training_rows(df, features, label, key, partitions)
    return grow_classifier(rows, features, seed, **overrides)


def grow_classifier(
    rows: DataFrame, features: Sequence[str] = MEASUREMENTS, seed: int = DEFAULT_SEED, **overrides
) -> PipelineModel:
    """Fit the classifier on rows that ``training_rows`` laid out."""
    forest = RandomForestClassifier(
        featuresCol=FEATURES_COL, labelCol=TRAINING_LABEL, seed=seed, **{**CLASSIFIER_PARAMS, **overrides}
    )
    return Pipeline(stages=[vector_assembler(features), forest]).fit(rows)


def fit_forest_regressor(
    df: DataFrame,
    features: Sequence[str] = MEASUREMENTS,
    label: str = LABEL,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] | None = ("sample_id",),
    partitions: int | None = None,
    **overrides,
) -> PipelineModel:
    """Fit the 5-tree regression forest on the grade as a number."""
    return grow_regressor(training_rows(df, features, label, key, partitions), features, seed, **overrides)


def grow_regressor(
    rows: DataFrame, features: Sequence[str] = MEASUREMENTS, seed: int = DEFAULT_SEED, **overrides
) -> PipelineModel:
    """Fit the regression forest on rows that ``training_rows`` laid out."""
    forest = RandomForestRegressor(
        featuresCol=FEATURES_COL, labelCol=TRAINING_LABEL, seed=seed, **{**REGRESSOR_PARAMS, **overrides}
    )
    return Pipeline(stages=[vector_assembler(features), forest]).fit(rows)


def forest_of(model: PipelineModel | RandomForestClassificationModel | RandomForestRegressionModel):
    """The forest stage of a fitted pipeline (or the forest itself)."""
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def classify(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("sample_id",)) -> DataFrame:
    """Class probabilities (mean of the trees' leaf class shares, a soft
    vote) and the winning class, ties to the smaller index."""
    scored = model.transform(df)
    return scored.select(
        *keep,
        vector_to_array(F.col("probability")).alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def regress(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("sample_id",)) -> DataFrame:
    """The mean of the trees' leaf values."""
    return model.transform(df).select(*keep, F.col("prediction").cast("double").alias("prediction"))


def tree_shapes(spark: SparkSession, model) -> DataFrame:
    """One row per tree: depth, node count and leaf count."""
    forest = forest_of(model)
    rows = [(i, int(t.depth), int(t.numNodes), (int(t.numNodes) + 1) // 2) for i, t in enumerate(forest.trees)]
    return spark.createDataFrame(rows, TREE_SHAPE_SCHEMA)


def feature_importances(spark: SparkSession, model, features: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Each feature's share of the forest's impurity decrease (per tree
    normalised, averaged over trees, normalised to sum to 1), ranked with
    ties broken by feature order."""
    weights = forest_of(model).featureImportances.toArray()
    ordered = sorted(range(len(features)), key=lambda i: (-float(weights[i]), i))
    rank = {i: r + 1 for r, i in enumerate(ordered)}
    schema = StructType(
        [
            StructField("feature", StringType(), False),
            StructField("importance", DoubleType(), False),
            StructField("rank", IntegerType(), False),
        ]
    )
    return spark.createDataFrame([(f, float(weights[i]), rank[i]) for i, f in enumerate(features)], schema)


def used_thresholds(
    spark: SparkSession, model: PipelineModel, path: str, features: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Every threshold the forest splits at, with its number of splits, read
    from the node table of the forest saved at ``path`` (a new folder)."""
    forest_of(model).save(path)
    nodes = spark.read.parquet(f"{path}/data").select("nodeData.*").filter("leftChild >= 0")
    names = F.array(*[F.lit(name) for name in features])
    return (
        nodes.groupBy(
            F.element_at(names, F.col("split.featureIndex") + 1).alias("feature"),
            F.element_at("split.leftCategoriesOrThreshold", 1).alias("threshold"),
        )
        .agg(F.count(F.lit(1)).alias("splits"))
    )
