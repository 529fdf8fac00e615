"""Why a regression forest predicts what it does: each split's share of the way
from a tree's mean to the leaf."""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gradeflow.functions.columns import MEASUREMENTS, all_present
from gradeflow.operators.forests import forest_of

#: A forest with more nodes than this is too large for one column expression.
MOST_NODES = 20_000


def _credits(nodes: dict[int, Row], node: Row, features: Sequence[str], so_far: tuple[float, ...]) -> Column:
    """The credits of all features and the leaf's value, as nested conditions on a row's features."""
    if node["leftChild"] < 0:
        return F.array(*[F.lit(value) for value in (*so_far, node["prediction"])])
    index = node["split"]["featureIndex"]
    sides = []
    for child in (nodes[node["leftChild"]], nodes[node["rightChild"]]):
        gained = list(so_far)
        gained[index] += child["prediction"] - node["prediction"]
        sides.append(_credits(nodes, child, features, tuple(gained)))
    return F.when(F.col(features[index]) <= node["split"]["leftCategoriesOrThreshold"][0], sides[0]).otherwise(sides[1])


def explain_predictions(
    model: PipelineModel, df: DataFrame, path: str, keep: Sequence[str], features: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """``keep`` of each row, the forest's ``prediction``, the mean grade that all
    predictions start from (``base``), and how much each feature adds
    (``contributions``). All three are null if a feature is null or NaN.

    The trees' few nodes are read from the forest saved at ``path`` (a new folder)
    and become column expressions, so rows are explained where they are scanned.
    """
    forest = forest_of(model)
    if forest.totalNumNodes > MOST_NODES:
        raise ValueError(f"{forest.totalNumNodes} nodes are too many to explain; the limit is {MOST_NODES}")
    forest.save(path)
    trees: dict[int, dict[int, Row]] = {}
    for row in df.sparkSession.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect():
        trees.setdefault(row["treeID"], {})[row["id"]] = row
    base = sum(nodes[0]["prediction"] for nodes in trees.values()) / len(trees)
    credits = {f"__tree_{tree}": _credits(nodes, nodes[0], features, (0.0,) * len(features)) for tree, nodes in trees.items()}
    means = [reduce(add, [F.col(tree)[i] for tree in credits]) / len(trees) for i in range(len(features) + 1)]
    complete = all_present(features)
    return df.withColumns(credits).select(
        *keep,
        F.when(complete, means[-1]).alias("prediction"),
        F.when(complete, F.lit(base)).alias("base"),
        F.when(complete, F.array(*means[:-1])).alias("contributions"),
    )
