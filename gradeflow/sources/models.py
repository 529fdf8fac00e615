"""Saving and loading fitted models.

A saved model is a ``PipelineModel`` directory: the assembler that binds
feature columns by name, then the fitted model. Saving refuses an existing
directory unless asked to replace it; jobs add a version to a named folder
instead, and loading from such a folder takes the newest. Loading checks the kind of model, so scoring with a
regression forest where a classifier is expected fails at load time with a
clear message instead of producing wrong grades.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import LinearRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

from gradeflow.sources.versions import current_version


class ModelKindError(ValueError):
    """A model directory holds another kind of model than the one asked for."""


def save_model(model: PipelineModel, path: str, replace: bool = False) -> str:
    """Write the model to ``path``. With ``replace`` a model already there is
    replaced; without it an existing path is an error."""
    writer = model.write()
    if replace:
        writer = writer.overwrite()
    writer.save(path)
    return path


def _stored_class(spark: SparkSession, path: str) -> str | None:
    try:
        line = spark.read.text(f"{path.rstrip('/')}/metadata").first()
    except Exception:
        return None
    if line is None:
        return None
    return json.loads(line[0]).get("class")


def load_model(spark: SparkSession, path: str, kind: type) -> PipelineModel:
    """Load a saved pipeline whose final stage is a ``kind`` model; from a
    folder of versions, the newest."""
    path = current_version(spark, path)
    try:
        model = PipelineModel.load(path)
    except Exception as exc:
        found = _stored_class(spark, path)
        raise ModelKindError(
            f"{path} does not hold a saved pipeline with a {kind.__name__} "
            f"(found {found or 'no readable model'})"
        ) from exc
    last = model.stages[-1]
    if not isinstance(last, kind):
        raise ModelKindError(
            f"{path} holds a {type(last).__name__}, not a {kind.__name__}"
        )
    return model


def load_forest_classifier(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved forest classifier pipeline; another kind raises ``ModelKindError``."""
    return load_model(spark, path, RandomForestClassificationModel)


def load_forest_regressor(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved regression forest pipeline; another kind raises ``ModelKindError``."""
    return load_model(spark, path, RandomForestRegressionModel)


def load_linear(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved least-squares pipeline; another kind raises ``ModelKindError``."""
    return load_model(spark, path, LinearRegressionModel)
