"""Laws the models keep: the project's parameters and independence from the
column order of the input."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor

from gradeflow.functions.columns import LABEL, MEASUREMENTS
from gradeflow.operators import forests as RF
from gradeflow.operators.linear import LinearWeights, fit_linear
from gradeflow.plans.common import usable_fold


def test_classifier_settings_are_mllib_defaults_but_the_tree_count(spark):
    default = RandomForestClassifier()
    for name, value in RF.CLASSIFIER_PARAMS.items():
        if name != "numTrees":
            assert default.getOrDefault(name) == value, name
    assert RF.CLASSIFIER_PARAMS["numTrees"] == 10


def test_regressor_settings(spark):
    default = RandomForestRegressor()
    for name in ("impurity", "featureSubsetStrategy", "bootstrap", "subsamplingRate"):
        assert default.getOrDefault(name) == RF.REGRESSOR_PARAMS[name], name
    assert (RF.REGRESSOR_PARAMS["numTrees"], RF.REGRESSOR_PARAMS["maxDepth"], RF.REGRESSOR_PARAMS["maxBins"]) == (5, 3, 10)


def test_linear_pipeline_equals_a_bare_default_estimator(spark, small):
    train = usable_fold(spark, small, "train")
    ours = LinearWeights.of(fit_linear(train), MEASUREMENTS)
    vec = VectorAssembler(inputCols=list(MEASUREMENTS), outputCol="v").transform(train)
    bare = LinearRegression(featuresCol="v", labelCol=LABEL).fit(vec)
    assert ours.intercept == pytest.approx(bare.intercept, abs=1e-9)
    assert list(ours.coefficients) == pytest.approx(list(bare.coefficients.toArray()), abs=1e-9)


def test_column_order_of_the_input_does_not_matter(spark, small):
    train = usable_fold(spark, small, "train")
    test = usable_fold(spark, small, "test")
    shuffled_cols = list(reversed(train.columns))
    a = LinearWeights.of(fit_linear(train), MEASUREMENTS)
    b = LinearWeights.of(fit_linear(train.select(*shuffled_cols)), MEASUREMENTS)
    assert a == b
    model = RF.fit_forest_classifier(train)
    other = RF.fit_forest_classifier(train.select(*shuffled_cols))
    pa = RF.classify(model, test).orderBy("sample_id", "prediction").collect()
    pb = RF.classify(other, test.select(*reversed(test.columns))).orderBy("sample_id", "prediction").collect()
    assert [r["prediction"] for r in pa] == [r["prediction"] for r in pb]
