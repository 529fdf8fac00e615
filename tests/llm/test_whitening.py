"""Whitened components against plain linear algebra on small made-up vectors."""

import math

import numpy as np
import pytest

from gradeflow.llm.characteristic_polynomial import (
    coefficient_bound,
    combine_remainders,
    largest_roots,
    polynomial_modulo,
    primes_for,
    unit_eigenvectors,
)
from gradeflow.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, component string"


def polynomial(matrix):
    return combine_remainders({p: polynomial_modulo(matrix, p) for p in primes_for(2 * coefficient_bound(matrix))})


def test_polynomial_is_exact():
    assert polynomial([[2, 1], [1, 3]]) == [1, -5, 5]
    assert polynomial([[4, 0, 0], [0, 0, 0], [0, 0, 4]]) == [1, -8, 16, 0]
    factor = np.random.default_rng(1).integers(-9, 9, (7, 7))
    matrix = (factor @ factor.T).tolist()
    found = polynomial(matrix)
    assert found[1] == -sum(matrix[i][i] for i in range(7))
    assert abs(found[-1]) == round(np.linalg.det(factor)) ** 2


def test_equal_and_nearly_equal_eigenvalues_are_told_apart():
    size = 10**15
    matrix = [[size, 0, 0], [0, size + 1, 0], [0, 0, size]]
    roots = largest_roots(polynomial(matrix), 8)
    assert [round(root) for root in roots] == [size + 1, size, size]
    vectors = unit_eigenvectors(matrix, roots)
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-15)
    assert abs(vectors[0][1]) == pytest.approx(1, abs=1e-15)


def brute_force(vectors):
    """Components by numpy on whole numbers."""
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:8]
    whole = x.astype(int).tolist()
    sums = [sum(column) for column in zip(*whole)]
    deviations = [sum((len(x) * a - s) ** 2 for a, s in zip(row, sums)) for row in whole]
    return deviations, centred @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_components_match_plain_linear_algebra(spark):
    mixing = np.random.default_rng(2).normal(size=(12, 12))
    vectors = (np.random.default_rng(3).normal(size=(300, 12)) @ mixing).tolist()
    vectors += vectors[:5]
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [1.0] * 11 + [math.nan]), (903, [math.inf] * 12), (904, [1.0]), (905, [])]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(i, v, None) for i, v in odd]
    found = whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(7)).toPandas()
    deviations, whitened, explained = brute_force(vectors)
    assert len(found) == 305 * 8 and set(found.n) == {305} and found.identity_error.max() < 1e-9
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs((table * whitened).mean(axis=0)), 1, atol=1e-9)
    assert found.drop_duplicates("vec_id").sort_values("vec_id").deviation.tolist() == deviations
    assert np.allclose(found.drop_duplicates("component").sort_values("component").explained, explained)


def test_huge_entries_stay_exact(spark):
    rows = [(1, [1e30, 1e30], ""), (2, [-1e30, 2e30], ""), (None, [0.0, 1e29], None)]
    found = whitened_components(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(found) == 6 and found.identity_error.max() < 1e-9
    assert found.deviation.isna().all()


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], "")], [(1, [1.0], ""), (1, [1.0], "")]])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whitened_components(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_fewer_components_where_entries_depend_on_each_other(spark):
    rows = [(i, [i / 7, i / 7, 1.0], "") for i in range(50)]
    found = whitened_components(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(found.component) == {1} and found.explained.max() == pytest.approx(1)
