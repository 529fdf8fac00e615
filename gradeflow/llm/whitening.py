"""Whitening of embeddings: uncorrelated components of unit variance.

Entries become whole numbers, so sums of products over any number of vectors
are exact and do not depend on how the rows are dealt to tasks. Tasks add up
products of matrices; only one small matrix, the components and the
correlations of the result reach Spark's driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.characteristic_polynomial import (
    coefficient_bound,
    combine_remainders,
    largest_roots,
    polynomial_modulo,
    primes_for,
    unit_eigenvectors,
)
from gradeflow.llm.storage import stored
from gradeflow.session import table_path

COMPONENTS = 8
#: A vector entry becomes the whole number floor(SCALE * entry) + OFFSET.
SCALE = 1024
OFFSET = 100_000
#: Tasks' sums are added in this many tasks before the driver adds the rest.
ADDING_TASKS = 16
_EXACT = 2**53
_LARGEST_LONG = 2**63 - 1


@dataclass(frozen=True)
class Moments:
    """Exact sums over vectors of whole numbers: how many, each entry's sum, each product's sum."""

    count: int
    sums: list[int]
    products: list[list[int]]

    def plus(self, other: Moments) -> Moments:
        return Moments(
            self.count + other.count,
            [a + b for a, b in zip(self.sums, other.sums)],
            [[a + b for a, b in zip(*rows)] for rows in zip(self.products, other.products)],
        )

    def scatter(self) -> list[list[int]]:
        """The covariance times the squared count, equal to that of centred vectors since nothing is rounded."""
        return [
            [self.count * p - a * b for p, b in zip(row, self.sums)] for row, a in zip(self.products, self.sums)
        ]


@dataclass(frozen=True)
class Whitening:
    """Fitted components, largest variance first: unit vectors, variances and shares of the total variance."""

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: list[float]
    explained: list[float]


def whole_vectors(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a complete vector, and these vectors' whole numbers without ``OFFSET``."""
    vectors = batch["vector"]
    complete = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False).to_numpy(zero_copy_only=False)
    entries = vectors.filter(pa.array(complete)).flatten().to_numpy(zero_copy_only=False)
    entries = entries.astype(np.float64).reshape(-1, size)
    finite = np.isfinite(entries).all(axis=1)
    complete[complete] = finite
    return complete, np.floor(entries[finite] * SCALE)


def exact_blocks(rows: np.ndarray) -> Iterator[np.ndarray]:
    """``rows`` in blocks whose sums of products are exact: floating-point numbers where these
    hold every sum, else Python's integers."""
    largest = int(np.abs(rows).max(initial=1)) or 1
    size = min(_EXACT // largest**2, 8192)
    if size < 32:
        rows, size = np.array([[int(entry) for entry in row] for row in rows], object), 8192
    for start in range(0, len(rows), size):
        yield rows[start : start + size]


def _as_row(moments: Moments | None) -> Iterator[pa.RecordBatch]:
    if moments:
        yield pa.RecordBatch.from_pydict({"moments": [json.dumps([moments.count, moments.sums, moments.products])]})


def _added(texts: Iterator[str]) -> Moments | None:
    total = None
    for text in texts:
        found = Moments(*json.loads(text))
        total = total.plus(found) if total else found
    return total


def vector_moments(vectors: DataFrame, size: int) -> Moments | None:
    """Exact sums over all complete vectors of ``size`` entries, ``OFFSET`` left out; None without any."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, 0, 0
        for batch in batches:
            for block in exact_blocks(whole_vectors(batch, size)[1]):
                count += len(block)
                sums = sums + np.array([int(s) for s in block.sum(axis=0)], object)
                products = products + np.array([[int(p) for p in row] for row in block.T @ block], object)
        yield from _as_row(Moments(count, sums.tolist(), products.tolist()) if count else None)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _as_row(_added(text for batch in batches for text in batch["moments"].to_pylist()))

    parts = vectors.select("vector").mapInArrow(measure, "moments string")
    return _added(row[0] for row in parts.repartition(ADDING_TASKS).mapInArrow(add, "moments string").toLocalIterator())


def exact_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The matrix's characteristic polynomial, highest power first; each prime's part is found in a task."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            primes = batch["prime"].to_pylist()
            yield pa.RecordBatch.from_pydict({"prime": primes, "remainders": [polynomial_modulo(matrix, p) for p in primes]})

    primes = spark.createDataFrame([(p,) for p in primes_for(2 * coefficient_bound(matrix))], "prime long")
    return combine_remainders(dict(map(tuple, primes.mapInArrow(reduce, "prime long, remainders array<long>").collect())))


def fit_whitening(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening | None:
    """Components of all complete vectors in the column ``vector``, as many as have variance; None without any vector."""
    moments = vector_moments(vectors, size)
    if moments is None:
        return None
    scatter = moments.scatter()
    total = sum(scatter[i][i] for i in range(size))
    roots = largest_roots(exact_polynomial(vectors.sparkSession, scatter), components) if total else []
    return Whitening(
        moments.count,
        moments.sums,
        unit_eigenvectors(scatter, roots),
        [float(root / moments.count**2) for root in roots],
        [float(root / total) for root in roots],
    )


def _squared_deviations(rows: np.ndarray, fitted: Whitening) -> list[int | None]:
    """Per vector the exact sum of (count * entry - sum of entries)**2, or None where a long cannot hold it."""
    n = fitted.count
    centre = [round(s / n) for s in fitted.sums]
    rest = [s - n * c for s, c in zip(fitted.sums, centre)]
    near = rows - np.array(centre, np.float64)
    if np.abs(near).max(initial=0) * max(n, 2**20) * len(centre) < 2**62:
        near, rest = near.astype(np.int64), np.array(rest, np.int64)
    else:
        near = np.array([[int(x) - c for x, c in zip(row, centre)] for row in rows], object).reshape(rows.shape)
        rest = np.array(rest, object)
    constant = sum(int(r) ** 2 for r in rest)
    squares, mixed = (near * near).sum(axis=1).tolist(), (near * rest).sum(axis=1).tolist()
    found = (n * n * a - 2 * n * b + constant for a, b in zip(squares, mixed))
    return [value if value <= _LARGEST_LONG else None for value in found]


def whiten(vectors: DataFrame, fitted: Whitening, key: str) -> DataFrame:
    """Per complete vector its ``key``, ``deviation`` from the mean and ``whitened`` components."""
    size = len(fitted.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = np.array([s / fitted.count for s in fitted.sums])
        axes = fitted.directions.T / np.sqrt(fitted.variances)
        for batch in batches:
            complete, rows = whole_vectors(batch, size)
            whitened = (rows - mean) @ axes
            yield pa.RecordBatch.from_arrays(
                [
                    batch[key].filter(pa.array(complete)),
                    pa.array(_squared_deviations(rows, fitted), pa.int64()),
                    pa.array(list(whitened), pa.list_(pa.float64())),
                ],
                [key, "deviation", "whitened"],
            )

    return vectors.select(key, "vector").mapInArrow(project, f"{key} long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the components' covariance is from the identity, at its worst entry."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    covariances = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(found - (i == j)) for found, (i, j) in zip(covariances, pairs))


def whitened_components(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's leading whitened components, one row per vector and component.

    Vectors that are null, hold null or non-finite entries, or differ in length
    from most others are left out; every other row counts, repeated ones and
    those without a key too. Components without variance have no rows, so equal
    vectors, a single one or an empty table give none. ``deviation`` is the
    exact squared distance from the mean times ``n`` squared, null where a long
    cannot hold it. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select(F.col(key).cast("long").alias(key), F.col(vector).cast("array<double>").alias("vector"))
    lengths = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    fitted = fit_whitening(vectors, common["length"]) if common else None
    schema = (
        f"{key} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if fitted is None or not fitted.variances:
        return spark.createDataFrame([], schema)
    rows = stored(whiten(vectors, fitted, key), "whitened-vectors")
    error = identity_error(rows, len(fitted.variances))
    shares = F.array(*map(F.lit, fitted.explained))
    return rows.select(key, "deviation", F.posexplode("whitened").alias("place", "value")).select(
        key,
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every embedding."""
    return whitened_components(spark.read.parquet(table_path(folder, "embeddings")))
