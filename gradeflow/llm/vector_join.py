"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length one, so that a least cosine is a largest distance,
epsilon. They are rotated to their leading principal directions and sorted by
grid cells of epsilon's width there. Runs of the sorted sequence form blocks.
Two blocks are compared only if their bounding boxes in the leading directions
come within epsilon of each other, and comparing splits both again and again
and drops the halves that do not. Distances along some directions are never
larger than the whole distance, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.components import connected_components
from gradeflow.llm.storage import slices, stored
from gradeflow.session import table_path

LEADING = 8
BLOCK_ROWS = 1024
#: Blocks meet in grid cells along so many of the leading directions.
MEETING_DIRECTIONS = 3
#: Two runs of at most this many vectors are compared outright.
COMPARED_ROWS = 128
#: Room for rounding when boxes are compared.
_SLACK = 1e-6


def _unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a list column, scaled to length one, and which rows they are."""
    rows, found = [], []
    for row, vector in enumerate(column.to_pylist()):
        if vector and None not in vector:
            values = np.array(vector, np.float64)
            largest = np.abs(values).max()
            if np.isfinite(largest) and largest > 0:
                values = values / largest
                rows.append(row)
                found.append(values / np.sqrt(values @ values))
    return found, np.array(rows, np.int64)


def _prepared(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors of each label: scaled, with their smallest id and number of copies."""
    distinct = (
        vectors.where("label is not null and embedding is not null")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            units, rows = _unit_vectors(batch["embedding"])
            chosen = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [
                    chosen["label"],
                    chosen["vec_id"],
                    chosen["copies"],
                    pa.array([len(u) for u in units], pa.int32()),
                    pa.array([u.tobytes() for u in units], pa.binary()),
                ],
                ["label", "vec_id", "copies", "size", "unit"],
            )

    return distinct.select("label", "vec_id", "copies", "embedding").mapInArrow(
        run, "label string, vec_id long, copies long, size int, unit binary"
    )


def _principal_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The leading eigenvectors of all vectors' second moments, for each vector size.

    Every task adds up its own matrix; the driver gets one for each size and task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments: dict[int, np.ndarray] = {}
        for batch in slices(batches, 2000):
            sizes = batch["size"].to_numpy()
            units = batch["unit"].to_pylist()
            for size in np.unique(sizes):
                table = np.frombuffer(b"".join(units[i] for i in np.flatnonzero(sizes == size))).reshape(-1, size)
                moments[size] = moments.get(size, 0) + table.T @ table
        for size, moment in moments.items():
            places = np.arange(size * size)
            yield pa.RecordBatch.from_pydict({"size": np.full(size * size, size, np.int32), "place": places, "value": moment.ravel()})

    sums = vectors.mapInArrow(run, "size int, place long, value double").groupBy("size", "place").agg(F.sum("value").alias("value"))
    found = sums.toPandas().sort_values(["size", "place"])
    return {
        int(size): np.linalg.eigh(rows["value"].to_numpy().reshape(size, size))[1][:, ::-1][:, :LEADING].copy()
        for size, rows in found.groupby("size")
    }


def _blocks(vectors: DataFrame, directions: dict[int, np.ndarray], epsilon: float) -> DataFrame:
    """The vectors in grid order, cut into blocks with their bounding boxes."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            leading = [
                np.frombuffer(unit) @ directions[size] for size, unit in zip(batch["size"].to_pylist(), batch["unit"].to_pylist())
            ]
            cells = [np.floor(place / epsilon).astype(np.int64).tolist() for place in leading]
            columns = [*batch.columns, pa.array(cells, pa.list_(pa.int64())), pa.array([p.tobytes() for p in leading], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "cell", "leading"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[dict] = []

        def block() -> pa.RecordBatch:
            nonlocal number
            places = np.array([np.frombuffer(row["leading"]) for row in waiting])
            row = {
                "block": number,
                "label": waiting[0]["label"],
                "size": waiting[0]["size"],
                "low": places.min(axis=0).tolist(),
                "high": places.max(axis=0).tolist(),
                "ids": [row["vec_id"] for row in waiting],
                "copies": [row["copies"] for row in waiting],
                "leading": places.tobytes(),
                "units": b"".join(row["unit"] for row in waiting),
            }
            waiting.clear()
            number += 1
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in slices(batches, BLOCK_ROWS):
            for row in batch.to_pylist():
                if waiting and (len(waiting) == BLOCK_ROWS or (row["label"], row["size"]) != (waiting[0]["label"], waiting[0]["size"])):
                    yield block()
                waiting.append(row)
        if waiting:
            yield block()

    numbers, ids = pa.list_(pa.float64()), pa.list_(pa.int64())
    schema = pa.schema(
        [("block", pa.int64()), ("label", pa.string()), ("size", pa.int32()), ("low", numbers), ("high", numbers)]
        + [("ids", ids), ("copies", ids), ("leading", pa.binary()), ("units", pa.binary())]
    )
    order = ["label", "size", "cell", "vec_id"]
    placed = vectors.mapInArrow(project, "label string, vec_id long, copies long, size int, unit binary, cell array<long>, leading binary")
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut,
        "block long, label string, size int, low array<double>, high array<double>, "
        "ids array<long>, copies array<long>, leading binary, units binary",
    )


def _near_pairs(left: dict, right: dict, least: float, epsilon: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs, one vector of each block, whose cosine is at least ``least``."""
    found: list[np.ndarray] = []
    a, b = (np.frombuffer(side["units"]).reshape(len(side["ids"]), -1) for side in (left, right))
    p, q = (np.frombuffer(side["leading"]).reshape(len(side["ids"]), -1) for side in (left, right))

    def join(i: int, j: int, k: int, m: int) -> None:
        gap = np.maximum(p[i:j].min(axis=0) - q[k:m].max(axis=0), q[k:m].min(axis=0) - p[i:j].max(axis=0))
        if (np.maximum(gap, 0) ** 2).sum() > epsilon**2 + _SLACK:
            return
        if max(j - i, m - k) <= COMPARED_ROWS:
            near = np.argwhere(a[i:j] @ b[k:m].T >= least)
            found.append(near + (i, k))
            return
        for low, high in ((i, (i + j) // 2), ((i + j) // 2, j)):
            for start, stop in ((k, (k + m) // 2), ((k + m) // 2, m)):
                if low < high and start < stop:
                    join(low, high, start, stop)

    join(0, len(a), 0, len(b))
    pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    return pairs[:, 0], pairs[:, 1]


def _spanning_links(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per vector that joins the same vectors as the given ones."""
    nodes, ends = np.unique(np.concatenate([one, other]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
    return nodes[root != np.arange(len(nodes))], nodes[root[root != np.arange(len(nodes))]]


def near_block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs ``block, block_2`` of one label whose boxes come within ``epsilon`` of each other, once each.

    Blocks meet in the cells that their boxes cover in the first directions, one
    of each pair with ``epsilon`` around it. Of the cells that both cover, the
    lowest counts.
    """
    outline = blocks.select("block", "label", "size", "low", "high")
    other = outline.select(*(F.col(c).alias(f"{c}_2") for c in outline.columns))
    cell = lambda column, place, more: F.floor(F.coalesce(F.get(column, F.lit(place)), F.lit(0.0)) / epsilon + more).cast("int")
    keys, lowest = [(F.col("label") == F.col("label_2")) & (F.col("size") == F.col("size_2"))], []
    for i in range(MEETING_DIRECTIONS if epsilon else 0):
        outline = outline.withColumn(f"from{i}", cell("low", i, 0)).withColumn(f"cell{i}", F.explode(F.sequence(f"from{i}", cell("high", i, 0))))
        other = other.withColumn(f"from{i}_2", cell("low_2", i, -1 - _SLACK)).withColumn(
            f"cell{i}_2", F.explode(F.sequence(f"from{i}_2", cell("high_2", i, 1 + _SLACK)))
        )
        keys.append(F.col(f"cell{i}") == F.col(f"cell{i}_2"))
        lowest.append(F.col(f"cell{i}") == F.greatest(f"from{i}", f"from{i}_2"))
    gap = F.zip_with(
        F.zip_with("low", "high_2", lambda x, y: x - y),
        F.zip_with("low_2", "high", lambda x, y: x - y),
        lambda x, y: F.greatest(x, y, F.lit(0.0)),
    )
    distance = F.aggregate(gap, F.lit(0.0), lambda total, x: total + x * x)
    near = (F.col("block") <= F.col("block_2")) & (distance <= epsilon**2 + _SLACK)
    return outline.join(other, reduce(and_, [*keys, *lowest, near])).select("block", "block_2")


def _join_blocks(blocks: DataFrame, least: float, epsilon: float) -> DataFrame:
    """Per block pair and vector its number of links, and links that keep all groups together."""
    pairs = near_block_pairs(blocks, epsilon)
    content = F.struct("ids", "copies", "leading", "units")
    both = pairs.join(blocks.select("block", content.alias("left")), "block").join(
        blocks.select(F.col("block").alias("block_2"), content.alias("right")), "block_2"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in slices(batches, 1):
            left, right = pair["left"][0].as_py(), pair["right"][0].as_py()
            i, j = _near_pairs(left, right, least, epsilon)
            ids, copies = np.array(left["ids"]), np.array(left["copies"])
            ids_2, copies_2 = np.array(right["ids"]), np.array(right["copies"])
            alone = pair["block"][0].as_py() == pair["block_2"][0].as_py()
            if alone:
                i, j = i[i != j], j[i != j]
            counts = np.bincount(i, copies_2[j], len(ids)).astype(np.int64)
            nodes = ids
            if not alone:
                counts = np.concatenate([counts, np.bincount(j, copies[i], len(ids_2)).astype(np.int64)])
                nodes = np.concatenate([ids, ids_2])
            a, b = _spanning_links(ids[i], ids_2[j])
            linked = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([nodes[linked], a])),
                    pa.array(np.concatenate([counts[linked], np.zeros(len(a), np.int64)])),
                    pa.array([None] * len(linked) + b.tolist(), pa.int64()),
                ],
                ["vec_id", "links", "linked"],
            )

    return both.select("block", "block_2", "left", "right").mapInArrow(run, "vec_id long, links long, linked long")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Every vector's number of links and the smallest id its links reach.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Vectors of the same label and size link at a cosine of at least
    ``least_cosine``. Equal vectors are compared once and counted as often as
    they occur. Rows without label, and vectors that are null, empty, zero or
    hold a null or non-finite component, link with nothing. Returns one row per
    input row: ``vec_id, n_links, component_id, kept``; ``kept`` marks each
    group's smallest id. Different vectors under one ``vec_id`` share their links,
    and rows without ``vec_id`` have none of their own. No rows give no rows.
    """
    epsilon = float(np.sqrt(max(2 - 2 * least_cosine, 0)))
    typed = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        F.col("label").cast("string").alias("label"),
    )
    distinct = stored(_prepared(typed), "unit-vectors")
    blocks = stored(_blocks(distinct, _principal_directions(distinct), epsilon), "vector-blocks")
    joined = stored(_join_blocks(blocks, least_cosine, epsilon), "vector-links")
    groups = connected_components(joined.where("linked is not null").select(F.col("vec_id").alias("a"), F.col("linked").alias("b")))
    links = joined.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = (
        distinct.groupBy("vec_id")
        .agg(F.max("copies").alias("copies"))
        .join(links, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            F.col("vec_id").alias("first_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull()
    firsts = typed.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"))
    named = typed.join(firsts, ["label", "embedding"], "left").join(found, "first_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return named.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of equal label."""
    return near_duplicate_vectors(spark.read.parquet(table_path(folder, "embeddings")))
