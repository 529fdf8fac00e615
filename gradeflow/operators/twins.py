"""Finding rows that agree in every measurement within a tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import and_
from typing import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Differences are rounded to so many decimals before they are compared.
DECIMALS = 6
#: The cells are laid out by this share of the known rows, and by so many at most.
_SAMPLED_SHARE, _MOST_SAMPLED = 0.002, 100_000
#: A cell is halved or shared out until it has so many sampled rows, and halved within its task until it has so many known ones.
_CELL_SAMPLED, _LEAF_ROWS = 50, 100
#: Cells in which most rows lie within so many tolerances are not halved: most asked rows would look into both halves.
_NARROW = 3.0
#: So many pairs of rows are compared at once.
_BLOCK_PAIRS = 1_000_000


def _halved(values: np.ndarray, reach: np.ndarray, columns: Sequence[int], size: int) -> tuple | None:
    """Cuts that part the rows into cells of at most ``size``: column, cut, and the cuts of both halves.

    Each cut halves the rows by the column that varies most against its ``reach``.
    """
    if len(values) <= size:
        return None
    low, high = np.quantile(values[:: len(values) // 500 + 1, columns], [0.05, 0.95], axis=0, method="nearest")
    spread = (high - low) / reach[columns]
    for place in np.argsort(-spread):
        column = columns[place]
        cut = np.quantile(values[:, column], 0.5, method="lower")
        below = values[:, column] <= cut
        if spread[place] > _NARROW and not below.all():
            return column, cut, _halved(values[below], reach, columns, size), _halved(values[~below], reach, columns, size)
    return None


def _dealt(cuts: tuple | None, values: np.ndarray, reach: np.ndarray, rows: np.ndarray, cell: str = "") -> Iterator[tuple[str, np.ndarray]]:
    """Each cell with those of ``rows`` that lie in it or come within ``reach`` of it."""
    if cuts is None:
        yield cell, rows
    elif len(rows):
        column, cut, low, high = cuts
        at = values[rows, column]
        yield from _dealt(low, values, reach, rows[at - reach[column] <= cut], cell + "0")
        yield from _dealt(high, values, reach, rows[at + reach[column] > cut], cell + "1")


def _near_pairs(ours: np.ndarray, theirs: np.ndarray, reach: np.ndarray, columns: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all rows of ``ours`` and ``theirs`` that agree within ``reach``, narrowed column by column."""
    cuts = _halved(theirs, reach, columns, _LEAF_ROWS)
    known = dict(_dealt(cuts, theirs, np.zeros(len(reach)), np.arange(len(theirs))))
    for cell, asked in _dealt(cuts, ours, reach, np.arange(len(ours))):
        others = known.get(cell, [])
        step = max(1, _BLOCK_PAIRS // max(1, len(others)))
        for start in range(0, len(asked) if len(others) else 0, step):
            some = asked[start : start + step]
            near = np.ones((len(some), len(others)), bool)
            for column in range(min(3, len(reach))):
                near &= np.abs(ours[some, column][:, None] - theirs[others, column]) <= reach[column]
            a, b = np.nonzero(near)
            a, b = some[a], others[b]
            for column in range(3, len(reach)):
                close = np.abs(ours[a, column] - theirs[b, column]) <= reach[column]
                a, b = a[close], b[close]
            yield a, b


def count_twins(
    asked: DataFrame, known: DataFrame, tolerances: Mapping[str, float], grid: Sequence[str], key: str = "sample_id"
) -> DataFrame:
    """Per ``asked`` row with a twin among ``known`` its ``key``, the number of
    ``twins`` and the smallest one's key, ``first_twin``. Rows with the same key are
    copies and count once.

    Rows meet in cells over the ``grid`` columns, which a sample of the known rows
    lays out so that each holds about as many: a known row lies in one cell, an asked
    row looks into those its tolerances reach. A cell too dense to be halved is shared
    out by the known rows' keys. Each task halves its cells further. The sample decides
    only who meets where, never the result.

    Copies lie in the same cell, and so do rows with equal values. Both sides are
    therefore shuffled by cell alone, and copies and equal rows are merged there.
    """
    values = list(tolerances)
    others = [f"other_{c}" for c in values]
    columns = [values.index(c) for c in grid]
    # Rounding may add to what a tolerance reaches.
    reach = np.array([tolerances[c] + 10.0**-DECIMALS for c in values])
    sample = known.select(*[F.col(c).cast("double") for c in values]).dropna().sample(_SAMPLED_SHARE, seed=1).limit(_MOST_SAMPLED)
    sampled = sample.toPandas().to_numpy(float).reshape(-1, len(values))
    cuts = _halved(sampled, reach, columns, _CELL_SAMPLED)
    held = _dealt(cuts, sampled, np.zeros(len(values)), np.arange(len(sampled)))
    shares = {cell: math.ceil(len(rows) / _CELL_SAMPLED) for cell, rows in held if len(rows)}

    def in_cells(df: DataFrame, names: list[str], margin: np.ndarray, copies: list[str]) -> DataFrame:
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in filter(len, frames):
                frame = frame.drop_duplicates(copies)
                cells, rows = zip(*_dealt(cuts, frame[names].to_numpy(float), margin, np.arange(len(frame))))
                sizes = [len(some) for some in rows]
                placed = frame.iloc[np.concatenate(rows)]
                yield placed.assign(cell=np.repeat(cells, sizes), shares=np.repeat([shares.get(cell, 1) for cell in cells], sizes))

        return df.mapInPandas(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema) + ", cell string, shares int")

    def meet(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        ours = ours.drop_duplicates(values)
        theirs = theirs.drop_duplicates(key).groupby(others, sort=False).agg(rows=(key, "count"), first=(key, "min")).reset_index()
        found = list(_near_pairs(ours[values].to_numpy(float), theirs[others].to_numpy(float), reach, columns))
        a, b = (np.concatenate([np.empty(0, np.int64), *places]) for places in (zip(*found) if found else ((), ())))
        left, right = ours[values].iloc[a].reset_index(drop=True), theirs.iloc[b].reset_index(drop=True)
        return pd.concat([left, right], axis=1)

    cell = ["cell", "share"]
    ours = in_cells(asked.select(*values), values, reach, values)
    ours = ours.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    theirs = in_cells(known.select(key, *[F.col(c).alias(o) for c, o in zip(values, others)]), others, np.zeros(len(values)), [key])
    theirs = theirs.withColumn("share", F.pmod(F.hash(key), "shares")).drop("shares")
    types = dict(asked.dtypes) | {o: dict(known.dtypes)[c] for c, o in zip(values, others)} | {"rows": "bigint", "first": dict(known.dtypes)[key]}
    schema = ", ".join(f"`{name}` {types[name]}" for name in [*values, *others, "rows", "first"])
    near = reduce(and_, [F.round(F.abs(F.col(c) - F.col(f"other_{c}")), DECIMALS) <= t for c, t in tolerances.items()])
    pairs = ours.groupBy(*cell).cogroup(theirs.groupBy(*cell)).applyInPandas(meet, schema).filter(near)
    found = pairs.groupBy(*values).agg(F.sum("rows").alias("twins"), F.min("first").alias("first_twin"))
    return asked.join(found, values).select(key, "twins", "first_twin").dropDuplicates([key])
