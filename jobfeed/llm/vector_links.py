"""Embedding near-dedup: vectors of one label with a high cosine, found by a subspace pigeonhole join.

Unit vectors are rotated and split into blocks of a few dimensions.  Two
vectors within a distance must, in at least one block, be within that block's
share of the squared distance.  So each block is joined by range on its own,
and what any block finds is verified on the whole vectors.  A pair found in
several blocks counts in the first of them only; so no task needs to know
another's finds, and only counts and connecting links leave it, never all pairs.

The share bounds every coordinate of a block as well.  The more vectors the labels have,
the more coordinates divide a block into cells, so that a smaller part of all pairs is compared.
"""

from __future__ import annotations

from functools import cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfeed.llm.text import batched, keeps_all_columns, row_key
from jobfeed.operators.graph import connected_components
from jobfeed.session import Scratch

COSINE = 0.98
BLOCKS = 8
#: Vectors of one cell that a task compares at once; larger cells are split into parts that meet in pairs.
PART = 2000
#: Coordinates of a block that its cells may follow.  Each one leaves about 0.64 of the pairs and makes 1.5 times the rows.
MOST_COORDINATES = 5
#: Pairs verified at once.
PAIRS = 50_000
#: Room for rounding in the tests that come before the exact one.
SLACK = 1e-9
_ADDED = ("n_links", "component_id")


@cache
def rotation(size: int) -> np.ndarray:
    """A random rotation, which spreads the distance of any two vectors over all blocks."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def block_starts(size: int) -> np.ndarray:
    """Where each block begins."""
    return np.unique(np.arange(BLOCKS) * size // BLOCKS)


def budgets(size: int, cosine: float) -> np.ndarray:
    """Each block's part of the squared distance between unit vectors, in proportion to its dimensions."""
    return np.diff([*block_starts(size), size]) / size * (2 - 2 * cosine) + SLACK


def coordinates_for(mates: float) -> int:
    """How many coordinates of a block its cells follow, where a vector shares its label with so many on average."""
    return int(min(MOST_COORDINATES, 1 + np.log(max(mates / PART, 1)) // np.log(1.5 / 0.64)))


def _homes(x: np.ndarray, first: int, end: int, reach: float, coordinates: int) -> np.ndarray:
    """Where vectors are on the leading coordinates of a block, in cells twice as wide as linked vectors can be apart."""
    return x[..., first : min(first + coordinates, end)] / (2 * reach)


def _cell(home: np.ndarray) -> np.ndarray:
    """One number for a cell, of 12 bits for each coordinate; neighbouring cells have different ones."""
    return ((home & 0xFFF) << (12 * np.arange(home.shape[-1]))).sum(-1)


def _cells(x: np.ndarray, cosine: float, coordinates: int) -> tuple[list[int], list[int]]:
    """(blocks, cells): for each block the cell of a vector, and those above it that a linked vector may be in."""
    starts = [*block_starts(len(x)), len(x)]
    blocks, cells = [], []
    for block, reach in enumerate(np.sqrt(budgets(len(x), cosine))):
        at = _homes(x, starts[block], starts[block + 1], reach, coordinates)
        home = np.floor(at).astype(np.int64)
        steps = product(*[(0, 1) if up else (0,) for up in at - home >= 0.5])
        found = _cell(home + np.array(list(steps)))
        blocks += [block] * len(found)
        cells += found.tolist()
    return blocks, cells


def _rotate(vectors: pd.Series, cosine: float, coordinates: int) -> pd.DataFrame:
    """Unit vectors after rotation, and the cells of each block that they are in or near."""
    rows = []
    for vector in vectors:
        x = np.asarray(vector if vector is not None else [], float)
        largest = np.abs(x).max(initial=0)
        if not np.isfinite(x).all() or not largest:
            rows.append((None, None, None, None))
            continue
        x = x / largest
        x = np.einsum("i,ij->j", x / np.sqrt((x * x).sum()), rotation(len(x)))
        rows.append((len(x), x.tobytes(), *_cells(x, cosine, coordinates)))
    return pd.DataFrame(rows, columns=["size", "unit", "blocks", "cells"], index=vectors.index).astype({"size": "Int32"})


def _links(cell: pd.DataFrame, cosine: float, coordinates: int) -> pd.DataFrame:
    """Of one cell: how many vectors each vector is linked with, and links (a, b) that connect the linked ones."""
    block, size, low, high, here = (cell[c].iat[0] for c in ("block", "size", "low", "high", "cell"))
    x = np.frombuffer(b"".join(cell["unit"])).reshape(len(cell), size)
    node, copies, part = (cell[c].to_numpy() for c in ("node", "copies", "part"))
    starts, budget = block_starts(size), budgets(size, cosine)
    end = [*starts, size][block + 1]
    near = x[:, starts[block] : end]
    home = np.floor(_homes(x, starts[block], end, np.sqrt(budget[block]), coordinates)).astype(np.int64)
    length = (near * near).sum(1)
    counts, label = np.zeros(len(x), np.int64), np.arange(len(x))
    rows, columns = np.flatnonzero(part == low), np.flatnonzero(part == high)
    found = []
    for at in range(0, len(rows), 256):
        some = rows[at : at + 256]
        apart = length[some, None] + length[columns] - 2 * near[some] @ near[columns].T
        i, j = np.nonzero(apart <= budget[block] + SLACK)
        i, j = some[i], columns[j]
        # Two vectors may meet in several cells; the pair belongs to the uppermost on every coordinate.
        keep = (_cell(np.maximum(home[i], home[j])) == here) & ((i < j) if low == high else True)
        i, j = i[keep], j[keep]
        for k in range(0, len(i), PAIRS):
            a, b = i[k : k + PAIRS], j[k : k + PAIRS]
            linked = np.einsum("ij,ij->i", x[a], x[b]) >= cosine
            a, b = a[linked], b[linked]
            first = (np.add.reduceat((x[a] - x[b]) ** 2, starts, axis=1) <= budget).argmax(1) == block
            found.append((a[first], b[first]))
    if found:
        a, b = (np.concatenate(side) for side in zip(*found))
        np.add.at(counts, a, copies[b])
        np.add.at(counts, b, copies[a])
        while (label[a] != label[b]).any():
            least = np.minimum(label[a], label[b])
            np.minimum.at(label, a, least)
            np.minimum.at(label, b, least)
            label = label[label]
    some = np.flatnonzero(counts)
    return pd.DataFrame({"a": node[some], "b": node[label[some]], "n": counts[some]})


@keeps_all_columns
def link_vectors(
    vectors: DataFrame,
    vector: str = "embedding",
    label: str = "label",
    key: str = "vec_id",
    cosine: float = COSINE,
    scratch: Scratch | None = None,
) -> DataFrame:
    """``vectors`` with ``n_links``, the other rows that each is linked with, and ``component_id``.

    Rows are linked when their labels are equal and not null and the cosine of their
    vectors, in double precision, is at least ``cosine``, which must be above 0.
    ``component_id`` is the least ``key`` that a chain of links reaches, the row itself included.

    A vector that is null, empty or zero, or that holds a null or a value that is not finite, is
    linked with nothing, and so are vectors of different lengths.  Repeated
    rows are linked with each other.  Columns of ``vectors`` with these two names are replaced.
    """
    scratch = scratch or Scratch(vectors.sparkSession)
    # The key of a row skips nulls within a vector, so unusable vectors get none.
    usable = F.col(label).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, F.isnull)
    given = vectors.drop(*_ADDED).withColumn("_node", F.when(usable, row_key(label, vector)))

    # Equal vectors are compared once, with their number.
    distinct = scratch.keep(
        given.where("_node is not null")
        .groupBy("_node")
        .agg(F.first(label).alias("label"), F.first(vector).alias("vector"), F.count(F.lit(1)).alias("copies"))
    )
    n = F.col("count").cast("double")
    mates = distinct.groupBy("label").count().agg(F.sum(n * n) / F.sum(n)).first()[0]
    coordinates = coordinates_for(mates or 0)

    def rotate(values: pd.Series) -> pd.DataFrame:
        return _rotate(values, cosine, coordinates)

    def links(cell: pd.DataFrame) -> pd.DataFrame:
        return _links(cell, cosine, coordinates)

    rotated = batched(rotate, "size int, unit binary, blocks array<int>, cells array<long>")
    nodes = scratch.keep(
        distinct.select(F.col("_node").alias("node"), "label", "copies", rotated("vector").alias("r"))
        .select("node", "label", "copies", "r.*")
        .where("size is not null")
    )
    places = nodes.select(
        "node", "label", "copies", "size", "unit", F.inline(F.arrays_zip("blocks", "cells")).alias("block", "cell")
    )
    cell = ["label", "size", "block", "cell"]
    parts = scratch.keep(places.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")))
    meeting = (
        places.join(parts, cell)
        .withColumn("part", F.pmod("node", "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
    )
    found = scratch.keep(meeting.groupBy(*cell, "low", "high").applyInPandas(links, "a long, b long, n long"))
    components = connected_components(found.select("a", "b"), scratch)
    totals = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    known = scratch.keep(
        nodes.select("node", "copies")
        .join(totals, "node", "left")
        .join(components.withColumnRenamed("vertex", "node"), "node", "left")
        .select(
            F.col("node").alias("_node"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("_component"),
        )
    )
    placed = given.join(known, "_node", "left")
    least = placed.where("_component is not null").groupBy("_component").agg(F.min(key).alias("_least"))
    return (
        placed.join(least, "_component", "left")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)).cast("long"))
        .withColumn("component_id", F.coalesce("_least", key))
        .select(*[F.col(f"`{c}`") for c in vectors.columns if c not in _ADDED], *_ADDED)
    )
