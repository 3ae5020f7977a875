"""Near-copies among embeddings: an exact metric range join within each label.

Vectors are compared by cosine, which on the unit sphere is a distance.  Each
one belongs to the cell of its nearest pivot.  By the triangle inequality a
partner of a vector in cell ``i`` is at most twice the range further from pivot
``i`` than from its own, so only such boundary vectors are copied to other cells,
and every cell is joined on its own.  Equal vectors are merged first; a cell
with more than ``block`` vectors is compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.operators.graph import connected_components
from shoplane.session import checkpoint

SLACK = 1e-6


def usable(vectors: DataFrame, vector: str, label: str, key: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` (doubles) of the vectors that can have links."""
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    zero = F.forall("vector", lambda x: x == 0)
    return rows.filter(F.col("label").isNotNull() & F.col("vector").isNotNull()).filter(~odd & ~zero)


def cells_of(points: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each unit vector's own cell, and which cells before it hold a copy because a partner may live there."""
    distance = np.sqrt(np.maximum(0, 2 - 2 * points @ pivots.T))
    home = distance.argmin(axis=1)
    nearest = distance[np.arange(len(points)), home]
    near = distance - nearest[:, None] <= 2 * reach + SLACK
    # The plane halfway between two pivots is at least as close as any partner beyond it.
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    near &= distance**2 - nearest[:, None] ** 2 <= 2 * reach * between + SLACK
    near &= np.arange(len(pivots)) < home[:, None]
    return home, near


def linked_pairs(left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Matrix of the pairs with cosine ``least`` or more."""
    norms = np.linalg.norm(left, axis=1)[:, None] * np.linalg.norm(right, axis=1)
    return left @ right.T / norms >= least


def spanning(adjacent: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what a symmetric matrix of links connects."""
    left, found = np.ones(len(adjacent), bool), []
    for start in np.flatnonzero(adjacent.any(axis=1)):
        open_ends = [start] if left[start] else []
        left[start] = False
        while open_ends:
            at = open_ends.pop()
            new = np.flatnonzero(adjacent[at] & left)
            left[new] = False
            found += [(at, other) for other in new]
            open_ends.extend(new)
    return found


def cell_links(
    points: np.ndarray, guest: np.ndarray, copies: np.ndarray, least: float, block: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both ends of links that connect the linked points of a cell, and how many vectors each point is linked with.

    Guests meet each other in a cell of their own, so only the residents, often a small part
    of the points, are compared with all.  With ``block``, points of one block are not compared.
    """
    residents = np.flatnonzero(~guest)
    adjacent = linked_pairs(points[residents], points, least)
    adjacent[np.arange(len(residents)), residents] = False
    if block is not None:
        adjacent &= block[residents][:, None] != block
    counts = copies[residents] @ adjacent
    counts[residents] = adjacent @ copies
    some = np.flatnonzero(counts)
    square = np.zeros((len(points), len(some)), bool)
    square[residents] = adjacent[:, some]
    square = square[some]
    ends = some[np.array(spanning(square | square.T), dtype=np.int64).reshape(-1, 2)]
    return ends[:, 0], ends[:, 1], counts


def link_vectors(
    vectors: DataFrame,
    least: float = 0.98,
    pivots: int = 16,
    block: int = 2048,
    vector: str = "embedding",
    label: str = "label",
    key: str = "vec_id",
) -> DataFrame:
    """Per row ``key``, ``n_links``, ``component_id`` and ``kept`` (the key is the smallest of its component).

    Vectors are linked if their labels and sizes are equal and their cosine is
    ``least`` or more.  Null, zero and non-finite vectors and those without a
    label are linked with nothing and kept.  Repeated rows count as one vector
    and give repeated results.  A row with a null key has no result of its own
    component (null) and is not kept.  Other columns are not read.
    """
    reach = math.sqrt(2 - 2 * least)
    good = usable(vectors, vector, label, key).distinct()
    merged = checkpoint(good.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    distinct = merged.withColumn("node", F.xxhash64("label", "vector")).withColumn("dim", F.size("vector"))
    chosen = distinct.orderBy("node").limit(pivots).select("vector").collect()
    by_size: dict[int, np.ndarray] = {}
    for size in {len(row.vector) for row in chosen}:
        same = np.array([row.vector for row in chosen if len(row.vector) == size])
        by_size[size] = np.unique(same / np.linalg.norm(same, axis=1)[:, None], axis=0)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby("dim"):
                points = np.stack(rows["vector"].to_numpy())
                known = by_size.get(size, np.eye(1, size))
                home, copied = cells_of(points / np.linalg.norm(points, axis=1)[:, None], known, reach)
                which, cell = np.nonzero(copied)
                yield rows.assign(cell=home, guest=False)
                yield rows.iloc[which].assign(cell=cell, guest=True)

    placed = checkpoint(
        distinct.select("node", "copies", "label", "dim", "vector").mapInPandas(
            place, f"node long, copies long, label {vectors.schema[label].dataType.simpleString()}, dim int, vector array<double>, cell int, guest boolean"
        )
    )
    cell = ["label", "dim", "cell"]
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod("node", "blocks").cast("int")
    paired = placed.join(blocks, cell).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        several = group["a"].iloc[0] != group["b"].iloc[0]
        points, node = np.stack(group["vector"].to_numpy()), group["node"].to_numpy()
        first, second, counts = cell_links(
            points, group["guest"].to_numpy(), group["copies"].to_numpy(), least, group["own"].to_numpy() if several else None
        )
        some = np.flatnonzero(counts)
        return pd.concat([
            pd.DataFrame({"src": node[some], "dst": node[some], "n": counts[some]}),
            pd.DataFrame({"src": node[first], "dst": node[second], "n": 0}),
        ])

    found = checkpoint(paired.groupBy(*cell, "a", "b").applyInPandas(compare, "src long, dst long, n long"))
    counts = found.groupBy(F.col("src").alias("node")).agg(F.sum("n").alias("n"))
    labels = connected_components(found.filter(F.col("src") != F.col("dst")).select("src", "dst"))
    grouped = distinct.select("node", "first", "copies", "label", "vector").join(counts, "node", "left")
    grouped = grouped.join(labels.select("node", F.col("label").alias("group")), "node", "left").withColumn("group", F.coalesce("group", "node"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component"))
    named = grouped.join(smallest, "group").select("label", "vector", "component", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    result = rows.join(named, ["label", "vector"], "left").select(
        F.col("id").alias(key),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    return result.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))
