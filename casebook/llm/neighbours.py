"""Nearest neighbours by cosine: random projections in a kd-tree, verified until more are unlikely to help.

The upper part of the tree cuts all points into cells, which tasks search on
their own.  Its splits come from a bounded sample; every point is indexed.  A
query is first put to the cell that it lies in.  What it finds there decides
which other cells it has to visit.
"""

from __future__ import annotations

from math import exp, inf

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.sources.sinks import stored

#: Projected dimensions; an even number keeps the chi-square distribution a short sum.
PROJECTED = 8
LEAF_POINTS = 64
#: Vectors in one cell, more or less, and queries that one task puts to it.
CELL_POINTS = 10_000
CELL_QUERIES = 5_000
#: Vectors that the cells are fitted to.
SAMPLE = 20_000
#: Decimal places to which the components of two unit vectors agree if they count as one direction.
SAME_DIRECTION = 12
SEED = 11


def chi_square(x: float, degrees: int = PROJECTED) -> float:
    """The chi-square distribution function for an even number of degrees of freedom."""
    term = total = 1.0
    for i in range(1, degrees // 2):
        term *= x / 2 / i
        total += term
    return 1 - exp(-x / 2) * total if x < 1400 else 1.0


def directions(length: int) -> np.ndarray:
    """The random directions that vectors of this length are projected to; always the same ones."""
    return np.random.default_rng(SEED).normal(size=(length, PROJECTED))


class Cells:
    """Boxes that cut the projected space, with about as many sampled points each."""

    def __init__(self, units: np.ndarray, count: int):
        self._directions = directions(units.shape[1])
        self._low, self._high = [], []
        self._split(units @ self._directions, count, np.full(PROJECTED, -inf), np.full(PROJECTED, inf))
        self._low, self._high = np.array(self._low), np.array(self._high)

    def _split(self, points: np.ndarray, count: int, low: np.ndarray, high: np.ndarray) -> None:
        axis = int(np.ptp(points, axis=0).argmax()) if len(points) else 0
        cut = float(np.median(points[:, axis])) if len(points) else 0.0
        below = points[:, axis] < cut
        if count <= 1 or not below.any():
            self._low.append(low)
            self._high.append(high)
            return
        left_high, right_low = high.copy(), low.copy()
        left_high[axis] = right_low[axis] = cut
        self._split(points[below], (count + 1) // 2, low, left_high)
        self._split(points[~below], count // 2, right_low, high)

    def home(self, unit: np.ndarray) -> int:
        """The cell in which a vector lies."""
        point = unit @ self._directions
        return int(np.flatnonzero(((self._low <= point) & (point < self._high)).all(axis=1))[0])

    def open(self, unit: np.ndarray, farthest: float, certainty: float) -> list[int]:
        """The other cells that can, but for ``certainty``, hold a vector nearer than the squared distance ``farthest``."""
        point = unit @ self._directions
        outside = np.maximum(0, np.maximum(self._low - point, point - self._high))
        distance = (outside**2).sum(axis=1)
        home = self.home(unit)
        return [i for i, d in enumerate(distance) if i != home and chi_square(d / max(farthest, 1e-12)) < certainty]


class ProjectedTree:
    """Unit vectors, ordered by the leaves of a kd-tree over their projections; equally near ones by ``first_ids``."""

    def __init__(self, units: np.ndarray, first_ids: np.ndarray):
        self._directions = directions(units.shape[1])
        projected = units @ self._directions
        self.leaves = _leaves(projected, np.arange(len(units)))
        self._low = np.stack([projected[leaf].min(axis=0) for leaf in self.leaves])
        self._high = np.stack([projected[leaf].max(axis=0) for leaf in self.leaves])
        self._units = [units[leaf] for leaf in self.leaves]
        self._ids = first_ids

    def nearest(self, unit: np.ndarray, k: int, certainty: float, farthest: float = inf) -> np.ndarray:
        """Positions of the ``k`` nearest vectors found, nearer than the squared distance ``farthest`` if they can be.

        Leaves are verified in the order of their projected distance.  For a
        vector at distance d, the squared projected distance over d squared
        follows a chi-square distribution.  The search stops once a vector
        nearer than the k-th one would, with ``certainty``, have been projected
        nearer than every leaf that is left.
        """
        point = unit @ self._directions
        outside = np.maximum(0, np.maximum(self._low - point, point - self._high))
        distance = (outside**2).sum(axis=1)
        positions, cosines = np.empty(0, np.int64), np.empty(0)
        for leaf in np.argsort(distance, kind="stable"):
            kth = max(min(farthest, 2 - 2 * cosines[-1] if len(cosines) == k else inf), 1e-12)
            if chi_square(distance[leaf] / kth) >= certainty:
                break
            found = self._units[leaf] @ unit
            near = found >= (cosines[-1] if len(cosines) == k else -inf)
            if near.any():
                positions = np.concatenate([positions, self.leaves[leaf][near]])
                cosines = np.concatenate([cosines, found[near]])
                best = np.lexsort((self._ids[positions], -cosines))[:k]
                positions, cosines = positions[best], cosines[best]
        return positions


def _leaves(projected: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    if len(rows) <= LEAF_POINTS:
        return [rows]
    values = projected[rows]
    axis = int(np.ptp(values, axis=0).argmax())
    order = rows[np.argsort(values[:, axis], kind="stable")]
    half = len(order) // 2
    return _leaves(projected, order[:half]) + _leaves(projected, order[half:])


def usable(vector: Column) -> Column:
    """True for a vector that has a direction: not null or empty, all components finite, one at least not 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    k: int = 5,
    certainty: float = 0.99,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For the rows that ``queries`` marks, the ``k`` nearest other rows by cosine.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine in
    double precision), nearest first, ties to the smaller id.  Fewer than ``k``
    rows come back only if there are no more.  Rows without an id or a usable
    vector take no part, and vectors are only compared with ones as long.
    Repeated rows count once.

    Vectors of one direction are one point of the index, which keeps as many of
    their ids as a result can hold.
    """
    vector = F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0))
    rows = (
        vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
        .select(F.col(id_col).alias("id"), vector.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
        .distinct()
    )
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = F.transform("vector", lambda x: x / F.col("largest"))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.transform("scaled", lambda x: F.round(x / F.col("norm"), SAME_DIRECTION) + F.lit(0.0))
    turned = rows.withColumn("largest", largest).withColumn("scaled", scaled).withColumn("norm", norm).withColumn("unit", unit)
    first = F.row_number().over(Window.partitionBy("unit").orderBy("id"))
    points = stored(
        turned.select("id", "vector", "unit", first.alias("n"))
        .where(F.col("n") <= k + 1)
        .groupBy("unit")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.min_by("vector", "id").alias("vector")),
        "points",
    )
    asked = stored(turned.where("asks").select("id", "vector", "unit"), "queries")
    cells = _fit_cells(points)

    @F.pandas_udf("long")
    def home(units: pd.Series) -> pd.Series:
        return pd.Series([cells[len(u)].home(u) for u in units], dtype="int64")

    @F.pandas_udf("array<long>")
    def others(units: pd.Series, farthest: pd.Series) -> pd.Series:
        return pd.Series([cells[len(u)].open(u, far, certainty) for u, far in zip(units, farthest)])

    length = F.size("unit").alias("length")
    placed = stored(points.select(length, home("unit").alias("cell"), "ids", "vector"), "cells")
    here = asked.select(length, home("unit").alias("cell"), "id", "vector", F.lit(inf).alias("farthest"))
    found = stored(_visit(placed, here, k, certainty), "near")
    # without k results so far, the whole space is open
    reach = found.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") >= k, 2 - 2 * F.min("score")).alias("farthest")
    )
    left = asked.join(reach, "id", "left").withColumn("farthest", F.coalesce("farthest", F.lit(inf)))
    there = left.select(length, F.explode(others("unit", "farthest")).alias("cell"), "id", "vector", "farthest")
    every = found.union(_visit(placed, stored(there, "visits"), k, certainty))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _fit_cells(points: DataFrame) -> dict[int, Cells]:
    """Cells for each length of vectors, fitted to ``SAMPLE`` of them at most in all."""
    counts = {row["length"]: row["count"] for row in points.groupBy(F.size("unit").alias("length")).count().collect()}
    share = min(1.0, SAMPLE / max(sum(counts.values()), 1))
    sampled = points.where(F.pmod(F.xxhash64("unit"), F.lit(1_000_000)) < share * 1_000_000).select("unit").limit(SAMPLE).toPandas()["unit"]
    return {
        length: Cells(np.array([u for u in sampled if len(u) == length]).reshape(-1, length), count // CELL_POINTS + 1)
        for length, count in counts.items()
    }


def _visit(placed: DataFrame, asked: DataFrame, k: int, certainty: float) -> DataFrame:
    """Put queries to the points of their ``cell``; a cell with many queries is searched by several tasks."""
    keys = ["length", "cell"]
    groups = stored(asked.groupBy(*keys).agg(F.floor(F.count("*") / CELL_QUERIES).alias("last")), "groups")
    asked = asked.join(groups, keys).withColumn("part", F.pmod(F.xxhash64("id"), F.col("last") + 1)).drop("last")
    points = placed.join(groups, keys).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).drop("last")

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return _search(points, asked, k, certainty)

    return points.groupBy(*keys, "part").cogroup(asked.groupBy(*keys, "part")).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )


def _search(points: pd.DataFrame, asked: pd.DataFrame, k: int, certainty: float) -> pd.DataFrame:
    rows: list[tuple[int, int, float]] = []
    if len(points) and len(asked):
        vectors = np.stack(points["vector"].to_numpy())
        norms = np.sqrt((vectors**2).sum(axis=1))
        ids = points["ids"].to_numpy()
        tree = ProjectedTree(vectors / norms[:, None], np.array([own[0] for own in ids]))
        for query, vector, farthest in zip(asked["id"], asked["vector"], asked["farthest"]):
            norm = np.sqrt((vector**2).sum())
            near = tree.nearest(vector / norm, k + 1, certainty, farthest)
            scores = (vectors[near] * vector).sum(axis=1) / (norms[near] * norm)
            found = [(-score, other) for at, score in zip(near, scores) for other in ids[at] if other != query]
            rows += [(query, other, -score) for score, other in sorted(found)[:k]]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])
