"""Exact search for the largest inner products with M-trees.

Vectors are dealt out to trees, and every query visits every tree. A tree's pages hold metric
nodes with a covering radius and their distance to the parent. Since ``q.x <= q.c + |q| r`` for
every x within r of c, a page opens only while it could still hold one of the best; the stored
parent distances often show that without computing ``q.c`` at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors of a page, of a tree, and queries searched together.
PAGE, TREE, QUERIES = 512, 8192, 4096


class MTree:
    """Pages of vectors under routing nodes; each node covers its subtree within a radius."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.exact = self.vectors.astype(np.float64)
        self.children: list[np.ndarray] = []
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.leaf: list[bool] = []
        self.spread: list[np.ndarray] = []
        self.root = self._build(np.arange(len(ids)))
        self.centres_of, self.radii_of = np.array(self.centres), np.array(self.radii)
        self.pages = {node: self.exact[rows] for node, rows in enumerate(self.children) if self.leaf[node]}
        self.largest = float(np.abs(self.exact).max(initial=0.0))

    def _build(self, rows: np.ndarray) -> int:
        points = self.exact[rows]
        centre = points.mean(axis=0) if len(rows) else np.zeros(self.exact.shape[1])
        away = np.sqrt(((points - centre) ** 2).sum(axis=1))
        leaf = len(rows) <= PAGE or not away.any()
        node = len(self.leaf)
        self.leaf.append(leaf)
        self.centres.append(centre)
        self.radii.append(float(away.max(initial=0.0)))
        self.children.append(rows)
        self.spread.append(away)
        if not leaf:
            parts = [rows[part] for part in _split(points, min(PAGE, -(-2 * len(rows) // PAGE))) if len(part)]
            self.children[node] = below = np.array([self._build(part) for part in parts])
            self.spread[node] = np.array([np.sqrt(((self.centres[k] - centre) ** 2).sum()) for k in below])
        return node

    def search(self, query: np.ndarray, own: int, k: int, floor: float) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) of all vectors but ``own`` that reach ``floor``."""
        exact = query.astype(np.float64)
        norm = float(np.sqrt(exact @ exact)) * (1 + 1e-9)
        slack = 1e-9 * (norm + 1) * (self.largest + 1) * len(query)
        near = float(exact @ self.centres[self.root])
        todo = [(-(near + norm * self.radii[self.root]), self.root, near)]
        best: list[tuple[int, int]] = []
        while todo and -todo[0][0] + slack >= floor:
            _, node, near = heappop(todo)
            below = self.children[node]
            # What the parent's score and the distance to it allow, before any new score.
            reach = near + norm * self.spread[node] + slack
            if self.leaf[node]:
                if not (reach >= floor).any():
                    continue
                # Sums below 2 ** 53 are exact in floating point, which is much faster.
                small = self.largest * float(np.abs(exact).max(initial=0.0)) * len(query) < 1 << 53
                scores = (self.pages[node] @ exact).astype(np.int64) if small else self.vectors[below] @ query
                for i in np.flatnonzero(scores >= floor):
                    if self.ids[below[i]] != own:
                        best.append((-int(scores[i]), int(self.ids[below[i]])))
                if len(best) >= k:
                    best = sorted(best)[:k]
                    floor = max(floor, -best[-1][0])
                continue
            radii = norm * self.radii_of[below]
            open_ = reach + radii >= floor
            below, radii = below[open_], radii[open_]
            scores = self.centres_of[below] @ exact
            for i in np.flatnonzero(scores + radii + slack >= floor).tolist():
                heappush(todo, (-float(scores[i] + radii[i]), int(below[i]), float(scores[i])))
        return [(-score, i) for score, i in sorted(best)[:k]]


def _split(points: np.ndarray, parts: int) -> list[np.ndarray]:
    """Rows by nearest centre, after a few rounds of k-means from evenly spaced rows."""
    centres = points[np.linspace(0, len(points) - 1, parts).astype(int)]
    for _ in range(4):
        nearest = ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        used = np.unique(nearest)
        if len(used) == 1:
            return [x for x in np.array_split(np.arange(len(points)), 2)]
        centres = np.array([points[nearest == c].mean(axis=0) for c in used])
    nearest = ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    out = [np.flatnonzero(nearest == c) for c in range(len(centres))]
    return out if max(map(len, out)) < len(points) else [x for x in np.array_split(np.arange(len(points)), 2)]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, values.reshape(len(ids), -1) if len(ids) else np.zeros((0, 0), np.int64)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, ties to smaller ids.

    Both tables have ``vec_id`` and integer ``vector``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``. A query meets every vector of its length but those with its own
    id, in blocks; fewer than ``k`` vectors give fewer rows. Null vectors take no part, repeated
    ids count as often as they occur, and other columns are ignored.
    """
    def plain(df: DataFrame) -> DataFrame:
        return df.where("vec_id is not null and vector is not null").select("vec_id", "vector", F.size("vector").alias("length"))

    vectors, queries = plain(vectors), plain(queries)
    trees, blocks = (max(1, -(-df.count() // most)) for df, most in ((vectors, TREE), (queries, QUERIES)))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own), every)

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, int]] = []
        if left.num_rows and right.num_rows:
            tree = MTree(*_matrix(left))
            for own, query in zip(*_matrix(right)):
                rows += [(int(own), i, score) for score, i in tree.search(query, int(own), k, -np.inf)]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    keys = ["tree", "block", "length"]
    found = (dealt(vectors, "tree", trees, "block", blocks).repartition(trees * blocks, *keys).groupBy(*keys)
             .cogroup(dealt(queries, "block", blocks, "tree", trees).repartition(trees * blocks, *keys).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
