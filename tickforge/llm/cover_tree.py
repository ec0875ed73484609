"""Near-duplicate vectors by dual traversal of cover trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.components import connected_components
from tickforge.llm.store import saved

BLOCK = 4096
LEAF = 256
HEADS = 64
SLACK = 1e-6


def near_vectors(vectors: DataFrame, cosine: float = 0.93, block: int = BLOCK) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal ``label`` are linked if their cosine is at least
    ``cosine``.  ``component_id`` is the smallest id that links reach, and
    ``kept`` marks that vector.

    Each label's vectors are dealt into blocks of about ``block``; every pair of
    blocks is one piece of work, for which both get a cover tree: nested levels
    whose radii halve.  Two nodes are dropped together if their centres are too
    far apart for any link, and linked together if all their members must be
    near.  A task returns a count per vector and a spanning forest, never the
    pairs, so a group of thousands of copies costs as many rows as it has
    members.  All links are found, with double precision.

    Null and zero vectors, those with null, infinite or NaN components, and rows
    with a null label or id are linked with nothing.  Vectors of different
    length aren't linked either.  Rows that repeat an id count as links of it.
    """
    v = F.col("embedding")
    sound = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        v, lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.where(sound).select("vec_id", F.struct("label", F.size(v)).alias("kind"), v.cast("array<double>").alias(
        "embedding"))
    blocks = F.ceil(F.col("n") / block).cast("int")
    placed = rows.join(rows.groupBy("kind").agg(F.count("*").alias("n")), "kind").withColumn(
        "own", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        F.xxhash64("kind", F.least("own", "other"), F.greatest("own", "other")).alias("work"),
        (F.col("own") > F.col("other")).alias("second"), (F.col("own") == F.col("other")).alias("alone"),
        "vec_id", "embedding")
    found = saved(met.groupBy("work").applyInArrow(lambda work: _linked(work, cosine), "vec_id long, n long, root long"))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return vectors.select("vec_id").join(counts, "vec_id", "left").join(
        groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
            "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
            F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(True)).alias("kept"))


@dataclass
class Node:
    """Points within ``radius`` of the first of them."""

    points: np.ndarray
    radius: float
    parts: list[Node] | None = None

    @property
    def small(self) -> bool:
        """Whether to compare the points one by one: they are few, or all in one place."""
        return len(self.points) <= LEAF or self.radius <= SLACK

    def children(self, x: np.ndarray) -> list[Node]:
        """The next level: centres more than half the radius apart, each with the points near it."""
        if self.parts is None:
            self.parts, rest = [], self.points
            while len(rest):
                far = distances(x, rest, rest[:HEADS])
                near = far <= self.radius / 2
                centres: list[int] = []
                for k in range(near.shape[1]):  # in order, as a point near an earlier centre is none itself
                    if not near[k, centres].any():
                        near[k, k] = True
                        centres.append(k)
                near, far = near[:, centres], far[:, centres]
                owner = np.where(near.any(1), near.argmax(1), -1)
                order = np.argsort(owner, kind="stable")
                cuts = np.searchsorted(owner[order], np.arange(len(centres) + 1))
                for k, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
                    self.parts.append(Node(rest[order[a:b]], float(far[order[a:b], k].max())))
                rest = rest[owner < 0]
        return self.parts


def distances(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors, right to about 1e-7."""
    return np.sqrt(np.maximum(2 - 2 * (x[a] @ x[b].T), 0))


def tree(x: np.ndarray, points: np.ndarray) -> Node:
    return Node(points, float(distances(x, points, points[:1]).max()))


class Links:
    """Counts of links per point and the groups they form."""

    def __init__(self, x: np.ndarray, cosine: float):
        self.x, self.cosine, self.reach = x, cosine, max(2 - 2 * cosine, 0) ** 0.5
        self.count, self.parent = np.zeros(len(x), np.int64), list(range(len(x)))

    def root(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = k = self.parent[self.parent[k]]
        return k

    def join(self, points: np.ndarray) -> None:
        roots = {self.root(k) for k in points.tolist()}
        least = min(roots)
        for k in roots:
            self.parent[k] = least

    def traverse(self, a: Node, b: Node) -> None:
        """Find all links between two nodes, or within one."""
        work = [(a, b)]
        while work:
            a, b = work.pop()
            apart = float(distances(self.x, a.points[:1], b.points[:1])[0, 0])
            if apart + a.radius + b.radius < self.reach - SLACK:
                self.count[a.points] += len(b.points) - (a is b)
                if a is not b:
                    self.count[b.points] += len(a.points)
                self.join(np.concatenate([a.points, b.points]))
            elif a.small and b.small:
                self.compare(a.points, b.points)
            else:
                work.extend(self.near_parts(a, b))

    def near_parts(self, a: Node, b: Node) -> Iterator[tuple[Node, Node]]:
        """Pairs of child nodes that links may connect; those of two small nodes are compared at once."""
        mine, theirs = ([n] if n.small else n.children(self.x) for n in (a, b))
        centres = np.array([n.points[0] for n in theirs])
        radii, small = np.array([n.radius for n in theirs]), np.array([n.small for n in theirs])
        for low in range(0, len(mine), HEADS):
            some = mine[low: low + HEADS]
            near = distances(self.x, np.array([n.points[0] for n in some]), centres) <= (
                np.array([n.radius for n in some])[:, None] + radii + self.reach + SLACK)
            if a is b:  # each pair once
                near &= np.arange(len(theirs)) >= np.arange(low, low + len(some))[:, None]
                for k, n in enumerate(some):
                    near[k, low + k] = False
                    if len(n.points) > 1:
                        yield n, n
            few = np.array([n.small for n in some])
            for k, other in np.argwhere(near & ~(few[:, None] & small)).tolist():
                yield some[k], theirs[other]
            near &= few[:, None] & small
            for k in np.flatnonzero(near.any(1)).tolist():
                self.compare(some[k].points, np.concatenate([theirs[q].points for q in np.flatnonzero(near[k]).tolist()]))

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Compare all points of ``a`` with all of ``b``, which is the same array or shares no point with it."""
        for low in range(0, len(a), LEAF):
            some = a[low: low + LEAF]
            near = self.x[some] @ self.x[b].T >= self.cosine
            if a is b:
                near[np.arange(len(some)), np.arange(low, low + len(some))] = False
            else:
                self.count[b] += near.sum(0)
            self.count[some] += near.sum(1)
            while near.any():  # one group of linked points after the other
                rows, columns = np.zeros(len(near), bool), np.zeros(near.shape[1], bool)
                rows[np.flatnonzero(near.any(1))[0]] = True
                size = 0
                while size != (size := rows.sum() + columns.sum()):
                    columns |= near[rows].any(0)
                    rows |= near[:, columns].any(1)
                self.join(np.concatenate([some[rows], b[columns]]))
                near[rows] = False


def _linked(table: pa.Table, cosine: float) -> pa.Table:
    ids, second = table.column("vec_id").to_numpy(), table.column("second").to_numpy()
    x = table.column("embedding").combine_chunks()
    x = (x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x).flatten().to_numpy().reshape(len(ids), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    links = Links(x / np.linalg.norm(x, axis=1, keepdims=True), cosine)
    parts = [np.flatnonzero(second == k) for k in (False, True)]
    if table.column("alone")[0].as_py():
        whole = tree(links.x, np.arange(len(ids)))
        links.traverse(whole, whole)
    elif len(parts[0]) and len(parts[1]):
        links.traverse(*(tree(links.x, p) for p in parts))
    keep = np.flatnonzero(links.count)
    return pa.table({"vec_id": ids[keep], "n": links.count[keep], "root": ids[[links.root(k) for k in keep.tolist()]]
                     if len(keep) else ids[:0]})
