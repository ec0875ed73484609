"""Near-duplicate documents by a chosen-path similarity join over minwise values."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.buckets import linked_groups, shared_buckets
from tickforge.llm.shingles import minwise, mixed, set_keys, sketch_matrix, slices, word_shingles
from tickforge.llm.store import saved

VALUES = 128
TREES = 12
DEPTH = 3
BELOW = 4


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, trees: int = TREES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    A document's set holds its distinct shingles of ``words`` words (A-Z in
    lower case).  Documents are linked when intersection / union is at least
    ``percent`` / 100; ``component_id`` is the smallest id that links reach, and
    ``kept`` marks that document.

    Documents with equal sets count once.  In each of ``trees`` independent
    trees a document walks from the root along minwise values that the node
    chooses: one value, or two with chance 1/4, so that a pair at the limit
    keeps one common path on average while others part.  Documents that meet in
    a node are candidates; small nodes are compared exhaustively.  Twelve trees
    miss about 3 in 100,000 pairs at the limit.  Larger nodes branch again, along
    four values each, so that a pair at the limit parts in 1 of 600 nodes and
    the share of missed pairs stays the same at any depth.  Nodes whose members
    are too alike for that are compared exhaustively, however large.  Every link
    is confirmed on the whole texts.

    Null or empty texts have no shingles and are linked with nothing.  A
    document without an id is linked with nothing, has no component and is
    kept.  Rows that repeat an id follow their own text.  Other columns are
    ignored.
    """
    rows = docs.select("doc_id", "text")
    sets = saved(rows.mapInArrow(partial(_sketched, words=words),
                                 "doc_id long, n_shingles long, k1 long, k2 long, sketch binary"))
    one = saved(sets.where("n_shingles > 0 and doc_id is not null").groupBy("k1", "k2").agg(
        F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")))
    members = one.select("id", "sketch").mapInArrow(partial(_planted, trees=trees), "bucket long, id long")
    shared = shared_buckets(members)
    met = saved(shared.select("id").distinct())  # most documents meet no other; only these are read again, step by step
    texts = saved(rows.select(F.col("doc_id").alias("id"), "text").join(met, "id"))
    sketches = saved(one.select("id", "sketch").join(met, "id"))
    groups = linked_groups(shared, sketches, lambda ids: texts.join(ids, "id"), partial(word_shingles, size=words), percent, _branched)
    named = one.select("k1", "k2", "id").join(groups, "id", "left").select(
        "k1", "k2", F.coalesce("component", "id").alias("component_id"))
    found = sets.drop("sketch").join(named, ["k1", "k2"], "left")
    own = F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).otherwise(
        F.col("doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _sketched(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            value, bounds = word_shingles(part.column("text"), words)
            first, second = set_keys(value, bounds)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds)), pa.array(first), pa.array(second),
                 pa.array([x.tobytes() for x in minwise(value, bounds, VALUES)], pa.binary())],
                ["doc_id", "n_shingles", "k1", "k2", "sketch"])


def _chosen(node: np.ndarray, row: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Children of each (node, row): the node's own hash chooses one or two places of the sketch to branch on."""
    draw = mixed(node)
    place = (draw >> np.uint64(8)) % np.uint64(VALUES)
    other = (place + np.uint64(1) + (draw >> np.uint64(24)) % np.uint64(VALUES - 1)) % np.uint64(VALUES)
    two = draw % np.uint64(4) == 0
    node, row = np.concatenate([node, node[two]]), np.concatenate([row, row[two]])
    return _child(node, row, np.concatenate([place, other[two]]), sketch), row


def _child(node: np.ndarray, row: np.ndarray, place: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    value = sketch[row, place.astype(np.int64)].astype(np.uint64)
    return mixed(node * np.uint64(0x9E3779B97F4A7C15) + mixed(value + (place << np.uint64(32)) + np.uint64(1)))


def _planted(batches: Iterator[pa.RecordBatch], trees: int) -> Iterator[pa.RecordBatch]:
    """The nodes at the first common depth of all trees."""
    for batch in batches:
        sketch, ids = sketch_matrix(batch.column("sketch")), batch.column("id").to_numpy()
        row = np.tile(np.arange(len(ids)), trees)
        node = np.repeat(mixed(np.arange(1, trees + 1).astype(np.uint64)), len(ids))
        for _ in range(DEPTH):
            node, row = _chosen(node, row, sketch)
        yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(ids[row])], ["bucket", "id"])


def _branched(members: DataFrame) -> DataFrame:
    """One level further down for the members of nodes that are still large, along ``BELOW`` different values."""
    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sketch = batch.column("id"), sketch_matrix(batch.column("sketch"))
            node = batch.column("bucket").to_numpy().view(np.uint64)
            draw = mixed(node)
            first, step = draw >> np.uint64(8), (draw >> np.uint64(24)) | np.uint64(1)
            for k in range(BELOW if len(ids) else 0):
                child = _child(node, np.arange(len(ids)), (first + np.uint64(k) * step) % np.uint64(VALUES), sketch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("bucket"), pa.array(child.view(np.int64)), ids], ["bucket", "child", "id"])

    return members.mapInArrow(below, "bucket long, child long, id long")
