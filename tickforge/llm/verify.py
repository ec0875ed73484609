"""Exact similarity checks for candidate pairs of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.shingles import close, jaccard, sketch_matrix, slices
from tickforge.llm.store import saved

SLICE = 2_000_000


def similar_pairs(pairs: DataFrame, sketches: DataFrame, texts: Callable[[DataFrame], DataFrame],
                  shingled: Callable, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole texts have a Jaccard similarity of ``percent`` / 100 or more.

    ``sketches`` (``id``, ``sketch``) rule out most false candidates;
    ``texts`` reads whole texts (``id``, ``text``) for a table of ids, and
    ``shingled`` turns a text column into sets.  The final comparison is in whole numbers, so pairs on the limit
    count.  Each pair is judged alone: a text with very many partners is a
    skewed join key, which adaptive execution splits.
    """
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keep = close(sketch_matrix(batch.column("left")), sketch_matrix(batch.column("right")), percent)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "left", SLICE):
                for piece in slices(part, "right", SLICE):
                    names = piece.column("a").to_numpy(), piece.column("b").to_numpy()
                    same, union = jaccard(piece.column("left"), piece.column("right"), names, shingled)
                    keep = pa.array((same > 0) & (100 * same >= percent * union))
                    yield piece.select(["a", "b"]).filter(keep)

    pairs = pairs.select("a", "b")
    if pairs.isEmpty():
        return pairs
    near = saved(_attached(pairs, sketches, "sketch").mapInArrow(possible, "a long, b long"))
    if near.isEmpty():  # no text needs to be read
        return near
    wanted = near.select(F.col("a").alias("id")).union(near.select("b")).distinct()
    return saved(_attached(near, saved(texts(wanted)), "text").mapInArrow(judged, "a long, b long"))


def _attached(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    left = table.select(F.col("id").alias("a"), F.col(column).alias("left"))
    right = table.select(F.col("id").alias("b"), F.col(column).alias("right"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right")
