"""Fuzzy line deduplication: of all lines that are alike, wherever they stand, one stays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.buckets import linked_groups, shared_buckets
from tickforge.llm.shingles import (
    distinct, minwise, mixed, powers, prefix_sums, range_hash, slices, text_bytes)
from tickforge.llm.store import saved

CHARS = 8
BANDS = 10
ROWS = 4
SLICE = 500_000


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """All rows and columns of ``docs``, with ``text`` reduced to lines that no earlier line resembles.

    Lines are alike if the Jaccard similarity of their sets of eight-byte
    shingles is at least ``percent`` / 100, or if a chain of such pairs connects
    them.  Of each group the first line stays, by ``doc_id`` and place.

    Equal lines, known by a 64-bit hash, count once.  Ten bands of four minwise
    values find 99.5% of the pairs at the limit and more above it; the whole
    lines confirm each.  Blank lines always stay.  A line shorter than a
    shingle is like equal lines only.  Null texts stay null.  Rows without an
    id are neither searched nor changed; a row that repeats an id and a text
    keeps the lines that its double keeps.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    lines = saved(texts.mapInArrow(_keys, "doc_id long, place int, key long"))
    firsts = saved(lines.groupBy("key").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")))
    shared = shared_buckets(texts.mapInArrow(_banded, "bucket long, id long"))
    wanted = firsts.join(shared.select(F.col("id").alias("key")).distinct(), "key").groupBy("first.doc_id").agg(
        F.collect_list(F.struct("first.place", "key")).alias("lines"))
    read = saved(texts.join(wanted, "doc_id").mapInArrow(_cut_out, "id long, text binary, sketch binary").dropDuplicates(["id"]))
    groups = linked_groups(shared, read.select("id", "sketch"), lambda ids: read.select("id", "text").join(ids, "id", "left_semi"),
                           character_shingles, percent)
    named = firsts.join(groups, F.col("key") == F.col("id"), "left").where("n > 1 or component is not null").select(
        "key", "first", F.coalesce("component", "key").alias("component"))
    keepers = named.groupBy("component").agg(F.min("first").alias("keeper"))
    named = saved(named.join(keepers, "component").select("key", "keeper"))
    dropped = lines.join(named, "key").where(F.struct("doc_id", "place") != F.col("keeper")).groupBy("doc_id").agg(
        F.collect_list(F.struct("place", "key")).alias("_lines"))
    touched = F.col("_lines").isNotNull()
    text = F.when(touched, F.arrow_udf(_rewritten, "string")(F.when(touched, F.col("text")), "_lines")).otherwise(F.col("text"))
    return docs.join(dropped.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left").select(
        *[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def character_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed eight-byte shingles of each line; a shorter line is one shingle."""
    return distinct(*_shingles(*text_bytes(column)))


def _shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums, size = prefix_sums(data), np.diff(bounds)
    if len(data) >= CHARS:
        value = (sums[CHARS:] - sums[:-CHARS]) * powers(len(sums))[1][: len(data) - CHARS + 1]
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xD6E8FEB86659FD93)
    else:
        value = np.empty(0, np.uint64)
    made = np.maximum(size - CHARS + 1, np.minimum(size, 1))
    out = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(bounds[:-1] - out[:-1], made) + np.arange(out[-1])
    found = value[np.minimum(at, len(value) - 1)] if len(value) else np.zeros(len(at), np.uint64)
    short = np.flatnonzero((size < CHARS) & (size > 0))
    found[out[short]] = range_hash(sums, bounds[short], bounds[short + 1])
    return found, out


def _found(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, place, start, end and key of every line that is not blank, and all bytes."""
    data, bounds = text_bytes(column)
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([bounds[1:], breaks]), kind="stable")
    row = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(breaks, bounds)) + 1)
    place = np.arange(len(row)) - np.searchsorted(row, row)
    ink = np.concatenate([[0], np.cumsum((data != 32) & ((data < 9) | (data > 13)))])
    full = ink[end] > ink[start]
    row, place, start, end = row[full], place[full], start[full], end[full]
    return row, place, start, end, range_hash(prefix_sums(data), start, end).view(np.int64), data


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            row, place, _, _, key, _ = _found(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()).take(pa.array(row)), pa.array(place.astype(np.int32)),
                 pa.array(key)], ["doc_id", "place", "key"])


def _listed(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The lines of each row that its ``lines`` column names by place and key: mask over ``_found`` and its values."""
    found = _found(part.column("text"))
    row, place, key = found[0], found[1], found[4]
    named = part.column("lines")
    owner = pc.list_parent_indices(named).to_numpy()
    named_place, named_key = (named.flatten().field(k).to_numpy() for k in range(2))
    spot = owner.astype(np.int64) << 32 | named_place
    order = np.argsort(spot)
    spot, named_key = spot[order], named_key[order]
    own = row.astype(np.int64) << 32 | place
    at = np.minimum(np.searchsorted(spot, own), max(len(spot) - 1, 0))
    mask = (spot[at] == own) & (named_key[at] == key) if len(spot) else np.zeros(len(row), bool)
    return mask, *found


def _pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given byte ranges as a binary column."""
    bounds = np.concatenate([[0], np.cumsum(end - start)])
    if len(start):
        data = data[np.repeat(start - bounds[:-1], end - start) + np.arange(bounds[-1])]
    return pa.Array.from_buffers(
        pa.large_binary(), len(start), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data.tobytes())])


def _sketches(text: pa.Array) -> np.ndarray:
    return minwise(*_shingles(*text_bytes(text)), BANDS * ROWS)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The named lines of each document, with their minwise values."""
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            mask, _, _, start, end, key, data = _listed(part)
            text = _pieces(data, start[mask], end[mask])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[mask]), text.cast(pa.binary()), pa.array([x.tobytes() for x in _sketches(text)], pa.binary())],
                ["id", "text", "sketch"])


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The buckets of all lines; a line that a slice holds several times counts once."""
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            _, _, start, end, key, data = _found(part.column("text"))
            ids, first = np.unique(key, return_index=True)
            if len(ids):
                band = _sketches(_pieces(data, start[first], end[first])).astype(np.uint64).reshape(-1, BANDS, ROWS)
                bucket = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))[None, :]
                for k in range(ROWS):
                    bucket = mixed(bucket + band[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.reshape(-1).view(np.int64)), pa.array(np.repeat(ids, BANDS))], ["bucket", "id"])


def _rewritten(text: pa.Array, lines: pa.Array) -> pa.Array:
    """Texts without the named lines."""
    batch, out = pa.RecordBatch.from_arrays([text, lines], ["text", "lines"]), []
    for part in slices(batch, "text", SLICE):
        some = part.column("text").to_pylist()
        mask, row, place, *_ = _listed(part)
        gone: dict[int, set[int]] = {}
        for r, p in zip(row[mask].tolist(), place[mask].tolist(), strict=True):
            gone.setdefault(r, set()).add(p)
        for r, places in gone.items():
            some[r] = "\n".join(x for k, x in enumerate(some[r].split("\n")) if k not in places)
        out.append(pa.array(some, pa.string()))
    return pa.concat_arrays(out) if out else pa.array([], pa.string())
