"""Passages that repeat themselves: stretches of words with a short period, and texts without the repeats."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickforge.llm.shingles import slices

LEAST = 24
REPEATS = 3
FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"


def periodic_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Find every run of every whole text, and drop what follows the first period of each.

    Words are what ASCII white space separates, numbered from 0.  A run is a
    stretch of at least ``least`` words that repeats its smallest period three
    times or more and that no neighbouring word extends.  Returns ``doc_id``,
    ``runs`` by start and period, and ``text``, the kept words joined by single
    spaces.  Each row is judged alone and nothing is shuffled.

    Null, empty and blank texts have no runs and an empty text.  Repeated rows
    and rows without an id are judged like all others.  Other columns are
    ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(partial(_found, least=least), FOUND)


def _codes(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each row, equal for equal rows, and how often each number occurs."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        key = key * (int(column.max(initial=0)) + 1) + column
    _, code, count = np.unique(key, return_inverse=True, return_counts=True)
    return code, count


def split_by_frequency(words: np.ndarray, segment: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that may lie in runs, and the segment of each.

    All words of a run occur ``REPEATS`` times within it.  So a word that occurs
    less often in its segment splits it, and the parts are split again until
    none changes.  A pass that removes under a hundredth ends this, too, since
    splitting only saves later work.
    """
    at = np.arange(len(words))
    while len(at):
        size = np.bincount(segment)[segment]
        code, count = _codes(segment, words[at])
        keep = (count[code] >= REPEATS) & (size >= least)
        removed = len(at) - np.count_nonzero(keep)
        at, segment = at[keep], segment[keep]
        segment = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)) - 1
        if removed * 100 <= len(at):
            break
    return at, segment


def scan_lags(words: np.ndarray, segment: np.ndarray, least: int) -> np.ndarray:
    """Start, length and period of all runs within segments, in rows.

    For periods from ``half`` up to ``2 * half``, every position gets the lag to
    the next place in its segment with the same ``2 * half`` words.  A run has
    one lag, its period, at all places from its start to where the last two such
    passages end, so a stretch of equal lags is a run.  Passages get their
    numbers from those of their halves; one that never comes back drops out.
    """
    name, _ = _codes(segment, words)
    at, half, found = np.arange(len(words)), 1, []
    while len(at):
        name_at = np.full(len(words) + half, -1)
        name_at[at] = name
        whole = name_at[at + half] >= 0
        whole[whole] = segment[at[whole]] == segment[at[whole] + half]
        at, first = at[whole], name[whole]
        if not len(at):
            break
        name, count = _codes(first, name_at[at + half])
        order = np.argsort(name, kind="stable")
        again = np.flatnonzero(np.diff(name[order]) == 0)
        lag = np.zeros(len(at), np.int64)
        lag[order[again]] = at[order[again + 1]] - at[order[again]]
        edges = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(lag, prepend=-1) != 0))
        last = np.append(edges[1:], len(at)) - 1
        period = lag[edges]
        length = at[last] - at[edges] + period + 2 * half
        good = (period >= half) & (period < 2 * half) & (length >= np.maximum(least, REPEATS * period))
        found.append(np.stack([at[edges], length, period], axis=1)[good])
        keep = count[name] > 1
        at, name, half = at[keep], name[keep], 2 * half
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def runs_of(words: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """Start, length and period of the runs of many texts laid end to end, sorted; ``bounds`` are the texts' limits."""
    at, segment = split_by_frequency(words, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), least)
    found = scan_lags(words[at], segment, least)
    found[:, 0] = at[found[:, 0]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _found(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = [(x or "").encode().split() for x in part.column("text").to_pylist()]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype(np.int64)
            words = pa.array([w for x in texts for w in x], pa.binary()).dictionary_encode().indices.to_numpy()
            runs = runs_of(words, bounds, least)
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(edge[:-1]) == 0
            doc = np.searchsorted(bounds, runs[:, 0], side="right") - 1
            left = [b" ".join(x) for x in texts]
            for k in np.unique(doc).tolist():
                left[k] = b" ".join([texts[k][i] for i in np.flatnonzero(kept[bounds[k]: bounds[k + 1]]).tolist()])
            fields = [pa.array(x) for x in (runs[:, 0] - bounds[doc], runs[:, 1], runs[:, 2])]
            offsets = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                 pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])
