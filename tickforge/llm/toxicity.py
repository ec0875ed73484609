"""Toxicity scores by a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.shingles import distinct, range_hash, runs, slices

TERMS = 2**20
SAMPLE = 20_000
TEXTS = 1000
LETTERS = np.array([1 if 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)])


@dataclass
class Machine:
    """Weights of terms and of their pairs: a pair weighs the product of its terms' factors."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def score(self, term: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        row, n = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), len(bounds) - 1
        total = self.bias + np.bincount(row, self.weight[term], n)
        for v in self.factor.T:
            x = v[term]
            total += (np.bincount(row, x, n) ** 2 - np.bincount(row, x * x, n)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fitted(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> Machine:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    A term needs a clear association with the label to take part, in all texts
    (chi-square above 10) or in those that hold a term of the first kind, so
    that the thousands of neutral terms of a long text add no noise.  Documents without a label of 0 or 1 are not used.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(
        _termed, "label int, terms array<int>").toArrow().combine_chunks()
    truth = rows.column("label").to_numpy().astype(float)
    lists = pa.concat_arrays([*rows.column("terms").chunks, pa.array([], pa.list_(pa.int32()))])
    term = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy())
    return learned(term, row, truth)


def learned(term: np.ndarray, row: np.ndarray, truth: np.ndarray, factors: int = 4, steps: int = 150) -> Machine:
    """Logistic factorization machine by Adam steps over all given rows."""
    weight, factor = np.zeros(TERMS), np.zeros((TERMS, factors))
    n, positive = len(truth), truth.sum()
    if not 0 < positive < n:
        return Machine(10.0 if n and positive else -10.0, weight, factor)
    seen = np.bincount(term, minlength=TERMS)
    both = np.bincount(term, truth[row], TERMS)
    expected = seen * positive / n
    chi = (both - expected) ** 2 / np.maximum(expected * (1 - positive / n) * (1 - seen / n), 1e-9)
    used = np.flatnonzero((chi > 10) & (seen >= 3))
    used = np.append(used, np.setdiff1d(partners(term, row, truth, used), used))
    place = np.full(TERMS, -1)
    place[used] = np.arange(len(used))
    keep = place[term] >= 0
    t, r = place[term][keep], row[keep]
    w = np.zeros((len(used) + 1, factors + 1))
    w[:-1, 1:] = np.random.default_rng(3).normal(0, 0.05, (len(used), factors))
    w[-1, 0] = np.log(positive / (n - positive))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        sums = np.stack([np.bincount(r, w[t, k], n) for k in range(factors + 1)], 1)
        squares = np.stack([np.bincount(r, w[t, k] ** 2, n) for k in range(1, factors + 1)], 1)
        total = w[-1, 0] + sums[:, 0] + ((sums[:, 1:] ** 2 - squares) / 2).sum(1)
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - truth) / n
        slope = 1e-5 * w
        slope[-1] = 0
        slope[-1, 0] = error.sum()
        slope[:-1, 0] += np.bincount(t, error[r], len(used))
        for k in range(1, factors + 1):
            slope[:-1, k] += np.bincount(t, error[r] * (sums[r, k] - w[t, k]), len(used))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    weight[used], factor[used] = w[:-1, 0], w[:-1, 1:]
    return Machine(float(w[-1, 0]), weight, factor)


def partners(term: np.ndarray, row: np.ndarray, truth: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Terms associated with the label within the texts that hold one of the ``used`` terms, whatever they say alone.

    ``row`` ascends.  The likelihood ratio bounds the chance of a neutral term
    even at small counts; its limit rises with the number of pairs tried, so
    that hardly any neutral term passes.
    """
    names = np.flatnonzero(np.bincount(term, minlength=TERMS))
    short = np.zeros(TERMS, np.int32)
    short[names] = np.arange(len(names))
    short = short[term]
    bounds = np.searchsorted(row, np.arange(len(truth) + 1, dtype=row.dtype))
    found, limit = np.zeros(len(names), bool), 10 + 2 * np.log(max(1, len(used) * len(names)))
    chosen = np.isin(term, used)
    held, texts_of = short[chosen], row[chosen]
    order = np.argsort(held, kind="stable")
    held, texts_of = held[order], texts_of[order]
    for texts in np.split(texts_of, np.flatnonzero(np.diff(held)) + 1) if len(held) else []:
        share = truth[texts].mean()
        if not 0 < share < 1:
            continue
        seen, both = np.zeros(len(names)), np.zeros(len(names))
        for low in range(0, len(texts), TEXTS):
            part = texts[low:low + TEXTS]
            size = bounds[part + 1] - bounds[part]
            inside = short[np.repeat(bounds[part] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            seen += np.bincount(inside, minlength=len(names))
            both += np.bincount(inside, np.repeat(truth[part], size), len(names))
        some = np.flatnonzero(seen >= 3)
        seen, both = seen[some], both[some]
        rest = seen - both
        ratio = both * np.log(np.maximum(both, 1) / np.maximum(seen * share, 1e-9)) + rest * np.log(
            np.maximum(rest, 1) / np.maximum(seen * (1 - share), 1e-9))
        found[some[2 * ratio > limit]] = True
    return names[found]


def scored(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null and empty texts get the score of no terms."""
    return docs.select("doc_id", "text").mapInArrow(partial(_scored, machine=machine), "doc_id long, score double")


def hashed_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text: its words in lower case, and their first five bytes for inflected forms."""
    sums, start, end, bounds = runs(column, LETTERS, lower=True)
    value = np.stack([range_hash(sums, start, end), range_hash(sums, start, np.minimum(end, start + 5)) + np.uint64(1)])
    return distinct((value.T.reshape(-1) % np.uint64(TERMS)).astype(np.int64), 2 * bounds)


def _termed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            term, bounds = hashed_terms(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.ListArray.from_arrays(
                pa.array(bounds.astype(np.int32)), pa.array(term.astype(np.int32)))], ["label", "terms"])


def _scored(batches: Iterator[pa.RecordBatch], machine: Machine) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            score = machine.score(*hashed_terms(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(score)],
                                             ["doc_id", "score"])
