"""Quality selection by importance resampling: how much likelier is a text among good texts than among all?"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.shingles import grams, mixed, range_hash, runs, slices
from tickforge.llm.store import saved

BUCKETS = 2**16
LABELLED = 100_000
KINDS = np.array([0 if b in (9, 10, 11, 12, 13, 32) else 2 if 48 <= b <= 57 else 1 if chr(b).isalpha() and b < 128
                  or b >= 128 else 3 for b in range(256)])


def resampled(docs: DataFrame, labels: DataFrame, share: float | None = None, most: int = LABELLED) -> DataFrame:
    """The rows of ``docs`` that importance resampling draws, with their columns unchanged.

    Two generative models over hashed words, signs and their pairs are counted: one
    of texts labelled ``quality`` 1 (``most`` of them at most, drawn by a hash of
    the id), one of all texts.  The log ratio of
    a text's likelihoods plus Gumbel noise, which depends on its id and text alone,
    ranks the texts, and the top k are drawn without replacement.  k is ``share``
    of the rows, by default the share of 1 among the labels.  Ranks are computed
    where the texts are read, once to find the k-th and once to draw, so texts
    are never shuffled.

    Null and empty texts have ratio 0, as have all texts if no text is labelled
    1.  If all labels are 0, nothing is drawn; without labels, everything is.
    Rows without an id take part like others; rows with the same id and text are
    drawn or left together.
    """
    known = labels.where("quality in (0, 1)")
    ids = known.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    good = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    ratio = log_ratios(_counted(good), _counted(docs))
    if share is None:
        share = known.agg(F.avg("quality")).first()[0]
    even = (F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(2**52)) + 0.5) / 2**52

    def compared(text: pa.Array) -> pa.Array:
        return _compared(text, ratio)

    rank = F.arrow_udf(compared, "double")(F.col("text")) - F.log(-F.log(even))
    ranks = saved(docs.select(rank.alias("rank")))
    least = kth_largest(ranks, "rank", round((1.0 if share is None else share) * ranks.count()))
    return docs.where(rank >= least)


def log_ratios(wanted: np.ndarray, all_texts: np.ndarray) -> np.ndarray:
    """Log ratio of the two models per bucket; 0 without any good text."""
    models = [np.log((x + 0.5) / (x.sum() + 0.5 * BUCKETS)) for x in (wanted, all_texts)]
    return models[0] - models[1] if wanted.sum() else np.zeros(BUCKETS)


def kth_largest(table: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value of a double column, narrowed down by counts over 4,096 slots at a time."""
    if k <= 0:
        return float("inf")
    low, high = table.agg(F.min(column), F.max(column)).first()
    while True:
        width = (high - low) / 4096
        if width <= 0 or low + width == low:
            return low
        slot = F.least(F.floor((F.col(column) - low) / width), F.lit(4095))
        counts = table.where(F.col(column).between(low, high)).groupBy(slot.alias("slot")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("slot"))
        for row in counts.collect():
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
        else:
            return low


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and signs of each text and of their neighbouring pairs."""
    sums, start, end, bounds = runs(column, KINDS, lower=False)
    one = range_hash(sums, start, end)
    pair, pair_bounds = grams(one, bounds, 2)
    row = np.concatenate([np.repeat(np.arange(len(column)), np.diff(x)) for x in (bounds, pair_bounds)])
    return row, (np.concatenate([one, mixed(pair)]) % np.uint64(BUCKETS)).astype(np.int64)


def _counted(docs: DataFrame) -> np.ndarray:
    """Counts per bucket over all texts; each task sends at most one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(_features(part.column("text"))[1], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def _compared(text: pa.Array, ratio: np.ndarray) -> pa.Array:
    """Log ratio of each text's likelihoods under the two models."""
    totals = [np.zeros(0)]
    for part in slices(pa.RecordBatch.from_arrays([text], ["text"]), "text"):
        row, bucket = _features(part.column("text"))
        totals.append(np.bincount(row, ratio[bucket], part.num_rows))
    return pa.array(np.concatenate(totals))
