"""Gradient-boosted trees that stop when validation rows no longer gain, and that can be stored.

A fit is one barrier stage.  Spark deals the rows to tasks that run together;
each turns its rows into bin numbers once and keeps them with their margins.
Per level of a tree the tasks exchange histograms through the barrier and agree
on the splits, so a fit of thousands of trees needs one job and one read of the
data.  A lost executor makes Spark run the stage again.

The number of tasks grows with the rows up to what the session can run at once,
beyond which tasks hold more rows each (a byte or two per value).  Fits that run
side by side share those tasks, since few large tasks exchange less.  Spark answers
a barrier's message after a second at the earliest, and a fit exchanges sums
thousands of times, so tasks leave them as files in the checkpoint folder.
Where that is no folder that tasks can open, the messages carry them.
"""

from __future__ import annotations

import base64
import io
import json
import math
import os
import shutil
import time
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickforge.ml.growth import Rows, boost
from tickforge.session import checkpoint_dir

TASK_ROWS = 50_000
MOST_TASK_ROWS = 500_000
MOST_TASKS = 64
RANKED = 10_000
LONGEST_WAIT = 3600
SIDE_BY_SIDE = ContextVar("fits that run at the same time", default=1)
SHARES = ContextVar("sizes of fits that run at the same time, and which of them this is, from the outermost", default=())


@dataclass
class BoostSettings:
    """``rounds`` is a maximum where ``stop_metric`` ('pearson', 'rmse' or 'log_loss') is not 'none'."""

    rate: float = 0.01
    leaves: int = 31
    max_depth: int | None = None
    rounds: int = 3000
    min_leaf_rows: int = 200
    feature_fraction: float = 0.9
    row_fraction: float = 0.9
    l1: float = 0.0
    l2: float = 10.0
    seed: int = 42
    stop_metric: str = "pearson"
    patience: int = 200
    max_bins: int = 64

    @property
    def most_depth(self) -> int:
        return self.max_depth or self.leaves

    @property
    def most_leaves(self) -> int:
        return 2 ** self.max_depth if self.max_depth else self.leaves

    @property
    def work(self) -> float:
        """How much a row costs in a round, compared to other settings: its root, and half of the rows per further level."""
        return self.feature_fraction * (1 + math.log2(self.most_leaves) / 2)


@dataclass
class BoostResult:
    """A fitted booster: trees as arrays (trees x nodes), their features, and how the fit went."""

    features: list[str]
    settings: BoostSettings
    start: np.ndarray
    best_iteration: int
    curve: list[float]
    nodes: dict[str, np.ndarray]

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the prediction of the kept iterations; a missing value goes the way of the largest ones."""
        return df.withColumn(output, self._margins(df)[0])

    def predict_classes(self, df: DataFrame, outputs: Sequence[str]) -> DataFrame:
        """Add the probability of each class; they sum to 1."""
        return df.withColumn("_share", self._margins(df, share=True)).select(
            *df.columns, *[F.col("_share")[k].alias(name) for k, name in enumerate(outputs)])

    def _margins(self, df: DataFrame, share: bool = False):
        start, nodes, n = self.start, self.nodes, self.best_iteration * len(self.start)

        @pandas_udf("array<double>")
        def margins(*columns: pd.Series) -> pd.Series:
            x = np.column_stack([c.to_numpy(np.float64, na_value=np.nan) for c in columns])
            out = _evaluated(x, nodes, n, start)
            if share:
                out = np.exp(out - out.max(axis=1, keepdims=True))
                out /= out.sum(axis=1, keepdims=True)
            return pd.Series(list(out))

        return margins(*[F.col(f).cast("double") for f in self.features])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the booster as a table of one row, which must not exist yet."""
        about = {"features": self.features, "settings": asdict(self.settings), "best_iteration": self.best_iteration}
        row = (json.dumps(about), _packed(self.start, self.curve, self.nodes))
        spark.createDataFrame([row], "about string, trees binary").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostResult:
        row = spark.read.parquet(path).first()
        about = json.loads(row["about"])
        start, curve, nodes = _unpacked(row["trees"])
        return cls(about["features"], BoostSettings(**about["settings"]), start, about["best_iteration"], curve, nodes)


def _packed(start: np.ndarray, curve: Sequence[float], nodes: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez_compressed(out, start=start, curve=np.array(curve, float), **nodes)
    return out.getvalue()


def _unpacked(data: bytes) -> tuple[np.ndarray, list[float], dict[str, np.ndarray]]:
    found = dict(np.load(io.BytesIO(bytes(data))))
    return found.pop("start"), found.pop("curve").tolist(), found


def _evaluated(x: np.ndarray, nodes: dict[str, np.ndarray], trees: int, start: np.ndarray) -> np.ndarray:
    """Margins of all rows (rows x classes): the start plus the outputs of the first ``trees`` trees.

    Rows are parted at each split, so a row costs as many steps as its own path through a tree has.
    """
    columns, out, rows = np.ascontiguousarray(x.T), np.tile(start, (len(x), 1)), np.arange(len(x))
    found = np.empty(len(x))
    for number in range(trees):
        feature, threshold, left, right, value = (
            nodes[k][number].tolist() for k in ("feature", "threshold", "left", "right", "value"))
        reached = [(0, rows)]
        while reached:
            node, at = reached.pop()
            if feature[node] < 0:
                found[at] = value[node]
            elif len(at):
                low = columns[feature[node]].take(at) <= threshold[node]
                reached += [(left[node], at.take(np.flatnonzero(low))), (right[node], at.take(np.flatnonzero(~low)))]
        out[:, number % len(start)] += found
    return out


def _nodes(trees: list[np.ndarray], edges: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Trees of different sizes as arrays of one width, with values for thresholds instead of bins."""
    width = max([1, *map(len, trees)])
    full = np.zeros((len(trees), width, 6))
    full[:, :, 0] = -1
    for k, tree in enumerate(trees):
        full[k, : len(tree)] = tree
    feature, cut = full[:, :, 0].astype(np.int64), full[:, :, 1].astype(np.int64)
    limits = np.full((len(edges), 1 + max(map(len, edges))), np.inf)
    for k, values in enumerate(edges):
        limits[k, : len(values)] = values
    threshold = np.where(feature >= 0, limits[np.maximum(feature, 0), cut], 0.0)
    return {"feature": feature, "threshold": threshold, "left": full[:, :, 2].astype(np.int64),
            "right": full[:, :, 3].astype(np.int64), "value": full[:, :, 4], "gain": full[:, :, 5]}


def bin_edges(df: DataFrame, features: Sequence[str], bins: int) -> list[np.ndarray]:
    """Up to ``bins - 1`` quantiles of each feature, from one pass; missing values have none.

    Ranks are exact to one in ``RANKED``: every task sends that many of its
    sorted values of a feature, or all, with the number of rows each stands for.
    """
    names = list(features)

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches]
        for k, columns in enumerate(zip(*parts, strict=True)):
            x = np.concatenate(columns)
            x = np.sort(x[~np.isnan(x)])
            ends = np.unique(np.linspace(0, len(x), min(len(x), RANKED) + 1).astype(np.int64))
            if len(x):
                yield pa.RecordBatch.from_pydict({"k": [k], "x": [x[ends[1:] - 1]], "rows": [np.diff(ends)]})

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        x, rows = np.concatenate(group["x"].to_list()), np.concatenate(group["rows"].to_list())
        order = np.argsort(x, kind="stable")
        upto = np.cumsum(rows[order])
        at = np.searchsorted(upto, [math.ceil(upto[-1] * k / bins) for k in range(1, bins)])
        return pd.DataFrame({"k": [group["k"].iloc[0]], "edges": [np.unique(x[order][at])]})

    found = df.select(*[F.col(f).cast("double") for f in names]).mapInArrow(
        ranked, "k long, x array<double>, rows array<bigint>").groupBy("k").applyInPandas(merged, "k long, edges array<double>")
    edges = {row["k"]: np.array(row["edges"], float) for row in found.collect()}
    return [edges.get(k, np.zeros(0)) for k in range(len(names))]


def _exchanged(own: np.ndarray, context: BarrierTaskContext) -> np.ndarray:
    """The sum of ``own`` over all tasks, added in the order of the tasks."""
    said = context.allGather(base64.b64encode(own.astype(np.float64).tobytes()).decode())
    return sum(np.frombuffer(base64.b64decode(x)) for x in said).reshape(own.shape)


class SharedSums:
    """Adds up arrays across the tasks of a stage through files in ``folder``, in the order of the tasks.

    Every task writes one file a round and reads those of all tasks.  Once it
    has them, all tasks have read the files of the round before, so it removes
    its own.
    """

    def __init__(self, folder: str, task: int, tasks: int):
        self.folder, self.task, self.tasks, self.round = folder, task, tasks, 0
        os.makedirs(folder, exist_ok=True)

    def _path(self, step: int, task: int) -> str:
        return f"{self.folder}/{step}-{task}"

    def __call__(self, own: np.ndarray) -> np.ndarray:
        own, path = np.ascontiguousarray(own, np.float64), self._path(self.round, self.task)
        with open(f"{path}.part", "wb") as out:
            out.write(own)
        os.replace(f"{path}.part", path)  # others see the whole file or none
        total = np.zeros(own.size)
        for task in range(self.tasks):
            total += own.ravel() if task == self.task else self._read(self._path(self.round, task))
        if self.round:
            os.remove(self._path(self.round - 1, self.task))
        self.round += 1
        return total.reshape(own.shape)

    def _read(self, path: str) -> np.ndarray:
        end = time.monotonic() + LONGEST_WAIT
        while True:
            try:
                return np.fromfile(path)
            except FileNotFoundError:
                if time.monotonic() > end:
                    raise TimeoutError("another task of the fit doesn't answer") from None
                time.sleep(0.0005)


def _sums_folder(spark: SparkSession) -> str | None:
    """A path for the sums of one fit in the checkpoint folder, if files can be opened there."""
    found = urlparse(checkpoint_dir(spark) or "none:")
    return f"{found.path.rstrip('/')}/sums-{uuid.uuid4().hex}" if found.scheme in ("", "file") else None


def _fitted(batches: Iterator[pa.RecordBatch], edges: list[np.ndarray], classes: int, settings: BoostSettings,
            tasks: int, folder: str | None) -> Iterator[pa.RecordBatch]:
    parts = []
    for batch in batches:
        values = [batch.column(k).to_numpy(zero_copy_only=False).astype(np.float64) for k in range(len(edges))]
        kind = np.min_scalar_type(settings.max_bins)
        parts.append((np.column_stack([np.searchsorted(e, x).astype(kind) for e, x in zip(edges, values, strict=True)]),
                      *[batch.column(k).to_numpy(zero_copy_only=False) for k in ("_y", "_w", "_held_out", "_order")]))
    if not parts:
        parts = [(np.zeros((0, len(edges)), np.uint8), *np.zeros((2, 0)), np.zeros(0, bool), np.zeros(0, np.int64))]
    bins, truth, weight, held_out, order = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((truth, order))
    context = BarrierTaskContext.get()
    if tasks == 1:
        exchange = np.asarray
    elif folder:  # tasks agree on a new name, as a stage that runs again starts afresh
        exchange = SharedSums(f"{folder}/{context.allGather(uuid.uuid4().hex)[0]}", context.partitionId(), tasks)
    else:
        exchange = partial(_exchanged, context=context)
    rows = Rows(np.ascontiguousarray(bins[order].T), truth[order], weight[order], held_out[order])
    width = 1 + max(map(len, edges))
    start, trees, best, curve = boost(rows, width, classes, settings, exchange, context.partitionId())
    if context.partitionId() == 0:
        yield pa.RecordBatch.from_arrays(
            [pa.array([best]), pa.array([_packed(start, curve, _nodes(trees, edges))], pa.binary())], ["best", "trees"])


def _dealt(slots: int, sizes: Sequence[float]) -> list[int]:
    """Slots for fits of these sizes: one each, and every further one to the fit that has most to do per slot."""
    found = [1] * len(sizes)
    for _ in range(slots - len(sizes)):
        found[max(range(len(sizes)), key=lambda k: sizes[k] / found[k])] += 1
    return found


def _tasks(rows: int, task_rows: int, slots: int) -> int:
    """How many tasks fit the rows: this fit's share of the slots, or more where tasks would get too large."""
    own = slots // SIDE_BY_SIDE.get()
    for sizes, k in SHARES.get():
        own = _dealt(own, sizes)[k]
    share = max(own, math.ceil(rows / MOST_TASK_ROWS))
    return max(1, min(MOST_TASKS, slots, share, math.ceil(rows / task_rows)))


def fit_boosted(train: DataFrame, features: Sequence[str], settings: BoostSettings | None = None,
                label: str = "label", valid: DataFrame | None = None, weight: str | None = None,
                classes: int = 1, task_rows: int = TASK_ROWS) -> BoostResult:
    """Fit on ``train`` and keep the iteration that is best on ``valid``.

    Squared loss, or with ``classes`` above 1 the log loss of class numbers from
    0.  Without ``valid`` or a stop metric, all rounds are fitted and kept.
    Labels must be finite; features may be missing or infinite.
    """
    s, features = settings or BoostSettings(), list(features)
    if valid is None and s.stop_metric != "none":
        s = BoostSettings(**{**asdict(s), "stop_metric": "none"})

    def narrow(df: DataFrame, held_out: bool) -> DataFrame:
        own = F.col(weight).cast("double") if weight and not held_out else F.lit(1.0)
        return df.select(*[F.col(f).cast("double").alias(f"_{k}") for k, f in enumerate(features)],
                         F.col(label).cast("double").alias("_y"), own.alias("_w"), F.lit(held_out).alias("_held_out"))

    rows = narrow(train, False)
    edges = bin_edges(rows, [f"_{k}" for k in range(len(features))], s.max_bins)
    if valid is not None and s.stop_metric != "none":
        rows = rows.unionByName(narrow(valid, True))
    rows = rows.withColumn("_order", F.xxhash64(*rows.columns))
    spark = train.sparkSession
    tasks = _tasks(rows.count(), task_rows, spark.sparkContext.defaultParallelism)
    folder = _sums_folder(spark) if tasks > 1 else None
    if folder:
        os.makedirs(folder)
    try:
        found = rows.repartition(tasks, "_order").mapInArrow(
            partial(_fitted, edges=edges, classes=classes, settings=s, tasks=tasks, folder=folder),
            "best long, trees binary", barrier=True).collect()[0]
    finally:
        if folder:
            shutil.rmtree(folder, ignore_errors=True)
    start, curve, nodes = _unpacked(found["trees"])
    return BoostResult(features, s, start, found["best"], curve, nodes)


def at_once(jobs: Sequence, most: int = 8, sizes: Sequence[float] | None = None) -> list:
    """Results of independent fits, given as functions without arguments, of which ``most`` run at a time.

    ``sizes`` tell how much work each fit is compared to the others.  Large ones
    then get more tasks, so that all end at about the same time; of more than
    ``most`` fits, the largest start first.
    """
    dealt = sizes is not None and len(jobs) <= most
    fits = SIDE_BY_SIDE.get() * (1 if dealt else max(1, min(most, len(jobs))))
    outer = SHARES.get()

    def run(k: int):
        SIDE_BY_SIDE.set(fits)
        SHARES.set((*outer, (tuple(sizes), k)) if dealt else outer)
        return jobs[k]()

    order = sorted(range(len(jobs)), key=lambda k: -sizes[k]) if sizes else range(len(jobs))
    with ThreadPoolExecutor(most) as pool:
        found = dict(zip(order, pool.map(run, order), strict=True))
    return [found[k] for k in range(len(jobs))]


def gain_importance(result: BoostResult) -> list[tuple[str, float]]:
    """Total gain of the splits on each feature over the kept iterations; 0 for unused features."""
    n = result.best_iteration * len(result.start)
    feature, gain = result.nodes["feature"][:n].ravel(), result.nodes["gain"][:n].ravel()
    total = np.bincount(feature[feature >= 0], gain[feature >= 0], len(result.features))
    return list(zip(result.features, total.tolist(), strict=True))
