"""Time-aware train / validation splits.

Row-count splits work on the dense series position ``pos`` (see
:func:`tickforge.sources.series.bar_series`).  Fold bounds are a handful of
integers computed on the driver from ``n``; tagging rows is a filter or an
``explode`` of the folds a row belongs to, with no join and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Fold:
    fold: int
    train_start: int
    train_end: int
    valid_start: int
    valid_end: int

    @property
    def train_rows(self) -> int:
        return max(0, self.train_end - self.train_start)

    @property
    def valid_rows(self) -> int:
        return max(0, self.valid_end - self.valid_start)


def holdout_bounds(n: int, fraction: float = 0.2, gap: int = 0) -> Fold:
    """Training prefix and the last ``fraction`` as validation (half-open)."""
    if n < 10:
        raise ValueError(f"need at least 10 rows, got {n}")
    if not 0 < fraction < 1:
        raise ValueError("fraction must lie in (0, 1)")
    if gap < 0:
        raise ValueError("gap must be >= 0")
    v = max(1, round(n * fraction))  # Python's round is half to even
    train_end = n - v - gap
    if train_end <= 0:
        raise ValueError("the training side is empty")
    return Fold(1, 0, train_end, n - v, n)


def group_boundaries(n: int, groups: int) -> list[int]:
    """``B[k] = floor(k * (n / groups))`` in double arithmetic, ``B[groups] = n``."""
    step = n / groups
    b = [int(math.floor(k * step)) for k in range(groups)]
    return b + [n]


def expanding_folds(n: int, k: int = 5, gap: int | str = 0) -> list[Fold]:
    """Expanding-window folds over ``k + 1`` equal blocks."""
    if k < 2:
        raise ValueError("need at least 2 folds")
    if gap == "auto":
        gap = n // 6
    gap = int(gap)
    if gap < 0:
        raise ValueError("gap must be >= 0")
    b = group_boundaries(n, k + 1)
    folds = []
    for i in range(1, k + 1):
        f = Fold(i, 0, b[i] - gap, b[i], b[i + 1])
        if f.train_rows <= 0 or f.valid_rows <= 0:
            raise ValueError(f"fold {i} has an empty side")
        folds.append(f)
    return folds


def purged_folds(n: int, groups: int = 6, gap: int = 1) -> list[Fold]:
    """Purged group folds: validate on group g, train on groups before g - gap."""
    if groups < 3:
        raise ValueError("need at least 3 groups")
    if gap < 0:
        raise ValueError("gap must be >= 0")
    if n <= groups + gap:
        raise ValueError("too few rows for the groups and gap")
    b = group_boundaries(n, groups)
    folds = []
    for g in range(1 + gap, groups):
        f = Fold(g - gap, 0, b[g - gap], b[g], b[g + 1])
        if f.train_rows <= 0 or f.valid_rows <= 0:
            raise ValueError(f"fold {g - gap} has an empty side")
        folds.append(f)
    if len(folds) < 2:
        raise ValueError("fewer than 2 folds")
    return folds


def _role_array(pos: Column, folds: Sequence[Fold]) -> Column:
    items = []
    for f in folds:
        items.append(F.when((pos >= f.train_start) & (pos < f.train_end),
                            F.struct(F.lit(f.fold).alias("fold"), F.lit("train").alias("role"))))
        items.append(F.when((pos >= f.valid_start) & (pos < f.valid_end),
                            F.struct(F.lit(f.fold).alias("fold"), F.lit("valid").alias("role"))))
    return F.filter(F.array(*items), lambda s: s.isNotNull())


def tag_folds(series: DataFrame, folds: Sequence[Fold], pos: str = "pos") -> DataFrame:
    """One row per (fold, row) on a side, with ``fold`` and ``role`` columns."""
    return (series.select("*", F.explode(_role_array(F.col(pos), folds)).alias("_f"))
            .select("*", F.col("_f.fold").cast("int").alias("fold"), F.col("_f.role").alias("role"))
            .drop("_f"))


@dataclass(frozen=True)
class CalendarFold:
    fold: int
    label: str
    train_start: datetime
    valid_start: datetime
    valid_end: datetime


DEFAULT_CALENDAR = [
    CalendarFold(i + 1, f"valid_{s}", datetime(2025, 1, 6), datetime.fromisoformat(s),
                 datetime.fromisoformat(e))
    for i, (s, e) in enumerate([("2025-01-26", "2025-02-05"), ("2025-02-05", "2025-02-15"),
                                ("2025-02-15", "2025-02-25"), ("2025-02-25", "2025-03-07")])
]


def calendar_tag(df: DataFrame, folds: Sequence[CalendarFold] = tuple(DEFAULT_CALENDAR),
                 ts: str = "ts", check: bool = True) -> DataFrame:
    """Tag rows with calendar folds by timestamp; checks leakage and empty sides.

    The check is one aggregation over the tagged rows (min / max / count per
    fold and role).
    """
    t = F.col(ts)
    items = []
    for f in folds:
        ts0 = F.lit(f.train_start).cast("timestamp_ntz")
        vs = F.lit(f.valid_start).cast("timestamp_ntz")
        ve = F.lit(f.valid_end).cast("timestamp_ntz")
        items.append(F.when((t >= ts0) & (t < vs), F.struct(
            F.lit(f.fold).alias("fold"), F.lit(f.label).alias("fold_label"), F.lit("train").alias("role"))))
        items.append(F.when((t >= vs) & (t < ve), F.struct(
            F.lit(f.fold).alias("fold"), F.lit(f.label).alias("fold_label"), F.lit("valid").alias("role"))))
    tagged = (df.select("*", F.explode(F.filter(F.array(*items), lambda s: s.isNotNull())).alias("_f"))
              .select("*", F.col("_f.fold").cast("int").alias("fold"), "_f.fold_label", "_f.role").drop("_f"))
    if check:
        stats = {(r["fold"], r["role"]): r for r in tagged.groupBy("fold", "role").agg(
            F.count(F.lit(1)).alias("n"), F.min(ts).alias("lo"), F.max(ts).alias("hi")).collect()}
        for f in folds:
            tr, va = stats.get((f.fold, "train")), stats.get((f.fold, "valid"))
            if tr is None or va is None:
                raise ValueError(f"calendar fold {f.fold} has an empty side")
            if tr["hi"] >= va["lo"]:
                raise ValueError(f"calendar fold {f.fold}: training time reaches validation time")
    return tagged


_SERIES_SQL = """
WITH b AS (SELECT DISTINCT bar_id, ts FROM bars),
s AS (SELECT bar_id, ts, row_number() OVER (ORDER BY ts, bar_id) - 1 AS pos, count(*) OVER () AS n FROM b)
"""

# DuckDB statement of split_holdout (fraction 0.2, gap 0).
SPLIT_HOLDOUT_SQL = _SERIES_SQL + """,
v AS (SELECT greatest(1, CAST(round_even(any_value(n) * 0.2, 0) AS BIGINT)) AS v, any_value(n) AS n FROM s)
SELECT s.bar_id, s.pos, 1 AS fold, CASE WHEN s.pos >= v.n - v.v THEN 'valid' ELSE 'train' END AS role
FROM s, v
"""

# DuckDB statement of split_expanding (5 folds, no gap).
SPLIT_EXPANDING_SQL = _SERIES_SQL + """,
k AS (SELECT range AS i FROM range(1, 6)),
bd AS (SELECT k.i AS fold,
         CAST(floor(k.i * (any_value(s.n) / 6.0)) AS BIGINT) AS lo,
         CASE WHEN k.i + 1 = 6 THEN any_value(s.n) ELSE CAST(floor((k.i + 1) * (any_value(s.n) / 6.0)) AS BIGINT) END AS hi
       FROM k, s GROUP BY k.i)
SELECT CAST(bd.fold AS INTEGER) AS fold, s.bar_id, s.pos, 'train' AS role FROM bd JOIN s ON s.pos < bd.lo
UNION ALL
SELECT CAST(bd.fold AS INTEGER), s.bar_id, s.pos, 'valid' FROM bd JOIN s ON s.pos >= bd.lo AND s.pos < bd.hi
"""

# DuckDB statement of split_purged (6 groups, gap 1).
SPLIT_PURGED_SQL = _SERIES_SQL + """,
g AS (SELECT range AS g FROM range(2, 6)),
bd AS (SELECT g.g - 1 AS fold,
         CAST(floor((g.g - 1) * (any_value(s.n) / 6.0)) AS BIGINT) AS tr_hi,
         CAST(floor(g.g * (any_value(s.n) / 6.0)) AS BIGINT) AS lo,
         CASE WHEN g.g + 1 = 6 THEN any_value(s.n) ELSE CAST(floor((g.g + 1) * (any_value(s.n) / 6.0)) AS BIGINT) END AS hi
       FROM g, s GROUP BY g.g)
SELECT CAST(bd.fold AS INTEGER) AS fold, s.bar_id, s.pos, 'train' AS role FROM bd JOIN s ON s.pos < bd.tr_hi
UNION ALL
SELECT CAST(bd.fold AS INTEGER), s.bar_id, s.pos, 'valid' FROM bd JOIN s ON s.pos >= bd.lo AND s.pos < bd.hi
"""

# DuckDB statement of split_calendar with the default folds (training from 2025-01-06, ten-day validation spans).
SPLIT_CALENDAR_SQL = """
WITH b AS (SELECT DISTINCT bar_id, ts FROM bars),
f AS (SELECT fold, CAST(vs AS TIMESTAMP) AS vs, CAST(ve AS TIMESTAMP) AS ve FROM (VALUES
        (1, '2025-01-26', '2025-02-05'), (2, '2025-02-05', '2025-02-15'),
        (3, '2025-02-15', '2025-02-25'), (4, '2025-02-25', '2025-03-07')) t(fold, vs, ve))
SELECT CAST(f.fold AS INTEGER) AS fold, 'valid_' || strftime(f.vs, '%Y-%m-%d') AS fold_label, b.bar_id, 'train' AS role
FROM f JOIN b ON b.ts >= TIMESTAMP '2025-01-06' AND b.ts < f.vs
UNION ALL
SELECT CAST(f.fold AS INTEGER), 'valid_' || strftime(f.vs, '%Y-%m-%d'), b.bar_id, 'valid'
FROM f JOIN b ON b.ts >= f.vs AND b.ts < f.ve
"""
