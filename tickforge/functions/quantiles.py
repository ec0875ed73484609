"""Exact quantiles with linear interpolation, computed by distributed sorting.

Spark's ``percentile`` keeps every distinct value of a group in one buffer,
which does not survive a global quantile over billions of rows.  Here the
values are range-partitioned and densely numbered (:func:`dense_index`); only
the two order statistics around each requested level are picked out.  Groups
whose size is checked to be small use Spark's exact ``percentile`` instead.  The
result equals NumPy's default ``quantile`` and DuckDB's ``quantile_cont``:
with ``h = (n - 1) * q``, ``v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)])``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.sources.series import dense_index, join_small

# Largest group whose values one task may buffer for an exact in-memory
# percentile; larger groups take the distributed sort.
IN_MEMORY_GROUP_LIMIT = 2_000_000


def _level_name(q: float) -> str:
    return "q" + (f"{q:.6f}".rstrip("0").rstrip(".").replace("0.", "", 1) if q < 1 else "100")


def quantiles(df: DataFrame, value_col: str, levels: Sequence[float],
              group_cols: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """One row per group with one column per level (NULL for an empty group).

    Nulls are ignored.  ``names`` gives the output column names; by default
    ``q8`` for 0.8, ``q95`` for 0.95 and so on.
    """
    names = list(names) if names else [_level_name(q) for q in levels]
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    sizes = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    largest = sizes.agg(F.max("_n")).first()[0] or 0
    if largest <= IN_MEMORY_GROUP_LIMIT:
        # Every group is small enough for one task: exact in-memory percentile.
        out = vals.groupBy(*group_cols).agg(*[F.percentile("_v", float(q)).alias(n) for q, n in zip(levels, names)])
        if not group_cols:
            one = df.sparkSession.range(1).select(F.lit(0).alias("_g"))
            out = one.join(out.withColumn("_g", F.lit(0)), "_g", "left").drop("_g")
        return out
    indexed = dense_index(vals, ["_v"], group_cols=group_cols, index_col="_pos")
    sizes = indexed.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    # Positions each level needs: a tiny table of groups x levels.
    lv = F.explode(F.array(*[F.struct(F.lit(i).alias("_lvl"), F.lit(float(q)).alias("_q"))
                             for i, q in enumerate(levels)])).alias("_l")
    need = (sizes.select(*group_cols, "_n", lv)
            .select(*group_cols, "_n", "_l._lvl", "_l._q")
            .withColumn("_h", (F.col("_n") - 1).cast("double") * F.col("_q"))
            .withColumn("_lo", F.floor("_h").cast("long"))
            .withColumn("_hi", F.ceil("_h").cast("long")))
    pos_need = need.select(*group_cols, "_lvl", F.explode(F.array("_lo", "_hi")).alias("_pos")).distinct()
    picked = join_small(indexed, pos_need, [*group_cols, "_pos"])
    joined = picked.join(need, [*group_cols, "_lvl"])
    per_level = (joined.groupBy(*group_cols, "_lvl", "_h", "_lo")
                 .agg(F.max(F.when(F.col("_pos") == F.col("_lo"), F.col("_v"))).alias("_vlo"),
                      F.max(F.when(F.col("_pos") == F.col("_hi"), F.col("_v"))).alias("_vhi"))
                 .withColumn("_val", F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))))
    wide = per_level.groupBy(*group_cols).pivot("_lvl", list(range(len(levels)))).agg(F.first("_val"))
    out = wide.select(*group_cols, *[F.col(str(i)).alias(n) for i, n in enumerate(names)])
    if not group_cols:
        # Keep one row even for empty input.
        one = df.sparkSession.range(1).select(F.lit(0).alias("_g"))
        out = one.join(out.withColumn("_g", F.lit(0)), "_g", "left").drop("_g")
    return out


def quantile_values(df: DataFrame, value_col: str, levels: Sequence[float]) -> list[float | None]:
    """Global quantiles brought to the driver (a handful of numbers)."""
    row = quantiles(df, value_col, levels, names=[f"l{i}" for i in range(len(levels))]).first()
    return [row[f"l{i}"] for i in range(len(levels))]
