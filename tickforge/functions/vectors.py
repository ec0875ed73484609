"""Summing per-partition statistic vectors across a cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS = 64


def _added(vectors: Column) -> Column:
    rest = F.slice(vectors, F.lit(2), F.size(vectors))
    return F.aggregate(rest, F.get(vectors, F.lit(0)), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))


def sum_vectors(parts: DataFrame) -> dict[int, list[float]]:
    """Element-wise sum of ``(i long, v array<double>)`` rows per ``i``.

    Whole vectors are added in two levels: first within 64 groups of
    partitions, then across the groups, so no task holds the vectors of all
    partitions.  The result is a small matrix of statistics, not data.
    """
    dealt = parts.select("i", "v", F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("part"))
    some = dealt.groupBy("i", "part").agg(_added(F.collect_list("v")).alias("v"))
    return {r["i"]: r["v"] for r in some.groupBy("i").agg(_added(F.collect_list("v")).alias("v")).collect()}
