"""Dense positions over ordered data without a single-task window.

``Window.orderBy`` without a partition key sends every row to one task, and a
window partitioned by instrument sends a whole hot instrument to one task.
:func:`dense_index` instead range-partitions on the ordering keys (balanced by
sampling), numbers rows inside each sorted partition, and adds per-partition
offsets taken from a table with one row per (partition, group), which is tiny.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.session import default_parallelism, materialize

# Rows of a per-(partition, group) statistics table we still broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting it only after checking its size.

    ``small`` should be a cheap, materialized aggregate; its row count is taken
    first and a broadcast hint is only given under ``max_rows``.  Above that,
    Spark's planner picks a shuffle join.
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def dense_index(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                index_col: str = "pos", dedupe_cols: Sequence[str] | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based position per group, in ``order_cols`` order.

    ``order_cols`` (with ``group_cols``) must identify a row after the optional
    de-duplication on ``dedupe_cols``, which must contain every ordering and
    grouping column so that it needs no extra shuffle.  The result is
    materialized once, so all consumers see the same positions.
    """
    spark = df.sparkSession
    keys = [*group_cols, *order_cols]
    parts = num_partitions or default_parallelism(spark)
    ranged = df.repartitionByRange(parts, *keys)
    if dedupe_cols:
        missing = set(keys) - set(dedupe_cols)
        if missing:
            raise ValueError(f"dedupe columns must include the ordering keys; missing {sorted(missing)}")
        ranged = ranged.dropDuplicates(list(dedupe_cols))
    ordered = ranged.sortWithinPartitions(*keys)
    # monotonically_increasing_id holds the partition id in the upper 31 bits
    # and the record number inside the (sorted) partition in the lower 33 bits.
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)).drop("_mid")
    tagged = materialize(tagged)

    stats = (tagged.groupBy("_part", *group_cols)
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")))
    before = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0)))
    before = before.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        "_part", *group_cols, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_offset"))
    stats = materialize(stats)
    out = join_small(tagged, stats, ["_part", *group_cols])
    return (out.withColumn(index_col, F.col("_offset") + F.col("_local") - F.col("_first"))
            .drop("_part", "_local", "_first", "_offset"))


def bar_series(bars: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The training series: one row per ``bar_id`` ordered by ``ts`` then ``bar_id``.

    Re-delivered bars repeat the whole row, so de-duplicating on
    ``(bar_id, ts)`` keeps exactly one copy.  Adds ``pos``.
    """
    src = bars if columns is None else bars.select(*dict.fromkeys(["bar_id", "ts", *columns]))
    return dense_index(src, ["ts", "bar_id"], dedupe_cols=["bar_id", "ts"], index_col="pos")


def instrument_series(bars: DataFrame, columns: Sequence[str] | None = None,
                      index_col: str = "idx") -> DataFrame:
    """Distinct bars with a dense position per instrument in (ts, bar_id) order."""
    src = bars if columns is None else bars.select(
        *dict.fromkeys(["bar_id", "instrument", "ts", *columns]))
    return dense_index(src, ["ts", "bar_id"], group_cols=["instrument"],
                       dedupe_cols=["bar_id", "instrument", "ts"], index_col=index_col)


# DuckDB statement of scan_ordered's key columns: dense position in (ts, bar_id) order.
SCAN_ORDERED_SQL = """
SELECT row_number() OVER (ORDER BY ts, bar_id) - 1 AS pos, bar_id, instrument, label
FROM (SELECT DISTINCT ON (bar_id) bar_id, ts, instrument, label FROM bars)
"""

# DuckDB statement of scan_timestamped's key columns.
SCAN_TIMESTAMPED_SQL = """
SELECT ts AS "timestamp", bar_id, instrument, label
FROM (SELECT DISTINCT ON (bar_id) bar_id, ts, instrument, label FROM bars) ORDER BY ts, bar_id
"""
