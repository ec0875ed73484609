"""Late bars merged into a stored temporal feature table, without building it again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.operators.temporal import temporal_feature_set
from tickforge.session import materialize
from tickforge.sources.series import instrument_series
from tickforge.sources.tables import distinct_bars

REACH = 10  # rows of its instrument that a bar of the recorded recipe looks back


def merge_late_bars(stored: DataFrame, delivery: DataFrame, reach: int = REACH) -> tuple[DataFrame, DataFrame]:
    """Merge a delivery of raw bars into a table of :func:`temporal_feature_set` (recorded recipe).

    A new bar shifts the lags and means of the ``reach`` bars after it in its
    instrument.  Only these and the new bars are computed, from the ``reach``
    bars before them; all other rows keep their stored values.  Finding them
    sorts keys only.  Returns the merged table, and its rows that are new or
    whose features were computed again, with ``change`` 'new' or 'changed'.
    Bars that the table has already, and repeats within a delivery, add nothing.
    """
    keys = ["bar_id", "instrument", "ts"]
    fresh = materialize(distinct_bars(delivery).join(stored.select("bar_id"), "bar_id", "left_anti"))
    order = materialize(instrument_series(
        stored.select(*keys, F.lit(False).alias("_new")).unionByName(fresh.select(*keys, F.lit(True).alias("_new"))), ["_new"]))
    near = order.where("_new").select("instrument", F.col("idx").alias("_at"), F.explode(
        F.sequence(F.col("idx") - reach, F.col("idx") + reach)).alias("idx"))
    near = near.groupBy("instrument", "idx").agg(F.max(F.col("idx") >= F.col("_at")).alias("_touched"))
    near = materialize(order.join(near, ["instrument", "idx"]).select("bar_id", "_new", "_touched"))
    around = stored.select(delivery.columns).join(near, "bar_id", "left_semi").unionByName(fresh.select(delivery.columns))
    computed = temporal_feature_set(around).join(near.where("_touched").drop("_touched"), "bar_id")
    changes = materialize(computed.withColumn("change", F.when(F.col("_new"), "new").otherwise("changed")).drop("_new"))
    kept = stored.join(changes.select("bar_id"), "bar_id", "left_anti")
    return kept.unionByName(changes.select(stored.columns)), changes
