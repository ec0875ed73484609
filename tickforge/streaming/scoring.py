"""Scoring bars as they arrive: every bar once, however often or late it is delivered."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.functions.numeric import is_finite
from tickforge.ml.linear import LinearModel

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def score_stream(arriving: DataFrame, model: LinearModel, path: str, checkpoint: str) -> StreamingQuery:
    """Start scoring a stream of bars into the Parquet table ``path`` until all that has arrived is done.

    The ids of all bars seen are kept in the stream's state (on disk, spread
    over the executors) and never expire, so a bar that comes again adds nothing
    and one that comes late is not lost.  The sink commits whole batches:
    started again with the same ``checkpoint``, the stream goes on where it
    stopped, without loss or repeats.  Rows are ``bar_id``, ``ts``, ``y_pred``
    and ``scored``; bars with a missing or non-finite feature have ``scored``
    false and no prediction.
    """
    spark = arriving.sparkSession
    good = reduce(and_, [is_finite(F.col(f).cast("double")) for f in model.features])
    rows = arriving.select("bar_id", "ts", *model.features).dropDuplicates(["bar_id"]).select(
        "bar_id", "ts", F.when(good, model.predict_expr()).alias("y_pred"), good.alias("scored"))
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS)
    try:  # the running query keeps the setting that it started with
        return rows.writeStream.format("parquet").partitionBy("scored").option("path", path).option(
            "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def scored_bars(spark: SparkSession, path: str) -> DataFrame:
    """Predictions that a stream has committed so far."""
    return spark.read.parquet(path).where(F.col("scored").cast("boolean")).select("bar_id", "ts", "y_pred")


def quarantined_bars(spark: SparkSession, path: str) -> DataFrame:
    """Bars that a stream could not score, each once."""
    return spark.read.parquet(path).where(~F.col("scored").cast("boolean")).select("bar_id", "ts")
