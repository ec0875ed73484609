"""How steady the relation between each feature and the label is over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.numeric import is_finite


def window_correlations(bars: DataFrame, features: Sequence[str], window: str = "week") -> DataFrame:
    """Pearson correlation with the label per calendar window and feature, null where it is undefined.

    One pass sums up co-moments of all features per window; tasks merge them,
    so that a window of any size is spread over all of them.  Bars count for a
    feature where it and the label are finite.
    """
    y = F.col("label").cast("double")

    def correlation(feature: str):
        x = F.col(feature).cast("double")
        a, b = F.when(is_finite(y) & is_finite(x), x), F.when(is_finite(x) & is_finite(y), y)
        return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)).alias(feature)

    wide = bars.groupBy(F.date_trunc(window, "ts").alias("window")).agg(*[correlation(f) for f in features])
    return wide.unpivot(["window"], list(features), "feature", "corr").withColumn(
        "corr", F.when(is_finite("corr"), F.col("corr")))


def window_stability(correlations: DataFrame) -> DataFrame:
    """Mean, spread and sign of each feature's correlations over its windows, and a score that rewards steadiness."""
    mean = F.avg("corr").over(Window.partitionBy("feature"))
    same = (F.signum("corr") == F.signum("_mean")).cast("double")
    return correlations.withColumn("_mean", mean).groupBy("feature").agg(
        F.count("corr").cast("int").alias("window_count"), F.first("_mean").alias("corr_mean"),
        F.stddev_pop("corr").alias("corr_std"), F.min("corr").alias("corr_min"), F.max("corr").alias("corr_max"),
        F.avg(same).alias("same_sign_share")).withColumn(
        "stability_score", F.abs("corr_mean") - 0.5 * F.col("corr_std"))
