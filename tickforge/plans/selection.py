"""Feature-selection jobs: correlations, clusters, medoids and importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import selection as sel, stability
from tickforge.operators.features import MARKET_FEATURE_NAMES, market_features
from tickforge.session import materialize
from tickforge.sources.tables import MARKET_FIELDS, distinct_bars, read_table, x_columns


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bars")


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed label correlation of X1..X48 and the 12 market features, ranked."""
    return sel.feature_target_correlation(_bars(spark, data_dir))


def correlation_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute label correlation summarised per feature group."""
    return sel.correlation_by_group(sel.feature_target_correlation(_bars(spark, data_dir)))


def low_signal_filter(spark: SparkSession, data_dir: str, threshold: float = 1e-4) -> DataFrame:
    """Features kept or dropped by absolute label correlation."""
    return sel.low_signal_filter(sel.feature_target_correlation(_bars(spark, data_dir)), threshold)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute pairwise correlation of the X features as an edge table."""
    return sel.correlation_matrix(_bars(spark, data_dir))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.correlation_matrix(_bars(spark, data_dir)).cache()


def correlation_clusters(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Connected components of the X features at an absolute-correlation threshold."""
    return sel.correlation_clusters(_edges(spark, data_dir), threshold).orderBy("feature")


def cluster_size_stats(spark: SparkSession, data_dir: str, threshold: float = 0.6,
                       side: dict | None = None) -> DataFrame:
    """Size summary of the clusters; membership with sizes as a side output."""
    clusters = sel.correlation_clusters(_edges(spark, data_dir), threshold)
    if side is not None:
        side["membership"] = sel.cluster_membership(clusters)
    return sel.cluster_size_stats(clusters, threshold)


def cluster_medoids(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """One representative feature per cluster."""
    edges = _edges(spark, data_dir)
    return sel.cluster_medoids(sel.correlation_clusters(edges, threshold), edges)


def medoid_threshold_scan(spark: SparkSession, data_dir: str, side: dict | None = None) -> DataFrame:
    """Cluster counts at 0.5, 0.6 and 0.7 and the chosen threshold.

    The side output ``medoid_features`` holds the chosen medoids that pass the
    low-signal filter, plus the 12 market features.
    """
    bars = _bars(spark, data_dir)
    edges = sel.correlation_matrix(bars).cache()
    inner: dict = {}
    scan = sel.medoid_threshold_scan(edges, side=inner)
    if side is not None:
        t = inner["chosen_threshold"]
        med = sel.cluster_medoids(inner["clusters"][t], edges).where("is_medoid").select("feature")
        kept = sel.low_signal_filter(sel.feature_target_correlation(bars)).where(F.col("status") == "kept")
        x_kept = med.join(kept.select("feature"), "feature")
        market = spark.createDataFrame([(m,) for m in sel.MARKET_12], "feature string")
        side["medoid_features"] = x_kept.unionByName(market).distinct().orderBy("feature")
    return scan


def _importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "importance_runs").dropDuplicates(["run_id", "fold", "feature"])


def fold_top_features(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top 20 features per run and fold."""
    return sel.fold_top_features(_importance(spark, data_dir), k).orderBy("run_id", "fold", "rank")


def stable_features(spark: SparkSession, data_dir: str, k: int = 20, min_folds: int = 3) -> DataFrame:
    """Features in the top 20 of at least three folds of a run."""
    return sel.stable_features(sel.fold_top_features(_importance(spark, data_dir), k), min_folds)


def importance_summary(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Folds, mean and max importance and best rank over top-20 appearances."""
    return sel.importance_summary(sel.fold_top_features(_importance(spark, data_dir), k))


def importance_vs_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total importance beside absolute label correlation per feature."""
    corr = sel.feature_target_correlation(_bars(spark, data_dir))
    return sel.importance_vs_correlation(read_table(spark, data_dir, "importance_runs"), corr)


def top_feature_overlap(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Features in both the top 30 by importance and by absolute correlation."""
    corr = sel.feature_target_correlation(_bars(spark, data_dir)).cache()
    ivc = sel.importance_vs_correlation(read_table(spark, data_dir, "importance_runs"), corr)
    return sel.top_feature_overlap(ivc, corr, k)


def x_names(spark: SparkSession, data_dir: str) -> list[str]:
    return x_columns(distinct_bars(_bars(spark, data_dir)))


def time_window_stability(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which features keep their relation to the label from week to week."""
    names = [*x_columns(read_table(spark, data_dir, "bars")), *MARKET_FIELDS, *MARKET_FEATURE_NAMES]
    weekly = materialize(stability.window_correlations(market_features(distinct_bars(read_table(spark, data_dir, "bars"))), names))
    if out_dir:
        weekly.write.parquet(f"{out_dir}/window_correlations")
    return stability.window_stability(weekly)
