"""Feature selection: label correlation, pairwise correlation, correlation
clusters and medoids, and fold-stable importance.

Label correlations are one wide aggregation.  The pairwise matrix is built
from pairwise-complete sufficient statistics: every partition accumulates
counts, sums, sums of squares and cross-products with NumPy, one row per
feature; the rows are summed per feature by Spark, so merging is spread over
reducers.  Only the d x d statistics reach the driver.  Clusters are
connected components found by minimum-label propagation with Spark joins.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.vectors import sum_vectors
from tickforge.functions.numeric import is_finite
from tickforge.operators.features import MARKET_FEATURE_NAMES, market_features
from tickforge.session import materialize
from tickforge.sources.tables import MARKET_FIELDS, X_NAME, distinct_bars, x_columns

MARKET_12 = list(MARKET_FIELDS) + MARKET_FEATURE_NAMES

# Decimals of the absolute correlation that decide its rank.
RANK_DECIMALS = 12


def feature_group(c):
    """'public_market', 'derived_market', 'anonymous_x' or 'other' by name."""
    col = F.col(c)
    return (F.when(col.isin(*MARKET_FIELDS), "public_market")
            .when(col.isin(*MARKET_FEATURE_NAMES), "derived_market")
            .when(col.rlike(X_NAME.pattern), "anonymous_x").otherwise("other"))


def label_correlations(df: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """Signed Pearson of each feature with the label over finite pairs; 0 when undefined."""
    feats = list(features)
    shift = _centres(df, [*feats, label])
    narrow = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate([*feats, label])])
    sums = sum_vectors(narrow.mapInPandas(_label_moments_fn(shift), "i long, v array<double>"))
    n, x, y, xx, yy, xy = np.array([sums.get(i, [0.0] * 6) for i in range(len(feats))]).reshape(-1, 6).T
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        var_x, var_y = n * xx - x * x, n * yy - y * y
        corr = (n * xy - x * y) / np.sqrt(var_x * var_y)
    bad = (n < 2) | ~(var_x > 0) | ~(var_y > 0) | ~np.isfinite(corr)
    corr = np.clip(np.where(bad, 0.0, corr), -1.0, 1.0)
    rows = [(f, float(corr[i]), i) for i, f in enumerate(feats)]
    return df.sparkSession.createDataFrame(rows, "feature string, corr double, _ord int")


def default_features(df: DataFrame) -> list[str]:
    return x_columns(df) + [c for c in MARKET_12 if c in df.columns]


def feature_target_correlation(bars: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Correlation with the label per feature, ranked by absolute value."""
    data = market_features(distinct_bars(bars))
    feats = list(features) if features is not None else default_features(data)
    c = label_correlations(data, feats)
    # Correlations that agree to 12 decimals are ties (features sharing one
    # dominant row differ only by rounding noise); ties go by name.
    w = Window.partitionBy(F.lit(1)).orderBy(F.round("abs_corr", RANK_DECIMALS).desc_nulls_last(), F.col("feature"))
    return (c.select("feature", feature_group("feature").alias("group"), "corr",
                     F.abs("corr").alias("abs_corr"))
            .withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank"))


def correlation_by_group(target_corr: DataFrame) -> DataFrame:
    """Count, mean, median and max absolute correlation per feature group."""
    g = target_corr.groupBy("group").agg(
        F.count(F.lit(1)).cast("long").alias("feature_count"), F.avg("abs_corr").alias("mean_abs_corr"),
        F.median("abs_corr").alias("median_abs_corr"), F.max("abs_corr").alias("max_abs_corr"))
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("max_abs_corr").desc_nulls_last(), F.col("group"))
    return g.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


def low_signal_filter(target_corr: DataFrame, threshold: float = 1e-4) -> DataFrame:
    a = F.col("abs_corr")
    status = (F.when(a.isNull() | F.isnan(a), F.lit(None))
              .when(a > F.lit(threshold), "kept").otherwise("dropped"))
    return target_corr.select("feature", "abs_corr", status.alias("status"))


def _centres(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """A coarse median of the finite values of each column."""
    found = df.agg(*[F.percentile_approx(F.when(is_finite(c), F.col(c).cast("double")), 0.5, 100).alias(f"m{i}")
                     for i, c in enumerate(columns)]).first()
    return np.array([x if x is not None else 0.0 for x in found])


def _label_moments_fn(shift: np.ndarray):
    """Count, sums, squares and products with the last column, for each other column over finite pairs."""
    def run(batches):
        total = np.zeros((len(shift) - 1, 6))
        for pdf in batches:
            values = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            ok = np.isfinite(values[:, :-1]) & np.isfinite(values[:, -1:])
            x = np.where(ok, values[:, :-1] - shift[:-1], 0.0)
            y = np.where(ok, values[:, -1:] - shift[-1], 0.0)
            total += np.stack([z.sum(axis=0) for z in (ok, x, y, x * x, y * y, x * y)], axis=1)
        if total[:, 0].any():
            yield pd.DataFrame({"i": np.arange(len(total), dtype=np.int64), "v": list(total)})
    return run


def _pair_moments_fn(features: list[str], shift: np.ndarray):
    d = len(features)

    def run(batches):
        n = np.zeros((d, d))
        s = np.zeros((d, d))
        q = np.zeros((d, d))
        p = np.zeros((d, d))
        seen = False
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=np.float64, na_value=np.nan)
            m = np.isfinite(x)
            xz = np.where(m, x - shift, 0.0)
            mf = m.astype(np.float64)
            n += mf.T @ mf
            s += xz.T @ mf
            q += (xz * xz).T @ mf
            p += xz.T @ xz
            seen = True
        if seen:
            rows = np.concatenate([n, s, q, p], axis=1)
            yield pd.DataFrame({"i": np.arange(d, dtype=np.int64), "v": list(rows)})
    return run


def signed_correlations(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Pairwise-complete Pearson matrix (d x d) of ``features``; 0 where undefined.

    Two passes: an approximate median per feature, then per-partition NumPy
    moments of the values shifted by it, summed per feature row by Spark.
    The formulas are exact for any shift; the shift only sets precision.  A
    median stays inside the bulk of the values, so a few huge values on rows
    that a pair leaves out cannot cancel away that pair's spread (a mean
    would be dragged towards them).  A coarse sketch (accuracy 100) is enough
    for a centre and keeps this pass cheap.
    """
    feats = list(features)
    d = len(feats)
    shift = _centres(df, feats)
    narrow = df.select(*[F.col(c).cast("double").alias(c) for c in feats])
    parts = narrow.mapInPandas(_pair_moments_fn(feats, shift), "i long, v array<double>")
    summed = sum_vectors(parts)
    rows = {i: np.array(v) for i, v in summed.items()}
    mat = np.stack([rows[i] for i in range(d)]) if rows else np.zeros((d, 4 * d))
    n, s, q, p = (mat[:, k * d:(k + 1) * d] for k in range(4))
    # Row i, column j: statistics of x_i over rows where x_i and x_j are finite.
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        cov = n * p - s * s.T
        var_i = n * q - s * s
        var_j = var_i.T
        corr = cov / np.sqrt(var_i * var_j)
    bad = (n < 2) | ~(var_i > 0) | ~(var_j > 0) | ~np.isfinite(corr)
    corr = np.clip(np.where(bad, 0.0, corr), -1.0, 1.0)
    return corr


def correlation_stats(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Absolute pairwise-complete Pearson matrix with a unit diagonal."""
    corr = np.abs(signed_correlations(df, features))
    np.fill_diagonal(corr, 1.0)
    return corr


def correlation_edges(spark, features: Sequence[str], corr: np.ndarray) -> DataFrame:
    feats = list(features)
    rows = [(a, b, float(corr[i, j])) for i, a in enumerate(feats) for j, b in enumerate(feats)]
    return spark.createDataFrame(rows, "feature_a string, feature_b string, abs_corr double")


def correlation_matrix(bars: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Absolute pairwise Pearson of the X features as ``(feature_a, feature_b, abs_corr)``."""
    data = distinct_bars(bars)
    feats = list(features) if features is not None else x_columns(data)
    return correlation_edges(bars.sparkSession, feats, correlation_stats(data, feats))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(feature, component)`` where component is the smallest member name as text.

    Each round takes the smallest label among the neighbours over an undirected
    edge list ``(a, b)``, then the label of that label, which shortens chains by
    half.  It ends when no label changes.
    """
    und = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    und = materialize(und)
    labels = materialize(nodes.select(F.col("feature"), F.col("feature").alias("label")))
    changed = 1
    while changed:
        offers = und.join(labels.withColumnRenamed("feature", "b"), "b").select(
            F.col("a").alias("feature"), "label")
        near = materialize(labels.unionByName(offers).groupBy("feature").agg(F.min("label").alias("label")))
        jump = near.select(F.col("feature").alias("label"), F.col("label").alias("next"))
        new = materialize(near.join(jump, "label", "left").select(
            "feature", F.least("label", "next").alias("label")))
        changed = new.join(labels.withColumnRenamed("label", "old"), "feature").where(
            F.col("label") != F.col("old")).count()
        labels = new
    return labels.withColumnRenamed("label", "component")


def correlation_clusters(edges: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Connected components of the graph ``abs_corr >= threshold``; ids from 1
    in text order of each cluster's smallest member."""
    nodes = edges.select(F.col("feature_a").alias("feature")).distinct()
    strong = edges.where((F.col("feature_a") != F.col("feature_b")) & (F.col("abs_corr") >= F.lit(threshold)))
    comp = connected_components(nodes, strong.select(F.col("feature_a").alias("a"), F.col("feature_b").alias("b")))
    w = Window.partitionBy(F.lit(1)).orderBy("component")
    return comp.select("feature", F.dense_rank().over(w).cast("int").alias("cluster_id"))


def cluster_membership(clusters: DataFrame) -> DataFrame:
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("int").alias("cluster_size"))
    return clusters.join(sizes, "cluster_id")


def cluster_size_stats(clusters: DataFrame, threshold: float) -> DataFrame:
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(
        F.lit(float(threshold)).alias("threshold"), F.count(F.lit(1)).cast("int").alias("cluster_count"),
        F.min("n").cast("int").alias("min_size"), F.median("n").cast("double").alias("median_size"),
        F.avg("n").alias("mean_size"), F.max("n").cast("int").alias("max_size"),
        F.count_if(F.col("n") == 1).cast("int").alias("singleton_count"))


def cluster_medoids(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Per cluster the member with the highest mean abs correlation to all
    members (itself included), to 12 decimals; ties to the smallest name."""
    mem = cluster_membership(clusters)
    pairs = (edges.join(mem.select(F.col("feature").alias("feature_a"), "cluster_id"), "feature_a")
             .join(mem.select(F.col("feature").alias("feature_b"), F.col("cluster_id").alias("cb")), "feature_b")
             .where(F.col("cluster_id") == F.col("cb")))
    score = pairs.groupBy("cluster_id", F.col("feature_a").alias("feature")).agg(
        F.round(F.avg("abs_corr"), 12).alias("score"))
    w = Window.partitionBy("cluster_id").orderBy(F.col("score").desc(), F.col("feature"))
    med = score.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("cluster_id", F.col("feature").alias("medoid"))
    return (mem.join(med, "cluster_id")
            .select("cluster_id", "feature", "medoid", "cluster_size", (F.col("feature") == F.col("medoid")).alias("is_medoid"))
            .orderBy("cluster_id", "feature"))


def medoid_threshold_scan(edges: DataFrame, thresholds: Sequence[float] = (0.5, 0.6, 0.7),
                          target: tuple[int, int] = (40, 70), centre: int = 55,
                          side: dict | None = None) -> DataFrame:
    """Cluster count per threshold; choose the last threshold in range, else the
    count nearest ``centre`` (first listed on ties)."""
    counts = []
    for t in thresholds:
        cl = correlation_clusters(edges, t)
        counts.append((float(t), cl.agg(F.countDistinct("cluster_id")).first()[0]))
        if side is not None:
            side.setdefault("clusters", {})[float(t)] = cl
    lo, hi = target
    in_range = [lo <= c <= hi for _, c in counts]
    if any(in_range):
        chosen = max(i for i, ok in enumerate(in_range) if ok)
    else:
        chosen = min(range(len(counts)), key=lambda i: (abs(counts[i][1] - centre), i))
    rows = [(t, int(c), ok, i == chosen) for i, ((t, c), ok) in enumerate(zip(counts, in_range))]
    if side is not None:
        side["chosen_threshold"] = counts[chosen][0]
    return edges.sparkSession.createDataFrame(
        rows, "threshold double, cluster_count int, in_range boolean, chosen boolean")


def fold_top_features(importance: DataFrame, k: int = 20, keys: Sequence[str] = ("run_id", "fold")) -> DataFrame:
    """Top ``k`` features per run and fold by importance, then name."""
    w = Window.partitionBy(*keys).orderBy(F.col("importance").desc(), F.col("feature"))
    return (importance.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select(*keys, "feature", "importance", "rank"))


def stable_features(top: DataFrame, min_folds: int = 3, run_key: str = "run_id") -> DataFrame:
    s = top.groupBy(run_key, "feature").agg(F.countDistinct("fold").cast("int").alias("fold_count"))
    s = s.where(F.col("fold_count") >= min_folds)
    w = Window.partitionBy(run_key).orderBy(F.col("fold_count").desc(), F.col("feature"))
    return s.withColumn("rank", F.row_number().over(w).cast("int")).orderBy(run_key, "rank")


def importance_summary(top: DataFrame, run_key: str = "run_id") -> DataFrame:
    s = top.groupBy(run_key, "feature").agg(
        F.countDistinct("fold").cast("int").alias("fold_count"), F.avg("importance").alias("mean_importance"),
        F.max("importance").alias("max_importance"), F.min("rank").cast("int").alias("best_rank"))
    w = Window.partitionBy(run_key).orderBy(F.col("fold_count").desc(), F.col("mean_importance").desc(),
                                            F.col("feature"))
    return s.withColumn("rank", F.row_number().over(w).cast("int")).orderBy(run_key, "rank")


def importance_vs_correlation(importance: DataFrame, target_corr: DataFrame) -> DataFrame:
    total = importance.groupBy("feature").agg(F.sum("importance").alias("importance"))
    j = total.join(target_corr.select("feature", "abs_corr"), "feature", "left")
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("importance").desc(), F.col("feature"))
    return j.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


def top_feature_overlap(imp_vs_corr: DataFrame, target_corr: DataFrame, k: int = 30) -> DataFrame:
    a = imp_vs_corr.where(F.col("rank") <= k).select("feature", F.col("rank").alias("importance_rank"))
    b = target_corr.where(F.col("rank") <= k).select("feature", F.col("rank").alias("corr_rank"))
    return a.join(b, "feature").orderBy("importance_rank")


_TOP_SQL = """
WITH i AS (SELECT DISTINCT run_id, fold, feature, importance FROM importance_runs),
top AS (SELECT run_id, fold, feature, importance,
          CAST(row_number() OVER (PARTITION BY run_id, fold ORDER BY importance DESC, feature) AS INTEGER) AS rank
        FROM i QUALIFY rank <= 20)
"""

# DuckDB statement of fold_top_features (k = 20).
FOLD_TOP_FEATURES_SQL = _TOP_SQL + "SELECT run_id, fold, feature, importance, rank FROM top"

# DuckDB statement of stable_features (top 20 in at least 3 folds).
STABLE_FEATURES_SQL = _TOP_SQL + """,
c AS (SELECT run_id, feature, CAST(count(DISTINCT fold) AS INTEGER) AS fold_count FROM top
      GROUP BY run_id, feature HAVING count(DISTINCT fold) >= 3)
SELECT run_id, feature, fold_count,
  CAST(row_number() OVER (PARTITION BY run_id ORDER BY fold_count DESC, feature) AS INTEGER) AS rank
FROM c
"""

# DuckDB statement of importance_summary over top-20 appearances.
IMPORTANCE_SUMMARY_SQL = _TOP_SQL + """,
c AS (SELECT run_id, feature, CAST(count(DISTINCT fold) AS INTEGER) AS fold_count,
        avg(importance) AS mean_importance, max(importance) AS max_importance,
        CAST(min(rank) AS INTEGER) AS best_rank FROM top GROUP BY run_id, feature)
SELECT run_id, feature, fold_count, mean_importance, max_importance, best_rank,
  CAST(row_number() OVER (PARTITION BY run_id ORDER BY fold_count DESC, mean_importance DESC, feature) AS INTEGER)
    AS rank
FROM c
"""


# The 48 anonymous signals, the five raw market fields and the seven derived market features.
_X48 = [f"X{i}" for i in range(1, 49)]
_DERIVED_SQL = {
    "book_total_qty": "b + a", "trade_total_qty": "u + s", "book_imbalance": "(b - a) / (b + a + 1e-6)",
    "trade_imbalance": "(u - s) / (u + s + 1e-6)", "volume_per_book_qty": "v / (b + a + 1e-6)",
    "volume_per_trade_qty": "v / (u + s + 1e-6)", "log_volume": "ln(1 + greatest(v, 0.0))",
}

_LABEL_CORR_SQL = """
WITH r AS (SELECT DISTINCT ON (bar_id) bar_id, CAST(label AS DOUBLE) AS y,
             CAST(bid_qty AS DOUBLE) AS b, CAST(ask_qty AS DOUBLE) AS a, CAST(buy_qty AS DOUBLE) AS u,
             CAST(sell_qty AS DOUBLE) AS s, CAST(volume AS DOUBLE) AS v, """ + ", ".join(
    f"CAST({x} AS DOUBLE) AS {x}" for x in _X48) + """ FROM bars),
w AS (SELECT bar_id, y, b AS bid_qty, a AS ask_qty, u AS buy_qty, s AS sell_qty, v AS volume, """ + ", ".join(
    f"{e} AS {n}" for n, e in _DERIVED_SQL.items()) + ", " + ", ".join(_X48) + """ FROM r),
l AS (UNPIVOT w ON COLUMNS(* EXCLUDE (bar_id, y)) INTO NAME feature VALUE x),
k AS (SELECT feature, y, x FROM l WHERE isfinite(x) AND isfinite(y)),
c AS (SELECT feature, CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
                           THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) ELSE 0.0 END AS corr
      FROM k GROUP BY feature),
f AS (SELECT DISTINCT feature FROM l),
ftc AS (SELECT f.feature,
          CASE WHEN f.feature IN ('bid_qty', 'ask_qty', 'buy_qty', 'sell_qty', 'volume') THEN 'public_market'
               WHEN f.feature IN (""" + ", ".join(f"'{n}'" for n in _DERIVED_SQL) + """) THEN 'derived_market'
               WHEN regexp_full_match(f.feature, 'X[0-9]+') THEN 'anonymous_x' ELSE 'other' END AS "group",
          coalesce(c.corr, 0.0) AS corr, abs(coalesce(c.corr, 0.0)) AS abs_corr,
          CAST(row_number() OVER (ORDER BY round(abs(coalesce(c.corr, 0.0)), 12) DESC, f.feature) AS INTEGER) AS rank
        FROM f LEFT JOIN c ON c.feature = f.feature)
"""

# DuckDB statement of feature_target_correlation.
FEATURE_TARGET_CORRELATION_SQL = _LABEL_CORR_SQL + 'SELECT feature, "group", corr, abs_corr, rank FROM ftc'

# DuckDB statement of correlation_by_group.
CORRELATION_BY_GROUP_SQL = _LABEL_CORR_SQL + """
SELECT "group", CAST(count(*) AS BIGINT) AS feature_count, avg(abs_corr) AS mean_abs_corr,
  median(abs_corr) AS median_abs_corr, max(abs_corr) AS max_abs_corr,
  CAST(row_number() OVER (ORDER BY max(abs_corr) DESC, "group") AS INTEGER) AS rank
FROM ftc GROUP BY "group"
"""

# DuckDB statement of low_signal_filter (threshold 1e-4).
LOW_SIGNAL_FILTER_SQL = _LABEL_CORR_SQL + """
SELECT feature, abs_corr, CASE WHEN corr IS NULL OR (NOT isfinite(corr) AND NOT isinf(corr)) THEN NULL
                               WHEN abs_corr > 1e-4 THEN 'kept' ELSE 'dropped' END AS status
FROM ftc
"""

_IMPORTANCE_CORR_SQL = _LABEL_CORR_SQL + """,
ivc AS (SELECT i.feature, i.importance, ftc.abs_corr,
          CAST(row_number() OVER (ORDER BY i.importance DESC, i.feature) AS INTEGER) AS rank
        FROM (SELECT feature, sum(importance) AS importance FROM importance_runs GROUP BY feature) i
        LEFT JOIN ftc ON ftc.feature = i.feature)
"""

# DuckDB statement of importance_vs_correlation.
IMPORTANCE_VS_CORRELATION_SQL = _IMPORTANCE_CORR_SQL + "SELECT feature, importance, abs_corr, rank FROM ivc"

# DuckDB statement of top_feature_overlap (top 30 on both sides).
TOP_FEATURE_OVERLAP_SQL = _IMPORTANCE_CORR_SQL + """
SELECT ivc.feature, ivc.rank AS importance_rank, ftc.rank AS corr_rank
FROM ivc JOIN ftc ON ftc.feature = ivc.feature WHERE ivc.rank <= 30 AND ftc.rank <= 30
"""

# DuckDB statement of correlation_matrix over X1..X48 (diagonal 1, undefined pairs 0).
CORRELATION_MATRIX_SQL = """
WITH r AS (SELECT DISTINCT ON (bar_id) bar_id, """ + ", ".join(f"CAST({x} AS DOUBLE) AS {x}" for x in _X48) + """
           FROM bars),
l AS (SELECT * FROM (UNPIVOT r ON COLUMNS(* EXCLUDE (bar_id)) INTO NAME f VALUE x) WHERE isfinite(x)),
n AS (SELECT DISTINCT f FROM r UNPIVOT INCLUDE NULLS (x FOR f IN (COLUMNS(* EXCLUDE (bar_id))))),
p AS (SELECT a.f AS fa, c.f AS fb, a.x AS xa, c.x AS xb FROM l a JOIN l c ON c.bar_id = a.bar_id),
m AS (SELECT fa, fb, CASE WHEN count(*) >= 2 AND stddev_pop(xa) > 0 AND stddev_pop(xb) > 0
                          THEN abs(covar_pop(xa, xb) / (stddev_pop(xa) * stddev_pop(xb))) ELSE 0.0 END AS v
      FROM p GROUP BY fa, fb)
SELECT na.f AS feature_a, nb.f AS feature_b, CASE WHEN na.f = nb.f THEN 1.0 ELSE coalesce(m.v, 0.0) END AS abs_corr
FROM n na CROSS JOIN n nb LEFT JOIN m ON m.fa = na.f AND m.fb = nb.f
"""

def _clusters_sql(threshold: float) -> str:
    """Each feature's cluster is named by the smallest member reachable through edges
    abs_corr >= threshold; ids follow those names as text."""
    return """
WITH RECURSIVE cm AS (""" + CORRELATION_MATRIX_SQL + f"""),
e AS (SELECT feature_a AS a, feature_b AS b FROM cm WHERE feature_a <> feature_b AND abs_corr >= {threshold!r}),
nodes AS (SELECT DISTINCT feature_a AS f FROM cm),
reach(f, r) AS (SELECT f, f FROM nodes UNION SELECT reach.f, e.b FROM reach JOIN e ON e.a = reach.r),
comp AS (SELECT f, min(r) AS root FROM reach GROUP BY f)
SELECT f AS feature, CAST(dense_rank() OVER (ORDER BY root) AS INTEGER) AS cluster_id FROM comp
"""


# DuckDB statement of correlation_clusters at threshold 0.6.
CORRELATION_CLUSTERS_SQL = _clusters_sql(0.6)

# DuckDB statement of cluster_size_stats at threshold 0.6.
CLUSTER_SIZE_STATS_SQL = """
WITH cl AS (""" + CORRELATION_CLUSTERS_SQL + """),
sizes AS (SELECT cluster_id, count(*) AS n FROM cl GROUP BY cluster_id)
SELECT 0.6 AS threshold, CAST(count(*) AS INTEGER) AS cluster_count, CAST(min(n) AS INTEGER) AS min_size,
  CAST(median(n) AS DOUBLE) AS median_size, avg(n) AS mean_size, CAST(max(n) AS INTEGER) AS max_size,
  CAST(count(*) FILTER (WHERE n = 1) AS INTEGER) AS singleton_count
FROM sizes
"""

# DuckDB statement of cluster_medoids: the member with the highest mean abs_corr to its cluster (itself
# included), ties to the smallest name.
CLUSTER_MEDOIDS_SQL = """
WITH cl AS (""" + CORRELATION_CLUSTERS_SQL + """),
cm AS (""" + CORRELATION_MATRIX_SQL + """),
sc AS (SELECT a.cluster_id, a.feature, round(avg(cm.abs_corr), 12) AS score, count(*) AS n
       FROM cl a JOIN cl b ON b.cluster_id = a.cluster_id
       JOIN cm ON cm.feature_a = a.feature AND cm.feature_b = b.feature
       GROUP BY a.cluster_id, a.feature),
md AS (SELECT cluster_id, feature AS medoid FROM (
         SELECT cluster_id, feature, row_number() OVER (PARTITION BY cluster_id ORDER BY score DESC, feature) AS k
         FROM sc) WHERE k = 1)
SELECT sc.cluster_id, sc.feature, md.medoid, CAST(sc.n AS INTEGER) AS cluster_size, sc.feature = md.medoid AS is_medoid
FROM sc JOIN md ON md.cluster_id = sc.cluster_id
"""

# DuckDB statement of medoid_threshold_scan: cluster counts at 0.5, 0.6 and 0.7, target range 40..70; the last
# threshold in range is chosen, else the one whose count is nearest 55 (first listed on ties).
MEDOID_THRESHOLD_SCAN_SQL = """
WITH c AS (""" + "\n  UNION ALL ".join(
    f"SELECT {i} AS o, {t!r} AS threshold, CAST(max(cluster_id) AS INTEGER) AS cluster_count FROM ({_clusters_sql(t)})"
    for i, t in enumerate((0.5, 0.6, 0.7))) + """),
r AS (SELECT *, cluster_count BETWEEN 40 AND 70 AS in_range FROM c),
pick AS (SELECT coalesce((SELECT max(o) FROM r WHERE in_range),
                         (SELECT o FROM r ORDER BY abs(cluster_count - 55), o LIMIT 1)) AS o)
SELECT r.threshold, r.cluster_count, r.in_range, r.o = pick.o AS chosen FROM r, pick
"""
