"""Split bounds, summaries, linear models, blends and selection steps."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tickforge.operators import metrics, quality, selection, splits
from tickforge.plans.workflows import tree_count


def test_split_known_answers():
    n = 525_886
    h = splits.holdout_bounds(n)
    assert h.train_end == 420_709 and h.valid_start == 420_709
    assert [f.valid_start for f in splits.expanding_folds(n, 5)] == [87647, 175295, 262943, 350590, 438238]
    purged = splits.purged_folds(n)
    assert [f.train_end - 1 for f in purged] == [87646, 175294, 262942, 350589]
    assert [f.valid_start for f in purged] == [175295, 262943, 350590, 438238]
    assert splits.holdout_bounds(10, 0.25).valid_rows == 2
    with pytest.raises(ValueError):
        splits.holdout_bounds(9)


def test_stability_summary_known_answer(spark):
    ps = [0.7654777653658464, 0.7577452098781892, 0.7862750430406045, 0.8756352005130438]
    folds = spark.createDataFrame([("m", i + 1, p, 1.0, 1.0) for i, p in enumerate(ps)],
                                  "model string, fold int, pearson double, rmse double, mae double")
    row = metrics.stability_summary(folds).first()
    assert abs(row["pearson_mean"] - 0.796283304699421) < 1e-15
    assert abs(row["pearson_std"] - 0.0469868457036914) < 1e-15
    assert abs(row["stability_score"] - 0.7727898818475752) < 1e-15


def test_tree_count():
    assert tree_count([2828, 1572, 161, 1682], 3000) == 1627
    assert tree_count([None, 0], 40) == 40


def test_regime_edges(spark):
    rows = [(i, "gbt_main", float(v), 0.0) for i, v in enumerate(range(1, 21))]
    preds = spark.createDataFrame(rows, "bar_id bigint, model string, y_true double, y_pred double")
    th = metrics.regime_thresholds(preds)
    assert th.q80 == np.quantile(np.arange(1, 21), 0.8)
    stats = {r["regime"]: r["sample_count"] for r in metrics.regime_stats(preds, th).collect()}
    assert sum(stats.values()) == 20
    exact = spark.createDataFrame([(th.q80,)], "a double").select(th.regime(F.col("a"))).first()[0]
    assert exact == "normal"


def test_constant_prediction_has_null_pearson(spark):
    preds = spark.createDataFrame([(i, "c", float(i), 1.0) for i in range(5)],
                                  "bar_id bigint, model string, y_true double, y_pred double")
    row = metrics.regression_metrics(preds).first()
    assert row["pearson"] is None and row["rmse"] > 0


def test_nan_prediction_propagates(spark):
    preds = spark.createDataFrame([(1, "m", 1.0, float("nan")), (2, "m", 2.0, 2.5), (3, "m", 3.0, 2.0)],
                                  "bar_id bigint, model string, y_true double, y_pred double")
    row = metrics.regression_metrics(preds).first()
    assert np.isnan(row["rmse"]) and row["pearson"] is not None
    s = metrics.prediction_summary(preds).first()
    assert np.isnan(s["max"]) and np.isnan(s["min"]) and s["has_nonfinite"]


def _design(rng, n=400):
    x = rng.normal(size=(n, 4)) * [1.0, 10.0, 0.1, 3.0] + [0, 5, -1, 2]
    y = x @ [0.5, -0.1, 2.0, 0.0] + rng.normal(size=n)
    return x, y


def test_alignment_reports_missing_and_mismatch(spark):
    rows = [(1, "a", 1.0, 0.0), (2, "a", 2.0, 0.0), (1, "b", 1.0 + 1e-9, 0.0)]
    preds = spark.createDataFrame(rows, "bar_id bigint, model string, y_true double, y_pred double")
    kinds = sorted(r["kind"] for r in quality.prediction_alignment(preds).collect())
    assert kinds == ["missing_in_model", "row_count", "y_true_mismatch"]
    with pytest.raises(ValueError):
        quality.prediction_alignment(preds, strict=True)


def test_fingerprint_ignores_order_and_counts_repeats(spark):
    df = spark.createDataFrame([(1, "a", float("nan")), (2, None, 1.5), (2, None, 1.5)], "k bigint, s string, v double")
    a = quality.table_fingerprint(df, "t").first()["content_hash"]
    b = quality.table_fingerprint(df.repartition(3).orderBy(F.desc("k")), "t").first()["content_hash"]
    c = quality.table_fingerprint(df.limit(2), "t").first()["content_hash"]
    assert a == b and a != c


def test_clusters_merge_chains(spark):
    edges = [("X1", "X2", 0.7), ("X2", "X3", 0.65), ("X1", "X3", 0.1), ("X4", "X10", 0.9)]
    names = ["X1", "X2", "X3", "X4", "X10", "X5"]
    rows = [(a, a, 1.0) for a in names]
    for a, b, c in edges:
        rows += [(a, b, c), (b, a, c)]
    seen = {(a, b) for a, b, _ in rows}
    rows += [(a, b, 0.0) for a in names for b in names if (a, b) not in seen]
    e = spark.createDataFrame(rows, "feature_a string, feature_b string, abs_corr double")
    cl = {r["feature"]: r["cluster_id"] for r in selection.correlation_clusters(e, 0.6).collect()}
    assert cl["X1"] == cl["X2"] == cl["X3"] == 1        # smallest member X1
    assert cl["X10"] == cl["X4"] == 2                   # 'X10' < 'X4' as text
    assert cl["X5"] == 3
    med = {r["feature"]: r["medoid"] for r in selection.cluster_medoids(
        selection.correlation_clusters(e, 0.6), e).collect()}
    assert med["X1"] == "X2" and med["X4"] == "X10"
