"""Boosted trees: patience, one task against several, penalties, classes, storage, importance."""

from __future__ import annotations

import math
import threading
import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickforge.ml import boosting
from tickforge.ml.boosting import BoostResult, BoostSettings, at_once, bin_edges, fit_boosted, gain_importance
from tickforge.ml.growth import Grower, Rows
from tickforge.operators.splits import DEFAULT_CALENDAR
from tickforge.plans import modeling, workflows

FEATURES = ["f0", "f1", "f2"]
SETTINGS = BoostSettings(rate=0.1, max_depth=3, rounds=400, min_leaf_rows=5, feature_fraction=1.0,
                         row_fraction=1.0, l2=1.0, stop_metric="rmse", patience=10)


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows: the label depends on f0 only; f2 is missing or infinite on some rows.
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 3))
    y = 2.0 * np.sign(x[:, 0]) + 0.3 * x[:, 0] + rng.normal(scale=0.5, size=900)
    x[rng.random(900) < 0.05, 2] = np.nan
    x[rng.random(900) < 0.05, 2] = np.inf
    rows = pd.DataFrame({"row": np.arange(900), "f0": x[:, 0], "f1": x[:, 1], "f2": x[:, 2], "label": y})
    df = spark.createDataFrame(rows).repartition(4).persist()
    return df.where("row < 600"), df.where("row >= 600")


@pytest.fixture(scope="module")
def fitted(planted):
    return fit_boosted(planted[0], FEATURES, SETTINGS, valid=planted[1])


def rmse(model: BoostResult, df) -> float:
    return math.sqrt(model.predict(df, "p").agg(F.avg((F.col("p") - F.col("label")) ** 2)).first()[0])


def test_a_fit_ends_by_patience_and_keeps_the_best_iteration(planted, fitted):
    assert len(fitted.curve) == fitted.best_iteration + SETTINGS.patience < SETTINGS.rounds
    assert fitted.curve[fitted.best_iteration - 1] == max(fitted.curve)
    assert math.isclose(rmse(fitted, planted[1]), -max(fitted.curve), rel_tol=1e-9)
    assert rmse(fitted, planted[1]) < 0.6 < planted[1].agg(F.stddev("label")).first()[0] / 2


def test_several_tasks_fit_the_same_trees_as_one(planted):
    short = replace(SETTINGS, rounds=2, max_depth=2)
    one, several = (fit_boosted(planted[0], FEATURES, short, valid=planted[1], task_rows=n) for n in (10_000, 300))
    assert (one.nodes["feature"] == several.nodes["feature"]).all()
    assert np.allclose(one.nodes["threshold"], several.nodes["threshold"])
    assert np.allclose(one.nodes["value"], several.nodes["value"]) and np.allclose(one.curve, several.curve)


def test_several_tasks_exchange_sums_without_waiting_for_the_barrier(planted):
    start = time.monotonic()
    fit_boosted(planted[0], FEATURES, replace(SETTINGS, rounds=60, stop_metric="none"), task_rows=300)
    assert time.monotonic() - start < 60  # a barrier message takes a second, and each round needs several sums


def test_large_nodes_are_counted_two_features_at_a_time():
    rng = np.random.default_rng(4)
    bins, slope, curve = rng.integers(0, 7, (5, 9000)).astype(np.uint8), rng.normal(size=9000), rng.random(9000)
    rows = Rows(bins, slope, curve, np.zeros(9000, bool))
    found = Grower(rows, 7, 1, SETTINGS, np.asarray).histogram(np.arange(1, 9000), slope, curve)
    want = [[[x[1:][f[1:] == k].sum() for k in range(7)] for f in bins] for x in (slope, curve, np.ones(9000))]
    assert np.allclose(found, want)


def test_nodes_of_any_size_are_counted_together():
    rng = np.random.default_rng(5)
    bins, slope = rng.integers(0, 7, (5, 9000)).astype(np.uint8), rng.normal(size=9000)
    grower = Grower(Rows(bins, slope, np.ones(9000), np.zeros(9000, bool)), 7, 1, SETTINGS, np.asarray)
    grower.use(np.array([0, 2, 3]))
    nodes = [np.arange(10, 50), np.arange(1000, 8000), np.arange(0), np.arange(8000, 9000)]
    for at, found in zip(nodes, grower.histograms(nodes, slope + 1j), strict=True):
        want = [[[x[at][bins[f][at] == k].sum() for k in range(7)] for f in (0, 2, 3)] for x in (slope, np.ones(9000))]
        assert np.allclose(found, want)


def test_fits_side_by_side_share_the_tasks():
    def tasks(rows):
        return lambda: boosting._tasks(rows, 50_000, 8)

    assert (tasks(270_000)(), tasks(20_000)(), tasks(9_000_000)()) == (6, 1, 8)
    assert at_once([tasks(270_000)] * 4) == [2] * 4
    assert at_once([lambda: at_once([tasks(270_000)] * 2)] * 4) == [[1, 1]] * 4
    assert at_once([tasks(2_700_000)] * 4) == [6] * 4  # no task holds more rows than it should


def test_larger_fits_get_more_tasks_and_no_slot_stays_idle():
    def tasks(rows):
        return lambda: boosting._tasks(rows, 20_000, 8)

    folds = [90_000, 135_000, 180_000, 225_000, 270_000]
    assert at_once([tasks(n) for n in folds], sizes=folds) == [1, 1, 2, 2, 2]
    assert at_once([lambda: at_once([tasks(90_000), tasks(270_000)], sizes=[1, 3])] * 2, sizes=[1, 1]) == [[1, 3]] * 2
    assert at_once([tasks(n) for n in folds * 2], sizes=folds * 2) == [1] * 10  # more than run at a time


def test_of_many_fits_the_largest_start_first():
    started = []
    assert at_once([lambda k=k: started.append(k) or k for k in range(5)], most=1, sizes=[2, 9, 4, 7, 1]) == [0, 1, 2, 3, 4]
    assert started == [1, 3, 2, 0, 4]


def test_several_gradients_are_counted_as_each_alone():
    rng = np.random.default_rng(8)
    bins, weight = rng.integers(0, 7, (5, 9000)).astype(np.uint8), rng.random(9000)
    grower = Grower(Rows(bins, weight, weight, np.zeros(9000, bool)), 7, 3, SETTINGS, np.asarray)
    gradients, nodes = rng.normal(size=(3, 9000)) + 1j * weight, [np.arange(100), np.arange(200, 8900)]
    for gradient, found in zip(gradients, grower.planes(nodes, gradients), strict=True):
        for at, sums in zip(nodes, found, strict=True):
            want = [[[x[at][f[at] == k].sum() for k in range(7)] for f in bins] for x in (gradient.real, weight, np.ones(9000))]
            assert np.allclose(sums, want)


def test_stored_trees_give_every_row_its_leaf():
    x = np.array([[0.0, 5.0], [2.0, 5.0], [2.0, np.nan], [np.inf, 0.0]])
    nodes = {"feature": [[0, -1, 1, -1, -1], [-1] * 5], "threshold": [[1.0, 0, 6.0, 0, 0], [0.0] * 5],
             "left": [[1, 0, 3, 0, 0], [0] * 5], "right": [[2, 0, 4, 0, 0], [0] * 5], "value": [[0, 1.0, 0, 2.0, 3.0], [10.0] * 5]}
    nodes = {k: np.array(v) for k, v in nodes.items()}
    assert boosting._evaluated(x, nodes, 2, np.array([0.5])).tolist() == [[11.5], [12.5], [13.5], [12.5]]
    assert boosting._evaluated(x, nodes, 2, np.zeros(2)).tolist() == [[1, 10], [2, 10], [3, 10], [2, 10]]


def test_edges_are_quantiles_of_the_values_present(spark, monkeypatch):
    x = np.random.default_rng(6).normal(size=5000)
    x[:50], x[50:90] = np.nan, np.inf
    df = spark.createDataFrame(pd.DataFrame({"x": x, "none": np.nan})).repartition(3)
    levels, present = np.arange(1, 64) / 64, x[~np.isnan(x)]
    found = bin_edges(df, ["x", "none"], 64)
    assert (found[0] == np.unique(np.quantile(present, levels, method="inverted_cdf"))).all() and not len(found[1])
    monkeypatch.setattr(boosting, "RANKED", 500)
    ranks = np.searchsorted(np.sort(present), bin_edges(df, ["x"], 64)[0], side="right") / len(present)
    assert abs(ranks - levels[: len(ranks)]).max() <= 1 / 500


def test_first_split_is_the_best_of_all(planted):
    model = fit_boosted(planted[0], FEATURES[:2], replace(SETTINGS, rounds=1, leaves=2, max_depth=None, rate=1.0, l1=2.0))
    rows = planted[0].toPandas()
    y = rows["label"].to_numpy() - rows["label"].mean()

    def score(part):
        return max(abs(part.sum()) - 2, 0) ** 2 / (len(part) + 1)

    gains = {(k, v): score(y[low]) + score(y[~low]) - score(y) for k, f in enumerate(FEATURES[:2])
             for v in np.quantile(rows[f], np.arange(1, 64) / 64, method="inverted_cdf")
             for low in [rows[f].to_numpy() <= v] if 5 <= low.sum() <= len(y) - 5}
    (feature, value), gain = max(gains.items(), key=lambda x: x[1])
    assert (model.nodes["feature"][0, 0], model.nodes["threshold"][0, 0]) == (feature, value)
    assert math.isclose(model.nodes["gain"][0, 0], gain, rel_tol=1e-9)
    left = y[rows[FEATURES[feature]].to_numpy() <= value]
    assert math.isclose(model.nodes["value"][0, 1], np.sign(left.sum()) * (abs(left.sum()) - 2) / (len(left) + 1), rel_tol=1e-9)


def test_penalties_change_the_model(planted, fitted):
    for other in (replace(SETTINGS, l2=50.0), replace(SETTINGS, l1=20.0)):
        changed = fit_boosted(planted[0], FEATURES, other, valid=planted[1])
        assert abs(changed.nodes["value"][0]).max() < abs(fitted.nodes["value"][0]).max()


def test_importance_is_total_gain(planted, fitted):
    found = dict(gain_importance(fitted))
    assert list(found) == FEATURES and max(found, key=found.get) == "f0"
    flat = [df.withColumn("f1", F.lit(1.0)) for df in planted]
    assert dict(gain_importance(fit_boosted(flat[0], FEATURES, SETTINGS, valid=flat[1])))["f1"] == 0


def test_a_stored_booster_predicts_the_same(spark, planted, fitted, tmp_path):
    fitted.save(spark, f"{tmp_path}/model")
    again = BoostResult.load(spark, f"{tmp_path}/model")
    both = again.predict(fitted.predict(planted[1], "a"), "b")
    assert both.where("a <> b or a is null or isnan(a)").isEmpty()
    assert (again.features, again.settings, again.best_iteration) == (FEATURES, SETTINGS, fitted.best_iteration)


def test_classes_stop_on_log_loss_and_sum_to_one(planted):
    kind = F.when(F.col("label") > 2, 1).when(F.col("label") < -2, 2).otherwise(0)
    train, valid = (df.withColumn("kind", kind).withColumn("w", kind + 1.0) for df in planted)
    model = fit_boosted(train, FEATURES, replace(SETTINGS, stop_metric="log_loss"), "kind", valid, "w", classes=3)
    assert len(model.curve) == model.best_iteration + SETTINGS.patience < SETTINGS.rounds
    shares = model.predict_classes(valid, ["a", "b", "c"]).select("kind", "a", "b", "c").toPandas()
    p = shares[["a", "b", "c"]].to_numpy()
    assert np.allclose(p.sum(axis=1), 1, atol=1e-12)
    loss = -np.log(p[np.arange(len(p)), shares["kind"]]).mean()
    assert math.isclose(loss, -max(model.curve), rel_tol=1e-9) and loss < 0.8


def test_rows_too_few_to_split_give_the_mean(planted):
    few = planted[0].limit(8)
    model = fit_boosted(few, FEATURES, replace(SETTINGS, min_leaf_rows=200), valid=planted[1])
    assert math.isclose(model.predict(few, "p").first()["p"], few.agg(F.avg("label")).first()[0], rel_tol=1e-9)


def test_calendar_folds_are_fitted_side_by_side(spark, monkeypatch):
    days = pd.date_range(min(f.train_start for f in DEFAULT_CALENDAR), max(f.valid_end for f in DEFAULT_CALENDAR), freq="D")
    x = np.random.default_rng(7).normal(size=len(days))
    bars = spark.createDataFrame(pd.DataFrame({"bar_id": np.arange(len(days)), "ts": days, "x": x, "label": 2 * x}))
    monkeypatch.setattr(workflows, "feature_table_build", lambda *a, side, **k: side.update(score=None) or bars)
    monkeypatch.setattr(workflows, "read_spec", lambda *a: {"final": ["x"]})
    shared, fit = [], workflows.fit_boosted
    monkeypatch.setattr(workflows, "fit_boosted", lambda *a, **k: shared.append(boosting.SIDE_BY_SIDE.get()) or fit(*a, **k))
    side = {}
    found = workflows.out_of_fold_predictions(spark, "", rounds=2, side=side).toPandas()
    folds = len(DEFAULT_CALENDAR)
    assert shared == [folds] * folds
    assert [name for name, _, _ in side["best_iterations"]] == ["ridge", "least_squares", "gbt"] * folds
    assert found.groupby(["model", "fold"]).size().groupby("fold").nunique().eq(1).all() and found["fold"].nunique() == folds
    assert np.allclose(found["prediction"][found["model"] == "least_squares"], found["label"][found["model"] == "least_squares"])


def test_tail_detector_and_experts_are_fitted_at_once(spark, monkeypatch):
    both = threading.Barrier(2, timeout=30)
    tables = {"experts": "bar_id long, pos_residual_pred double, neg_residual_pred double",
              "gates": "bar_id long, p_normal double, p_pos_extreme double, p_neg_extreme double"}

    def fit(name, row):
        return lambda *a: both.wait() >= 0 and spark.createDataFrame([(k, *row) for k in range(20)], tables[name])

    preds = spark.createDataFrame([(k, "gbt_main", float(k), float(k)) for k in range(20)],
                                  "bar_id long, model string, y_true double, y_pred double")
    monkeypatch.setattr(modeling, "read_table", lambda *a: preds)
    monkeypatch.setattr(modeling, "_train_valid_with_base", lambda *a: (None, None))
    monkeypatch.setattr(modeling, "residual_expert_fit", fit("experts", (1.0, -1.0)))
    monkeypatch.setattr(modeling, "tail_detector_fit", fit("gates", (0.2, 0.5, 0.3)))
    found = modeling.two_stage_tail_correction(spark, "").toPandas()
    assert len(found) == 20 and np.allclose(found["correction"], 0.5 - 0.3)
