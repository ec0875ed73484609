"""End-to-end workflows: the feature table, cross-validation on time folds,
tuning, feature-set selection and comparison, refits and reports.

All fits run on Spark (see :mod:`tickforge.plans.modeling`); folds are
filters on the dense series position or on timestamps, never a shuffle.
"""

from __future__ import annotations

import json
import math
import statistics
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions.numeric import is_finite
from tickforge.ml.boosting import BoostSettings, at_once, fit_boosted, gain_importance as _gains
from tickforge.ml.linear import fit_least_squares, fit_ridge
from tickforge.operators import ensemble, metrics, quality, reports, selection, splits
from tickforge.operators.allowlist import time_allowlist_filter
from tickforge.operators.distribution import feature_drift, label_stats
from tickforge.operators.features import (MARKET_FEATURE_NAMES, MICROSTRUCTURE_NAMES, ROW_STATS, beyond_float,
                                          market_features,
                                          microstructure_features, precision_downcast, precision_plan,
                                          rowwise_group_stats)
from tickforge.operators.temporal import temporal_feature_set
from tickforge.plans import modeling as mdl
from tickforge.plans.features import read_spec
from tickforge.session import materialize
from tickforge.sources import storage
from tickforge.sources.submission import attach_to_template
from tickforge.sources.tables import MARKET_FIELDS, float_columns, read_table, x_columns

# ---------------------------------------------------------------------------
# Feature table
# ---------------------------------------------------------------------------


def validate_spec(spec: dict, raw_columns: Sequence[str]) -> list[str]:
    """Check list lengths, repeated final names and producibility; return final names."""
    windows = list(spec["windows"])
    for side in ("negative", "positive"):
        if windows and len(spec[side]) < max(windows):
            raise ValueError(f"{side} list has {len(spec[side])} names, fewer than window {max(windows)}")
    final = list(spec["final"])
    repeated = sorted({f for f in final if final.count(f) > 1})
    if repeated:
        raise ValueError(f"repeated final feature names: {', '.join(repeated)}")
    aggregates = {f"{side}_features_{k}_{s}" for side in ("Negative", "Positive") for k in windows for s in ROW_STATS}
    producible = set(raw_columns) | set(MICROSTRUCTURE_NAMES) | aggregates
    unknown = [f for f in final if f not in producible]
    if unknown:
        raise ValueError(f"final features that cannot be produced: {', '.join(unknown)}")
    return final


def _feature_rows(df: DataFrame, spec: dict, plan: dict[str, str], key: str, keep: Sequence[str]) -> DataFrame:
    rounded = precision_downcast(df, plan)
    derived = microstructure_features(rounded, key_cols=(key,))
    final = list(spec["final"])
    aggs = [f for f in final if f.startswith(("Negative_features_", "Positive_features_"))]
    wide = rowwise_group_stats(derived, spec["negative"], spec["positive"], spec["windows"], only=aggs)
    return wide.select(*keep, *[F.col(f).cast("double").alias(f) for f in final])


def _checked_float_table(rows: DataFrame, keep: Sequence[str], final: Sequence[str], what: str,
                         require_rows: bool) -> DataFrame:
    rows = materialize(rows)
    stats = rows.agg(F.count(F.lit(1)).alias("n"),
                     *[F.count_if(beyond_float(F.col(f))).alias(f"b{i}") for i, f in enumerate(final)]).first()
    if require_rows and not stats["n"]:
        raise ValueError(f"the {what} feature table is empty")
    over = [f for i, f in enumerate(final) if stats[f"b{i}"]]
    if over:
        raise ValueError(f"{what} values beyond the float range in: {', '.join(over)}")
    return rows.select(*keep, *[F.col(f).cast("float").alias(f) for f in final])


def build_feature_tables(bars: DataFrame, score: DataFrame, spec: dict, sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training (allow-listed) and scoring feature tables named by the spec."""
    raw = float_columns(bars)
    final = validate_spec(spec, raw)
    train_plan = precision_plan(bars, raw)
    kept = time_allowlist_filter(bars, sheet)
    train_rows = _feature_rows(kept, spec, train_plan, "bar_id", ["bar_id", "ts", "label"])
    train = _checked_float_table(train_rows.withColumn("label", F.col("label").cast("float")),
                                 ["bar_id", "ts", "label"], final, "training", True)
    score_plan = precision_plan(score, float_columns(score))
    score_rows = _feature_rows(score, spec, score_plan, "score_id", ["score_id"])
    scored = _checked_float_table(score_rows, ["score_id"], final, "scoring", False)
    return train, scored


def _spec_record(spec: dict, train: DataFrame, score: DataFrame) -> str:
    return json.dumps({"spec": {k: spec[k] for k in ("windows", "negative", "positive", "final")},
                       "train_columns": train.columns, "score_columns": score.columns}, sort_keys=True)


def feature_table_build(spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False,
                        side: dict | None = None) -> DataFrame:
    """Build (or reuse) the training and scoring feature tables.

    With ``out_dir`` both tables are written as Parquet with a record of the
    spec; a later call with the same spec reuses them unless ``force``.
    """
    spec = read_spec(spark, data_dir)
    bars = read_table(spark, data_dir, "bars")
    score = read_table(spark, data_dir, "score_bars")
    sheet = read_table(spark, data_dir, "allowed_minutes")
    if out_dir and not force and storage.path_exists(spark, f"{out_dir}/_spec"):
        stored = spark.read.json(f"{out_dir}/_spec").first()["record"]
        train = spark.read.parquet(f"{out_dir}/train")
        scored = spark.read.parquet(f"{out_dir}/score")
        if stored == _spec_record(spec, train, scored):
            if side is not None:
                side.update(score=scored, reused=True)
            return train
    train, scored = build_feature_tables(bars, score, spec, sheet)
    if out_dir:
        train.write.parquet(f"{out_dir}/train")
        scored.write.parquet(f"{out_dir}/score")
        spark.createDataFrame([(_spec_record(spec, train, scored),)], "record string").coalesce(1).write.mode(
            "overwrite").json(f"{out_dir}/_spec")
        train, scored = spark.read.parquet(f"{out_dir}/train"), spark.read.parquet(f"{out_dir}/score")
    if side is not None:
        side.update(score=scored, reused=False)
    return train


def ols_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least squares on the allow-listed feature table; scores every scoring row."""
    side: dict = {}
    train = feature_table_build(spark, data_dir, side=side)
    final = read_spec(spark, data_dir)["final"]
    model = fit_least_squares(train, final)
    out = model.transform(side["score"], "prediction").select("score_id", "prediction")
    if out_dir:
        out.orderBy("score_id").write.option("header", True).csv(f"{out_dir}/ols_submission")
    return out


def migration_verify(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the feature tables and compare them with a recorded build.

    The first build records shapes and content hashes; the forced rebuild is
    compared by fingerprint and cell by cell.  One row per check.
    """
    root = storage.work_dir(spark, out_dir, "migration")
    side: dict = {}
    feature_table_build(spark, data_dir, out_dir=f"{root}/recorded", force=True, side=side)
    recorded_train = spark.read.parquet(f"{root}/recorded/train")
    recorded_score = spark.read.parquet(f"{root}/recorded/score")
    rec = quality.table_fingerprint(recorded_train, "train").unionByName(
        quality.table_fingerprint(recorded_score, "score")).collect()
    side2: dict = {}
    train = feature_table_build(spark, data_dir, out_dir=f"{root}/rebuilt", force=True, side=side2)
    score = side2["score"]
    now = {r["table_name"]: r for r in quality.table_fingerprint(train, "train").unionByName(
        quality.table_fingerprint(score, "score")).collect()}
    rows = []
    for r in rec:
        a = now[r["table_name"]]
        for field in ("row_count", "column_count", "content_hash"):
            rows.append(("fingerprint", r["table_name"], field, str(r[field]), str(a[field]), r[field] == a[field]))
    diff_train = quality.table_diff(train, recorded_train, "bar_id", 1e-12).count()
    diff_score = quality.table_diff(score, recorded_score, "score_id", 1e-12).count()
    rows.append(("cells", "train", "differences", "0", str(diff_train), diff_train == 0))
    rows.append(("cells", "score", "differences", "0", str(diff_score), diff_score == 0))
    return spark.createDataFrame(rows, "check string, table_name string, item string, expected string, "
                                       "actual string, match boolean")


# ---------------------------------------------------------------------------
# Cross-validation on time folds
# ---------------------------------------------------------------------------


def _fold_filter(series: DataFrame, lo: int, hi: int) -> DataFrame:
    return series.where((F.col("pos") >= F.lit(lo)) & (F.col("pos") < F.lit(hi)))


def _span(f: splits.Fold) -> int:
    """Rows on both sides of a fold."""
    return f.train_end - f.train_start + f.valid_end - f.valid_start


def cv_fits(series: DataFrame, folds: Sequence[splits.Fold], features: Sequence[str],
            models: Sequence[str] = ("ridge", "gbt"), ridge_alpha: float = 1.0,
            boost: BoostSettings | None = None, keep_predictions: bool = False):
    """Fit every model on every fold; returns (per-fit rows, predictions or None).

    Fits run side by side, the boosters after the short linear ones.  ``series`` comes from ``tagged_series``: only clean
    bars are fitted.  Boosters predict all validation bars, ridge the clean
    ones.  ``train_rows`` and ``valid_rows`` count all bars of a side.  A
    series without ``_ok`` has clean bars only.
    """
    feats, spark = list(features), series.sparkSession
    tagged = series if "_ok" in series.columns else series.withColumn("_ok", F.lit(True))

    def fit(f: splits.Fold, m: str):
        train, valid = _fold_filter(tagged, f.train_start, f.train_end), _fold_filter(tagged, f.valid_start, f.valid_end)
        clean, best = valid.where("_ok"), None
        if m == "ridge":
            p = fit_ridge(train.where("_ok"), feats, alpha=ridge_alpha).transform(clean, "_p")
        else:
            res = fit_boosted(train.where("_ok"), feats, boost or mdl.MAIN, valid=clean)
            best, p = res.best_iteration, res.predict(valid, "_p")
        pr = materialize(p.select("bar_id", F.col("label").cast("double").alias("y_true"),
                                  F.col("_p").alias("y_pred"), F.lit(m).alias("model"), F.lit(f.fold).alias("fold")))
        met = pr.agg(*metrics.regression_aggs()).first()
        return (m, f.fold, f.train_start, f.train_end, f.valid_start, f.valid_end, train.count(), valid.count(),
                len(feats), met["pearson"], met["rmse"], met["mae"], best), pr

    fits = [(f, m) for f in folds for m in models]
    linear, boosted = [x for x in fits if x[1] == "ridge"], [x for x in fits if x[1] != "ridge"]
    done = dict(zip(linear, at_once([partial(fit, *x) for x in linear]), strict=True))
    done |= zip(boosted, at_once([partial(fit, *x) for x in boosted], sizes=[_span(f) for f, _ in boosted]), strict=True)
    found = [done[x] for x in fits]
    table = spark.createDataFrame([row for row, _ in found],
                                  "model string, fold int, train_start bigint, train_end bigint, "
                                  "valid_start bigint, valid_end bigint, train_rows bigint, valid_rows bigint, "
                                  "feature_count int, pearson double, rmse double, mae double, "
                                  "best_iteration int")
    return table, reduce(DataFrame.unionByName, [pr for _, pr in found]) if keep_predictions else None


def _folds(n: int, scheme: str) -> list[splits.Fold]:
    return splits.purged_folds(n) if scheme == "purged" else splits.expanding_folds(n, 5)


def time_series_cv(spark: SparkSession, data_dir: str, scheme: str = "expanding",
                   features: Sequence[str] | None = None, rounds: int | None = None,
                   side: dict | None = None) -> DataFrame:
    """Ridge and booster on every expanding (or purged) fold, one row per fit."""
    bars = read_table(spark, data_dir, "bars")
    feats = list(features) if features is not None else mdl.FULL_FEATURES
    series = materialize(mdl.tagged_series(bars, feats))
    folds = _folds(mdl._n(bars), scheme)
    table, preds = cv_fits(series, folds, feats, boost=mdl.budget(mdl.MAIN, rounds), keep_predictions=side is not None)
    if side is not None:
        side["predictions"] = preds
        side["summary"] = metrics.cv_summary(table.withColumn("experiment", F.lit(scheme))
                                             .withColumn("feature_set", F.lit("full")))
    return table.orderBy("model", "fold")


def feature_groups(columns: Sequence[str]) -> dict[str, list[str]]:
    """public, derived, public + derived, X, X + public and full feature groups."""
    xs = [c for c in columns if c.startswith("X") and c[1:].isdigit()]
    xs = sorted(xs, key=lambda c: int(c[1:]))
    public = list(MARKET_FIELDS)
    derived = list(MARKET_FEATURE_NAMES)
    return {"public": public, "derived": derived, "public_derived": public + derived, "x": xs,
            "x_public": xs + public, "full": xs + public + derived}


def feature_group_ablation(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge on purged folds for six feature groups, one row per group and fold."""
    bars = read_table(spark, data_dir, "bars")
    groups = feature_groups(bars.columns)
    empty = [g for g, f in groups.items() if not f]
    if empty:
        raise ValueError(f"empty feature groups: {', '.join(empty)}")
    folds = splits.purged_folds(mdl._n(bars))
    out = None
    for name, feats in groups.items():
        series = materialize(mdl.prepared_series(bars, feats, "quarantine"))
        table, _ = cv_fits(series, folds, feats, models=("ridge",), ridge_alpha=alpha)
        part = table.select(F.lit(name).alias("feature_set"), "fold", "feature_count", "train_rows",
                            "valid_rows", "pearson", "rmse", "mae")
        out = part if out is None else out.unionByName(part)
    return out


def time_cv_experiments(spark: SparkSession, data_dir: str, rounds: int | None = None,
                        side: dict | None = None) -> DataFrame:
    """Expanding-fold CV of ridge and booster on all features, plus the group
    ablation on purged folds; one row per fit and a summary."""
    cv = time_series_cv(spark, data_dir, "expanding", rounds=rounds)
    a = cv.select(F.lit("expanding").alias("experiment"), F.lit("full").alias("feature_set"), "model", "fold",
                  "train_rows", "valid_rows", "feature_count", "pearson", "rmse", "mae")
    ab = feature_group_ablation(spark, data_dir).select(
        F.lit("ablation_purged").alias("experiment"), "feature_set", F.lit("ridge").alias("model"), "fold",
        "train_rows", "valid_rows", "feature_count", "pearson", "rmse", "mae")
    out = a.unionByName(ab)
    if side is not None:
        side["summary"] = metrics.cv_summary(out)
    return out


# ---------------------------------------------------------------------------
# Tuning
# ---------------------------------------------------------------------------

# Booster presets evaluated on the holdout split: leaves, rows per leaf, L1, L2, feature fraction.
FAST_PRESETS = [(15, 500, 0.0, 50.0, 0.7), (31, 500, 0.0, 50.0, 0.7), (15, 1000, 0.0, 100.0, 0.5),
                (31, 300, 0.0, 20.0, 0.9), (63, 500, 0.0, 50.0, 0.7)]
# Grid axes: leaves, rows per leaf, L1, L2, feature fraction (full and quick).
FULL_GRID = ([15, 31, 63], [300, 500, 1000], [0.0, 10.0], [10.0, 50.0, 100.0], [0.5, 0.7, 0.9])
QUICK_GRID = ([15, 31], [300, 500], [0.0], [10.0, 50.0], [0.7, 0.9])


def param_points(mode: str) -> list[tuple]:
    if mode == "presets":
        return list(FAST_PRESETS)
    axes = QUICK_GRID if mode == "quick" else FULL_GRID
    pts = [()]
    for axis in axes:
        pts = [p + (v,) for p in pts for v in axis]
    return pts


def _tune(spark: SparkSession, data_dir: str, mode: str, rounds: int | None,
          feature_sets: dict[str, list[str]] | None = None) -> DataFrame:
    bars = read_table(spark, data_dir, "bars")
    n = mdl._n(bars)
    if feature_sets is None:
        feature_sets = {"full": mdl.FULL_FEATURES}
    folds = [splits.holdout_bounds(n)] if mode == "presets" else splits.purged_folds(n)
    rows = []
    for set_name, feats in feature_sets.items():
        series = materialize(mdl.tagged_series(bars, feats))

        def score(s: BoostSettings) -> list[float]:
            table, _ = cv_fits(series, folds, feats, models=("gbt",), boost=s)
            return [r["pearson"] for r in table.collect() if r["pearson"] is not None]

        points = param_points(mode)
        settings = [replace(mdl.budget(mdl.MAIN, rounds), leaves=leaves, min_leaf_rows=leaf_rows, l1=l1, l2=l2, feature_fraction=ff)
                    for leaves, leaf_rows, l1, l2, ff in points]
        scores = at_once([partial(score, s) for s in settings], sizes=[s.work for s in settings])
        for i, (point, ps) in enumerate(zip(points, scores, strict=True)):
            rows.append((set_name, i + 1, *point, sum(ps) / len(ps) if ps else None, statistics.pstdev(ps) if ps else None))
    out = spark.createDataFrame(rows, "feature_set string, point int, num_leaves int, min_leaf_rows int, "
                                      "l1 double, l2 double, feature_fraction double, pearson_mean double, "
                                      "pearson_std double")
    best = {}
    for r in rows:
        if r[7] is not None and not math.isnan(r[7]) and (r[0] not in best or r[7] > best[r[0]][1]):
            best[r[0]] = (r[1], r[7])
    flags = F.lit(False)
    for set_name, (point, _) in best.items():
        flags = flags | ((F.col("feature_set") == set_name) & (F.col("point") == point))
    return out.withColumn("best", flags)


def hyperparameter_search(spark: SparkSession, data_dir: str, mode: str = "presets",
                          rounds: int | None = None) -> DataFrame:
    """Booster settings scored by mean fold Pearson; ``best`` per feature set.

    ``mode``: 'presets' (five presets on the holdout split), 'quick' (16
    points) or 'full' (162 points) on purged folds.
    """
    return _tune(spark, data_dir, mode, rounds).select("feature_set", "point", "pearson_mean", "pearson_std", "best")


def hyperparameter_tuning(spark: SparkSession, data_dir: str, mode: str = "presets", rounds: int | None = None,
                          refit: bool = False, side: dict | None = None) -> DataFrame:
    """The search table with settings; optionally refit the best point on all
    training rows of the holdout split."""
    out = _tune(spark, data_dir, mode, rounds)
    if refit and side is not None:
        best = out.where("best").first()
        s = replace(mdl.budget(mdl.MAIN, rounds), leaves=best["num_leaves"], min_leaf_rows=best["min_leaf_rows"],
                    l1=best["l1"], l2=best["l2"], feature_fraction=best["feature_fraction"])
        side["refit"] = mdl._boosted_holdout(
            read_table(spark, data_dir, "bars"), mdl.FULL_FEATURES, s, "gbt_tuned", "quarantine", side)
    return out.select("point", "num_leaves", "min_leaf_rows", "l1", "l2", "feature_fraction", "pearson_mean",
                      "pearson_std", "best")


# ---------------------------------------------------------------------------
# Refit and calendar cross-validation
# ---------------------------------------------------------------------------


def tree_count(best_iterations: Sequence[int | None], default: int) -> int:
    """``max(1, round(median of positive best iterations))`` (half to even), else ``default``."""
    pos = [b for b in best_iterations if b is not None and b > 0]
    if not pos:
        return default
    return max(1, round(statistics.median(pos)))


def final_refit(spark: SparkSession, data_dir: str, rounds: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Refit the booster on every clean training bar with the tree count from
    expanding-fold CV and score every scoring row."""
    bars, feats = read_table(spark, data_dir, "bars"), mdl.FULL_FEATURES
    series = materialize(mdl.tagged_series(bars, feats))
    cv, _ = cv_fits(series, _folds(mdl._n(bars), "expanding"), feats, ("gbt",), boost=mdl.budget(mdl.MAIN, rounds))
    trees = tree_count([r["best_iteration"] for r in cv.collect()], mdl.budget(mdl.MAIN, rounds).rounds)
    model = fit_boosted(series.where("_ok"), feats, replace(mdl.MAIN, rounds=trees, stop_metric="none"))
    scored = mdl.score_boosted(model, read_table(spark, data_dir, "score_bars"))
    if out_dir:
        template = read_table(spark, data_dir, "submission_template")
        mdl.write_submission(attach_to_template(template, scored), f"{out_dir}/submission")
    return scored.select("score_id", F.col("prediction").cast("double"), F.lit(trees).cast("int").alias("trees"))


def out_of_fold_predictions(spark: SparkSession, data_dir: str, rounds: int | None = None,
                            side: dict | None = None) -> DataFrame:
    """Calendar-fold out-of-fold predictions of ridge (alpha 100), least
    squares and the booster preset on the feature table."""
    inner: dict = {}
    train = materialize(feature_table_build(spark, data_dir, side=inner))
    final = read_spec(spark, data_dir)["final"]
    tagged = splits.calendar_tag(train.select("bar_id", "ts"))
    fold_info = tagged.select("fold", "fold_label").distinct().collect()
    boost = mdl.budget(mdl.CALENDAR_GBT, rounds)

    def fitted(fi) -> tuple[DataFrame, dict]:
        ids = tagged.where(F.col("fold") == fi["fold"])
        tr = train.join(ids.where("role = 'train'").select("bar_id"), "bar_id", "left_semi")
        va = train.join(ids.where("role = 'valid'").select("bar_id"), "bar_id", "left_semi")
        return va, {"ridge": fit_ridge(tr, final, alpha=100.0), "least_squares": fit_least_squares(tr, final),
                    "gbt": fit_boosted(tr, final, boost, valid=va)}

    fold_info = sorted(fold_info, key=lambda r: r["fold"])
    out, fits = None, []
    for fi, (va, models) in zip(fold_info, at_once([partial(fitted, fi) for fi in fold_info]), strict=True):
        for name, m in models.items():
            out = _oof_union(out, m.transform(va, "prediction") if name != "gbt" else m.predict(va, "prediction"), name, fi)
            fits.append((name, fi["fold"], m.best_iteration if name == "gbt" else None))
    out = materialize(out)
    if side is not None:
        side["fold_spread"] = out.groupBy("model", "fold").agg(
            F.avg("prediction").alias("prediction_mean"), F.stddev_pop("prediction").alias("prediction_std"))
        side["best_iterations"] = fits
        side["score"] = inner["score"]
        side["train"] = train
    return out


def _oof_union(acc: DataFrame | None, p: DataFrame, name: str, fi) -> DataFrame:
    part = p.select(F.lit(name).alias("model"), F.lit(fi["fold"]).cast("int").alias("fold"),
                    F.lit(fi["fold_label"]).alias("fold_label"), "bar_id", F.col("ts").alias("timestamp"),
                    F.col("label").cast("float").alias("label"), F.col("prediction").cast("double"))
    return part if acc is None else acc.unionByName(part)


def calendar_cv_refit_submission(spark: SparkSession, data_dir: str, rounds: int | None = None,
                                 side: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Calendar CV, fold stability per model, refit on all rows and one
    submission per model."""
    inner: dict = {}
    oof = out_of_fold_predictions(spark, data_dir, rounds, inner)
    folds = metrics.regression_metrics(oof, ["model", "fold"], y="label", p="prediction")
    iters = spark.createDataFrame(inner["best_iterations"], "model string, fold int, best_iteration int")
    folds = folds.join(iters, ["model", "fold"], "left")
    summary = metrics.stability_summary(folds)
    final = read_spec(spark, data_dir)["final"]
    train, score = inner["train"], inner["score"]
    template = read_table(spark, data_dir, "submission_template")
    trees = tree_count([b for m, _, b in inner["best_iterations"] if m == "gbt"],
                       mdl.budget(mdl.CALENDAR_GBT, rounds).rounds)
    subs = {
        "ridge": fit_ridge(train, final, alpha=100.0).transform(score, "prediction"),
        "least_squares": fit_least_squares(train, final).transform(score, "prediction"),
        "gbt": fit_boosted(train, final, replace(mdl.CALENDAR_GBT, rounds=trees, stop_metric="none"))
        .predict(score, "prediction"),
    }
    if side is not None:
        side["oof"], side["fold_metrics"] = oof, folds
    if out_dir:
        oof.write.parquet(f"{out_dir}/oof_predictions")
        folds.write.parquet(f"{out_dir}/fold_results")
        for name, scored in subs.items():
            sub = attach_to_template(template, scored.select("score_id", "prediction"))
            sub.orderBy("_order").drop("_order").write.option(
                "header", True).csv(f"{out_dir}/submission_{name}")
    return summary.select("model", "fold_count", "pearson_mean", "pearson_std", "stability_score")


# ---------------------------------------------------------------------------
# Feature selection workflows
# ---------------------------------------------------------------------------


def fold_importance(bars: DataFrame, features: Sequence[str], rounds: int | None = None) -> DataFrame:
    """Total split gain of every feature in the booster of each purged fold, ranked per fold."""
    series = materialize(mdl.tagged_series(bars, features)).where("_ok")

    def gains(f: splits.Fold) -> list[tuple]:
        res = fit_boosted(_fold_filter(series, f.train_start, f.train_end), list(features), mdl.budget(mdl.MAIN, rounds),
                          valid=_fold_filter(series, f.valid_start, f.valid_end))
        return [(f.fold, name, gain) for name, gain in _gains(res)]

    folds = splits.purged_folds(mdl._n(bars))
    found = at_once([partial(gains, f) for f in folds], sizes=[_span(f) for f in folds])
    imp = bars.sparkSession.createDataFrame([row for rows in found for row in rows], "fold int, feature string, importance double")
    w = F.row_number().over(Window.partitionBy("fold").orderBy(F.col("importance").desc(), F.col("feature")))
    return imp.withColumn("rank", w.cast("int"))


def gain_importance(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Total split gain of every feature per purged fold."""
    return fold_importance(read_table(spark, data_dir, "bars"), mdl.FULL_FEATURES, rounds).orderBy("fold", "rank")


def feature_sets(bars: DataFrame, rounds: int | None = None, threshold: float = 0.6,
                 side: dict | None = None) -> DataFrame:
    """``(feature_set, feature)`` rows for the full, medoid, filtered and stable sets."""
    spark = bars.sparkSession
    edges = selection.correlation_matrix(bars).cache()
    clusters = selection.correlation_clusters(edges, threshold)
    medoids = selection.cluster_medoids(clusters, edges).cache()
    target = selection.feature_target_correlation(bars).cache()
    kept = selection.low_signal_filter(target).where(F.col("status") == "kept").select("feature")
    med = medoids.where("is_medoid").select("feature")
    filtered = med.join(kept, "feature", "left_semi")
    imp = fold_importance(bars, x_columns(bars) + list(MARKET_FIELDS) + mdl.MARKET_FEATURE_NAMES, rounds).withColumn("run_id", F.lit(1).cast("long"))
    top = selection.fold_top_features(imp.select("run_id", "fold", "feature", "importance"), 20)
    stable = selection.stable_features(top, 3).where(F.col("feature").rlike("^X[0-9]+$")).select("feature")
    if stable.limit(1).count() == 0:
        summary = selection.importance_summary(top).where(F.col("feature").rlike("^X[0-9]+$"))
        stable = summary.orderBy("rank").limit(30).select("feature")
    market = spark.createDataFrame([(m,) for m in selection.MARKET_12], "feature string")
    full = spark.createDataFrame([(f,) for f in x_columns(bars)], "feature string").unionByName(market)
    parts = {"full": full, "medoid": med.unionByName(market), "filtered": filtered.unionByName(market),
             "stable": stable.unionByName(market)}
    out = None
    for name, df in parts.items():
        p = df.distinct().select(F.lit(name).alias("feature_set"), "feature")
        out = p if out is None else out.unionByName(p)
    if side is not None:
        side.update(clusters=medoids, fold_importance=imp)
    return out.orderBy("feature_set", "feature")


def feature_selection_sets(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """The four feature sets, each a sorted union with the market features."""
    return feature_sets(read_table(spark, data_dir, "bars"), rounds)


def feature_selection_comparison(spark: SparkSession, data_dir: str, rounds: int | None = None,
                                 side: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Cross-validate ridge and booster on purged folds for each feature set."""
    bars = read_table(spark, data_dir, "bars")
    inner: dict = {}
    sets = materialize(feature_sets(bars, rounds, side=inner))
    members: dict[str, list[str]] = {}
    for r in sets.collect():
        members.setdefault(r["feature_set"], []).append(r["feature"])
    folds = splits.purged_folds(mdl._n(bars))

    def compared(name: str) -> DataFrame:
        feats = sorted(members.get(name, []))
        series = materialize(mdl.tagged_series(bars, feats))
        table, _ = cv_fits(series, folds, feats, boost=mdl.budget(mdl.MAIN, rounds))
        return table.withColumn("feature_set", F.lit(name)).withColumn("experiment", F.lit("purged"))

    names = ("full", "medoid", "filtered", "stable")
    fits = materialize(reduce(DataFrame.unionByName, at_once(
        [partial(compared, name) for name in names], sizes=[len(members.get(name, [])) for name in names])))
    summary = metrics.cv_summary(fits)
    if out_dir:
        inner["clusters"].write.parquet(f"{out_dir}/cluster_membership")
        inner["fold_importance"].write.parquet(f"{out_dir}/fold_importance")
        sets.write.parquet(f"{out_dir}/feature_sets")
        fits.write.parquet(f"{out_dir}/cv_folds")
        summary.write.parquet(f"{out_dir}/cv_summary")
    if side is not None:
        side["fits"] = fits
    return summary.select("feature_set", "model", "fold_count", "pearson_mean", "pearson_std", "rmse_mean",
                          "mae_mean").orderBy("feature_set", "model")


# ---------------------------------------------------------------------------
# Candidate batch with lag features
# ---------------------------------------------------------------------------


def overnight_optimization(spark: SparkSession, data_dir: str, rounds: int | None = None,
                           side: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Ridge, booster presets and searched blends on temporal features, ranked
    against the main booster; the best challenger is promoted only if it wins."""
    bars = read_table(spark, data_dir, "bars")
    temporal = temporal_feature_set(bars, "recorded")
    new_cols = [c for c in temporal.columns if c not in bars.columns and
                c not in mdl.MARKET_FEATURE_NAMES and c != "idx"]
    feats = mdl.FULL_FEATURES + new_cols
    series = mdl.tagged_series(bars, mdl.FULL_FEATURES).join(temporal.select("bar_id", *new_cols), "bar_id")
    series = materialize(series.withColumn("_ok", reduce(and_, [is_finite(c) for c in new_cols], F.col("_ok"))))
    train, valid = mdl.holdout(series, mdl._n(bars))
    train, presets = train.where("_ok"), {"gbt_main": mdl.MAIN, "gbt_depth6": mdl.DEPTH6, "gbt_rows90": mdl.ROWS90}
    fitted = {"ridge": fit_ridge(train, feats, alpha=1.0)} | dict(zip(presets, at_once(
        [partial(fit_boosted, train, feats, mdl.budget(x, rounds), valid=valid.where("_ok")) for x in presets.values()],
        sizes=[x.work for x in presets.values()]), strict=True))
    cands = {name: m.transform(valid, "_p", fill=True) if name == "ridge" else m.predict(valid, "_p")
             for name, m in fitted.items()}
    preds = None
    for name, p in cands.items():
        part = p.select("bar_id", F.col("label").cast("double").alias("y_true"), F.col("_p").alias("y_pred"),
                        F.lit(name).alias("model"))
        preds = part if preds is None else preds.unionByName(part)
    preds = materialize(preds)
    for blend_name, models in (("blend2", ["gbt_main", "ridge"]), ("blend3", ["gbt_main", "gbt_depth6", "ridge"])):
        search = ensemble.blend_search_pearson(preds, models, 0.1)
        best = search.where("best").first()
        if best is None:
            continue
        w = [best["w1"], best["w2"], best["w3"]][:len(models)]
        blended = ensemble.blend_predictions(preds, dict(zip(models, w)), blend_name)
        preds = preds.unionByName(blended.select("bar_id", "y_true", "y_pred", "model"))
    preds = materialize(preds)
    board = reports.model_leaderboard(metrics.regression_metrics(preds), "gbt_main")
    out = board.select(F.col("model").alias("experiment"), "pearson", "rmse", "mae", "rank", "vs_baseline",
                       "beats_baseline", "promoted").orderBy("rank", "experiment")
    if out_dir:
        preds.write.parquet(f"{out_dir}/candidate_predictions")
        out.write.parquet(f"{out_dir}/leaderboard")
    if side is not None:
        side["predictions"] = preds
    return out


# ---------------------------------------------------------------------------
# Exploratory report
# ---------------------------------------------------------------------------


def eda_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label statistics, drift, label correlations, cluster sizes and
    importance beside correlation as long ``(section, item, metric, value)`` rows."""
    bars = read_table(spark, data_dir, "bars")
    score = read_table(spark, data_dir, "score_bars")
    imp = read_table(spark, data_dir, "importance_runs")

    def long(df: DataFrame, section: str, key: str, cols: Sequence[str]) -> DataFrame:
        cast = df.select(F.col(key).cast("string").alias("item"), *[F.col(c).cast("double").alias(c) for c in cols])
        return cast.unpivot(["item"], list(cols), "metric", "value").select(F.lit(section).alias("section"), "*")

    target = selection.feature_target_correlation(bars).cache()
    edges = selection.correlation_matrix(bars).cache()
    parts = [
        long(label_stats(bars), "label", "split", ["count", "mean", "std", "min", "max", "q01", "q50", "q99",
                                                   "share_abs_gt1", "share_abs_gt3", "std_ratio"]),
        long(feature_drift(bars, score), "drift", "feature", ["mean_diff", "std_ratio", "rank"]),
        long(target, "label_correlation", "feature", ["corr", "abs_corr", "rank"]),
        long(selection.correlation_by_group(target), "correlation_by_group", "group",
             ["feature_count", "mean_abs_corr", "max_abs_corr"]),
        long(selection.cluster_size_stats(selection.correlation_clusters(edges, 0.6), 0.6), "clusters",
             "threshold", ["cluster_count", "min_size", "median_size", "mean_size", "max_size", "singleton_count"]),
        long(selection.importance_vs_correlation(imp, target), "importance", "feature",
             ["importance", "abs_corr", "rank"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

