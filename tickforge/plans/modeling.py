"""Model jobs: ridge, least squares and boosted trees on time splits, scoring,
cross-validation, tail detection and two-stage tail correction.

Fitting runs on Spark: linear models from distributed sufficient statistics,
boosted trees in barrier stages that stop by patience.  Bars with a missing or
non-finite feature are left out of fitting and early stopping; boosters still
score them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.numeric import is_finite
from tickforge.functions.quantiles import quantile_values
from tickforge.ml.boosting import BoostResult, BoostSettings, at_once, fit_boosted
from tickforge.ml.linear import LinearModel, fit_ridge
from tickforge.operators import ensemble, metrics, quality, splits, weights
from tickforge.operators.features import MARKET_FEATURE_NAMES, market_features
from tickforge.session import materialize
from tickforge.sources import storage
from tickforge.sources.series import bar_series
from tickforge.sources.submission import attach_to_template
from tickforge.sources.tables import MARKET_FIELDS, read_table
from tickforge.streaming.scoring import score_stream, scored_bars

X48 = [f"X{i}" for i in range(1, 49)]
FULL_FEATURES = X48 + list(MARKET_FIELDS) + MARKET_FEATURE_NAMES
RIDGE_FEATURES = [f"X{i}" for i in range(1, 10)]

MAIN = BoostSettings(rate=0.01, leaves=31, rounds=3000, min_leaf_rows=200, feature_fraction=0.9,
                     row_fraction=0.9, l2=10.0, seed=42, stop_metric="pearson", patience=200)
DEPTH6 = BoostSettings(rate=0.01, max_depth=6, rounds=3000, min_leaf_rows=500, feature_fraction=0.7,
                       row_fraction=1.0, l2=50.0, seed=42, stop_metric="rmse", patience=200)
ROWS90 = replace(DEPTH6, row_fraction=0.9)
DETECTOR = BoostSettings(rate=0.03, leaves=31, rounds=1500, min_leaf_rows=300, stop_metric="log_loss", patience=100)
EXPERT = BoostSettings(rate=0.02, leaves=31, rounds=3000, min_leaf_rows=80, stop_metric="rmse", patience=200)
CALENDAR_GBT = BoostSettings(rate=0.03, max_depth=3, rounds=5000, min_leaf_rows=1000, feature_fraction=0.7,
                             row_fraction=0.7, stop_metric="rmse", patience=200)


def budget(s: BoostSettings, rounds: int | None) -> BoostSettings:
    """``s`` with another maximum of rounds, if one is given."""
    return replace(s, rounds=rounds) if rounds else s


def tagged_series(bars: DataFrame, features: Sequence[str]) -> DataFrame:
    """Distinct bars in series order with market features; ``_ok`` tells whether label and features are finite."""
    feats = list(features)
    missing = [f for f in feats if f not in bars.columns and f not in MARKET_FEATURE_NAMES]
    if not feats:
        raise ValueError("the feature list is empty")
    if missing:
        raise ValueError(f"features not in the table: {', '.join(missing)}")
    raw = [f for f in feats if f in bars.columns and f not in MARKET_FIELDS]
    s = market_features(bar_series(bars, [*dict.fromkeys([*raw, *MARKET_FIELDS, "label"])]))
    return s.withColumn("_ok", reduce(and_, [is_finite(F.col(c).cast("float")) for c in [*feats, "label"]]))


def prepared_series(bars: DataFrame, features: Sequence[str], on_bad: str = "fail",
                    side: dict | None = None) -> DataFrame:
    """Distinct bars in series order with market features, gated on finiteness.

    ``on_bad='fail'`` raises when a listed feature or the label is not finite;
    ``'quarantine'`` sets those bars aside (listed in ``side``).  Positions
    are those of the full series, so splits do not depend on quarantine.
    """
    tagged = tagged_series(bars, features)
    if on_bad == "fail":
        quality.finite_gate(tagged, [*features, "label"], strict=True)
        return tagged.drop("_ok")
    if on_bad != "quarantine":
        raise ValueError("on_bad must be 'fail' or 'quarantine'")
    if side is not None:
        side["quarantine"] = tagged.where(~F.col("_ok")).select("bar_id", "pos")
    return tagged.where("_ok").drop("_ok")


def holdout(series: DataFrame, n: int, fraction: float = 0.2, gap: int = 0) -> tuple[DataFrame, DataFrame]:
    f = splits.holdout_bounds(n, fraction, gap)
    train = series.where(F.col("pos") < F.lit(f.train_end))
    valid = series.where((F.col("pos") >= F.lit(f.valid_start)) & (F.col("pos") < F.lit(f.valid_end)))
    return train, valid


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bars")


def _n(bars: DataFrame) -> int:
    return bars.select("bar_id").distinct().count()


def _pred_rows(df: DataFrame, pred: str, model: str) -> DataFrame:
    return df.select("bar_id", F.col("label").cast("double").alias("y_true"),
                     F.col(pred).cast("double").alias("y_pred"), F.lit(model).alias("model"))


def ridge_regression(spark: SparkSession, data_dir: str, features: Sequence[str] = tuple(RIDGE_FEATURES),
                     alpha: float = 1.0, on_bad: str = "quarantine", side: dict | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Standardised ridge on the training prefix; predictions for the holdout."""
    bars = _bars(spark, data_dir)
    s = materialize(prepared_series(bars, features, on_bad, side))
    train, valid = holdout(s, _n(bars))
    model = fit_ridge(train, list(features), alpha=alpha)
    if side is not None:
        side["model"] = model
    if out_dir:
        save_linear(spark, model, f"{out_dir}/ridge_model")
    return _pred_rows(model.transform(valid, "_p"), "_p", "ridge")


def save_linear(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Store a linear model (coefficients and feature list) as a one-row table."""
    spark.createDataFrame([(model.to_json(),)], "model string").write.json(path)


def load_linear(spark: SparkSession, path: str) -> LinearModel:
    return LinearModel.from_json(spark.read.json(path).first()["model"])


def _boosted_holdout(bars: DataFrame, features: Sequence[str], settings: BoostSettings, model_name: str,
                     on_bad: str, side: dict | None, weight_table: DataFrame | None = None) -> DataFrame:
    """Fit on the training prefix and predict every validation bar.

    Quarantined bars (a non-finite feature or label) are left out of fitting
    and of the early-stopping curve but are still scored: trees send NaN and
    infinity down one branch, so their predictions are finite.
    """
    s = materialize(tagged_series(bars, features))
    bad = s.where("not _ok").select("bar_id", "pos")
    if on_bad == "fail":
        quality.finite_gate(s, [*features, "label"], strict=True)
    train, scored = holdout(s, _n(bars))
    train, wcol = train.where("_ok"), None
    if weight_table is not None:
        train = train.join(weight_table.select("bar_id", F.col("weight").alias("_w")), "bar_id")
        wcol = "_w"
    res = fit_boosted(train, list(features), settings, valid=scored.where("_ok"), weight=wcol)
    if side is not None:
        side["quarantine"] = bad
        side.setdefault("best_iteration", {})[model_name] = res.best_iteration
        side.setdefault("models", {})[model_name] = res
    return _pred_rows(res.predict(scored, "_p"), "_p", model_name)


def write_booster(spark: SparkSession, model: BoostResult, predictions: DataFrame, out_dir: str, name: str) -> None:
    """Store a booster with its feature list, its validation predictions and their metrics in new folders."""
    model.save(spark, f"{out_dir}/{name}_model")
    predictions.write.parquet(f"{out_dir}/{name}_predictions")
    metrics.regression_metrics(spark.read.parquet(f"{out_dir}/{name}_predictions")).write.parquet(f"{out_dir}/{name}_metrics")


def gbt_regression(spark: SparkSession, data_dir: str, features: Sequence[str] = tuple(FULL_FEATURES),
                   rounds: int | None = None, stop_metric: str = "pearson", on_bad: str = "quarantine",
                   side: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Squared-loss boosting; keeps the iteration with the best validation metric."""
    side = side if side is not None else {}
    s = replace(budget(MAIN, rounds), stop_metric=stop_metric)
    out = _boosted_holdout(_bars(spark, data_dir), features, s, "gbt", on_bad, side)
    if out_dir:
        write_booster(spark, side["models"]["gbt"], out, out_dir, "gbt")
    return out


def holdout_gbt_train(spark: SparkSession, data_dir: str, features: Sequence[str] = tuple(FULL_FEATURES),
                      rounds: int | None = None, on_bad: str = "quarantine", side: dict | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Main booster on the earliest 80%; validation predictions as ``gbt_main``."""
    side = side if side is not None else {}
    out = _boosted_holdout(_bars(spark, data_dir), features, budget(MAIN, rounds), "gbt_main", on_bad, side)
    if out_dir:
        write_booster(spark, side["models"]["gbt_main"], out, out_dir, "gbt_main")
    return out


def gbt_variants(spark: SparkSession, data_dir: str, features: Sequence[str] = tuple(FULL_FEATURES),
                 rounds: int | None = None, side: dict | None = None) -> DataFrame:
    """Depth-6 boosters with and without row sampling on the same split."""
    bars = _bars(spark, data_dir)
    out = DataFrame.unionByName(*at_once([
        partial(_boosted_holdout, bars, features, budget(preset, rounds), name, "quarantine", side)
        for name, preset in (("gbt_depth6", DEPTH6), ("gbt_rows90", ROWS90))]))
    if side is not None:
        main = _boosted_holdout(bars, features, budget(MAIN, rounds), "gbt_main", "quarantine", side)
        side["report"] = metrics.regime_error_report(out.unionByName(main), base_model="gbt_main")
    return out


def weighted_gbt(spark: SparkSession, data_dir: str, mode: str = "bucket",
                 features: Sequence[str] = tuple(FULL_FEATURES), rounds: int | None = None,
                 side: dict | None = None) -> DataFrame:
    """Main booster with bucket or continuous training weights."""
    bars = _bars(spark, data_dir)
    w = weights.sample_weights_bucket(bars) if mode == "bucket" else weights.sample_weights_continuous(bars)
    name = f"gbt_weighted_{mode}"
    out = _boosted_holdout(bars, features, budget(MAIN, rounds), name, "quarantine", side, w)
    if side is not None:
        base = _boosted_holdout(bars, features, budget(MAIN, rounds), "gbt_main", "quarantine", side)
        report = metrics.regime_error_report(out.unionByName(base), base_model="gbt_main")
        side["report"] = report
        side["deltas"] = metrics.metric_deltas(report, "gbt_main")
    return out


def score_linear(model: LinearModel, score: DataFrame) -> DataFrame:
    """Market features, strict finite gate on the model's features, prediction."""
    prepared = market_features(score)
    quality.finite_gate(prepared, model.features, strict=True)
    out = model.transform(prepared, "prediction").select("score_id", "prediction")
    bad = out.where(~is_finite("prediction")).limit(1).count()
    if bad:
        raise ValueError("non-finite prediction")
    return out


def batch_score(spark: SparkSession, data_dir: str, features: Sequence[str] = tuple(RIDGE_FEATURES),
                out_dir: str | None = None) -> DataFrame:
    """Fit and save a ridge model, load it back and score every scoring row."""
    root = storage.work_dir(spark, out_dir, "score")
    side: dict = {}
    ridge_regression(spark, data_dir, features, side=side)
    save_linear(spark, side["model"], f"{root}/ridge_model")
    model = load_linear(spark, f"{root}/ridge_model")
    return score_linear(model, read_table(spark, data_dir, "score_bars"))


def stream_scoring(spark: SparkSession, data_dir: str, features: Sequence[str] = tuple(RIDGE_FEATURES),
                   out_dir: str | None = None) -> DataFrame:
    """Fit and store a ridge model, then read the bars as a stream and score each of them once."""
    root = storage.work_dir(spark, out_dir, "stream")
    ridge_regression(spark, data_dir, features, out_dir=root)
    model = load_linear(spark, f"{root}/ridge_model")
    source = f"{data_dir}/bars.parque[t]"  # a pattern, since a stream takes a single file only by one
    arriving = spark.readStream.schema(_bars(spark, data_dir).schema).parquet(source)
    score_stream(arriving, model, f"{root}/scored", f"{root}/progress").awaitTermination()
    return scored_bars(spark, f"{root}/scored")


def score_boosted(model: BoostResult, score: DataFrame, on_bad: str = "score", side: dict | None = None) -> DataFrame:
    """Market features and the model's prediction for every scoring row.

    Trees take missing and infinite features.  ``on_bad='fail'`` refuses such
    rows; otherwise ``side["non_finite"]`` lists how many cells of each feature
    are bad.
    """
    prepared = market_features(score)
    report = quality.finite_gate(prepared, model.features, strict=on_bad == "fail")
    if side is not None:
        side["non_finite"] = report
    return model.predict(prepared, "prediction").select("score_id", "prediction")


def write_submission(submission: DataFrame, path: str) -> None:
    """Write an attached submission as CSV in template order."""
    submission.orderBy("_order").drop("_order").write.option("header", True).csv(path)


def batch_scoring_submission(spark: SparkSession, data_dir: str, rounds: int | None = None, on_bad: str = "score",
                             side: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Fit and store the holdout booster, load it, score every scoring row and order by the template."""
    root = storage.work_dir(spark, out_dir, "booster")
    holdout_gbt_train(spark, data_dir, rounds=rounds, out_dir=root)
    model = BoostResult.load(spark, f"{root}/gbt_main_model")
    scored = score_boosted(model, read_table(spark, data_dir, "score_bars"), on_bad, side)
    sub = attach_to_template(read_table(spark, data_dir, "submission_template"), materialize(scored))
    if side is not None:
        side["summary"] = metrics.prediction_summary(sub.withColumn("model", F.lit("gbt_main")), p="prediction")
    if out_dir:
        write_submission(sub, f"{out_dir}/submission")
    return sub.drop("_order")


def _clean_train_valid(bars: DataFrame, features: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Clean training bars and all validation bars; ``_ok`` marks clean ones."""
    train, valid = holdout(materialize(tagged_series(bars, features)), _n(bars))
    return train.where("_ok"), valid


def _train_valid_with_base(bars: DataFrame, features: Sequence[str], rounds: int | None):
    """What :func:`_clean_train_valid` gives, with predictions of the base model."""
    return _with_base(*_clean_train_valid(bars, features), features, rounds)


def _with_base(train: DataFrame, valid: DataFrame, features: Sequence[str], rounds: int | None):
    base = fit_boosted(train, list(features), budget(MAIN, rounds), valid=valid.where("_ok"))
    return materialize(base.predict(train, "_base")), materialize(base.predict(valid, "_base"))


def tail_detector_fit(train: DataFrame, valid: DataFrame, features: Sequence[str], rounds: int | None,
                      fraction_t: float | None = None) -> DataFrame:
    """Probabilities of normal, positive-tail and negative-tail for all ``valid`` bars, from one three-class booster.

    It stops on the log loss of the clean validation bars.
    """
    t = fraction_t if fraction_t is not None else quantile_values(
        train.select(F.abs(F.col("label").cast("double")).alias("a")), "a", [0.95])[0]
    y = F.col("label").cast("double")
    cls = F.when(y > F.lit(t), 1).when(y < -F.lit(t), 2).otherwise(0)
    tagged = train.withColumn("_class", cls)
    counts = {r["_class"]: r["count"] for r in tagged.groupBy("_class").count().collect()}
    empty = [c for c in (0, 1, 2) if not counts.get(c)]
    if empty:
        raise ValueError(f"empty tail class: {empty}")
    n = sum(counts.values())
    cw = F.create_map(*[x for c in (0, 1, 2) for x in (F.lit(c), F.lit(n / (3.0 * counts[c])))])
    model = fit_boosted(tagged.withColumn("_cw", cw[F.col("_class")]), features, budget(DETECTOR, rounds), "_class",
                        valid.where("_ok").withColumn("_class", cls), "_cw", classes=3)
    names = ["p_normal", "p_pos_extreme", "p_neg_extreme"]
    return model.predict_classes(valid.select("bar_id", *features), names).select("bar_id", *names)


def tail_detector(spark: SparkSession, data_dir: str, features: Sequence[str] = tuple(FULL_FEATURES),
                  rounds: int | None = None) -> DataFrame:
    """Probabilities of normal, positive-tail and negative-tail for validation bars."""
    return tail_detector_fit(*_clean_train_valid(_bars(spark, data_dir), features), list(features), rounds)


def residual_expert_fit(train_b: DataFrame, valid_b: DataFrame, features: Sequence[str],
                        rounds: int | None) -> DataFrame:
    """One booster per tail on in-sample residuals of the base, applied to all
    validation bars.  Tails are cut at the training q95 of abs(label)."""
    y = F.col("label").cast("double")
    t = quantile_values(train_b.select(F.abs(y).alias("a")), "a", [0.95])[0]
    tr = train_b.withColumn("_res", y - F.col("_base"))
    va = valid_b.withColumn("_res", y - F.col("_base"))
    tails = {"pos": y > F.lit(t), "neg": y < -F.lit(t)}
    for name, cond in tails.items():
        if tr.where(cond).isEmpty():
            raise ValueError(f"the {name} tail has no training rows")

    def expert(cond) -> BoostResult:
        stop = va.where(cond & F.col("_ok"))
        return fit_boosted(tr.where(cond), list(features), budget(EXPERT, rounds), "_res", None if stop.isEmpty() else stop)

    out = valid_b.select("bar_id", *features)
    for name, model in zip(tails, at_once([partial(expert, cond) for cond in tails.values()]), strict=True):
        out = model.predict(out, f"{name}_residual_pred")
    return out.select("bar_id", "pos_residual_pred", "neg_residual_pred")


def residual_experts_gbt(spark: SparkSession, data_dir: str, features: Sequence[str] = tuple(FULL_FEATURES),
                         rounds: int | None = None) -> DataFrame:
    """Boosted residual experts for the two tails of the base booster."""
    bars = _bars(spark, data_dir)
    train_b, valid_b = _train_valid_with_base(bars, features, rounds)
    return residual_expert_fit(train_b, valid_b, list(features), rounds)


def residual_experts_ridge(spark: SparkSession, data_dir: str, features: Sequence[str] = tuple(FULL_FEATURES),
                           alpha: float = 10.0, bound: float = 5.0, rounds: int | None = None,
                           side: dict | None = None) -> DataFrame:
    """Standardised ridge per tail on base residuals; gated sum clipped to +-bound.

    A missing or infinite feature counts as its mean over the tail's training bars.
    """
    sides = _clean_train_valid(_bars(spark, data_dir), features)
    (train_b, valid_b), gates = at_once([partial(fit, *sides, list(features), rounds) for fit in (_with_base, tail_detector_fit)])
    y = F.col("label").cast("double")
    t = quantile_values(train_b.select(F.abs(y).alias("a")), "a", [0.95])[0]
    tr = train_b.withColumn("_res", y - F.col("_base"))
    out = valid_b
    for name, cond in (("pos", y > F.lit(t)), ("neg", y < -F.lit(t))):
        tail = tr.where(cond)
        if tail.limit(1).count() == 0:
            raise ValueError(f"the {name} tail has no training rows")
        m = fit_ridge(tail, list(features), label="_res", alpha=alpha)
        out = m.transform(out, f"{name}_residual_pred", fill=True)
    j = out.select("bar_id", "pos_residual_pred", "neg_residual_pred").join(gates, "bar_id")
    raw = ensemble.gated_correction(F.col("p_pos_extreme"), F.col("p_neg_extreme"),
                                    F.col("pos_residual_pred"), F.col("neg_residual_pred"))
    clipped = F.least(F.greatest(raw, F.lit(-bound)), F.lit(bound)) if bound > 0 else raw
    res = j.select("bar_id", "pos_residual_pred", "neg_residual_pred", raw.alias("_raw"), clipped.alias("correction"))
    if side is not None:
        side["ranges"] = res.agg(F.min("_raw").alias("raw_min"), F.max("_raw").alias("raw_max"),
                                 F.min("correction").alias("clipped_min"), F.max("correction").alias("clipped_max"))
    return res.drop("_raw")


def two_stage_tail_correction(spark: SparkSession, data_dir: str, features: Sequence[str] = tuple(FULL_FEATURES),
                              rounds: int | None = None, side: dict | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Base ``gbt_main`` predictions corrected on the tails by gated residual experts.

    The detector and experts are fitted on training bars (tails cut at the
    training q95); alpha is chosen on the validation bars of the base model.
    """
    bars = _bars(spark, data_dir)
    train_b, valid_b = _train_valid_with_base(bars, features, rounds)
    experts, gates = at_once([partial(fit, train_b, valid_b, list(features), rounds)
                              for fit in (residual_expert_fit, tail_detector_fit)])
    preds = read_table(spark, data_dir, "model_predictions")
    base = preds.where(F.col("model") == "gbt_main").select(
        "bar_id", F.col("y_true").cast("double").alias("y_true"), F.col("y_pred").cast("double").alias("base_pred"))
    rows = materialize(base.join(gates, "bar_id").join(experts, "bar_id").withColumn(
        "correction", ensemble.gated_correction(F.col("p_pos_extreme"), F.col("p_neg_extreme"),
                                                F.col("pos_residual_pred"), F.col("neg_residual_pred"))))
    search = ensemble.correction_alpha_search(rows)
    alpha = search.where("rank = 1").first()["alpha"]
    out = ensemble.apply_alpha(rows, alpha).select(
        "bar_id", "y_true", "base_pred", "p_normal", "p_pos_extreme", "p_neg_extreme", "pos_residual_pred",
        "neg_residual_pred", "correction", "alpha", "y_pred")
    if side is not None or out_dir:
        long = out.select("bar_id", "y_true", "y_pred", F.lit("two_stage").alias("model")).unionByName(
            out.select("bar_id", "y_true", F.col("base_pred").alias("y_pred"), F.lit("gbt_main").alias("model")))
        bias = metrics.tail_bias(long, base_model="gbt_main")
        if side is not None:
            side["alpha_search"], side["tail_bias"] = search, bias
        if out_dir:
            search.write.parquet(f"{out_dir}/alpha_search")
            out.write.parquet(f"{out_dir}/two_stage_predictions")
            bias.write.parquet(f"{out_dir}/tail_bias")
    return out


def on_shared_bars(given: DataFrame, new: DataFrame, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Both prediction tables on the bars they share, and the bars that only one ``side`` has.

    Bars and truth of the given table are those of its model ``base``.  Fails if
    the two tables disagree on the truth of a shared bar.
    """
    truth = [x.groupBy("bar_id").agg(F.min("y_true").alias(f"{n}_low"), F.max("y_true").alias(f"{n}_high"))
             for n, x in (
                 ("given", given.where(F.col("model") == base)), ("new", new))]
    both = materialize(truth[0].join(truth[1], "bar_id", "full"))
    if not both.where("greatest(given_high, new_high) - least(given_low, new_low) > 1e-12 "
                      "and given_low is not null and new_low is not null").isEmpty():
        raise ValueError("the new and the given predictions disagree on the truth of shared bars")
    shared = both.where("given_low is not null and new_low is not null").select("bar_id")
    dropped = both.where("given_low is null or new_low is null").select(
        "bar_id", F.when(F.col("new_low").isNull(), "given").otherwise("new").alias("side"))
    return given.join(shared, "bar_id", "left_semi"), new.join(shared, "bar_id", "left_semi"), dropped


def extreme_volatility_study(spark: SparkSession, data_dir: str, features: Sequence[str] = tuple(FULL_FEATURES),
                             rounds: int | None = None, side: dict | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Bucket- and continuous-weighted boosters against the given predictions,
    reported per model and volatility regime.

    Models are compared on the bars that the given and the new predictions
    share; ``side["dropped_bars"]`` lists the others.  A differing truth fails
    the job.
    """
    new = DataFrame.unionByName(*at_once([
        partial(weighted_gbt, spark, data_dir, mode, features, rounds) for mode in ("bucket", "continuous")]))
    given = read_table(spark, data_dir, "model_predictions").select("bar_id", "y_true", "y_pred", "model")
    given, new, dropped = on_shared_bars(given, materialize(new), "gbt_main")
    allp = given.unionByName(new)
    th = metrics.regime_thresholds(allp, "gbt_main")
    report = metrics.regime_error_report(allp, th, "gbt_main")
    if side is not None:
        side["thresholds"], side["dropped_bars"] = th, dropped
        side["deltas"] = metrics.metric_deltas(report, "gbt_main")
    if out_dir:
        new.write.parquet(f"{out_dir}/weighted_predictions")
        metrics.regime_stats(allp, th).write.parquet(f"{out_dir}/regime_thresholds")
        report.write.parquet(f"{out_dir}/regime_report")
        metrics.metric_deltas(report, "gbt_main").write.parquet(f"{out_dir}/regime_deltas")
    return report.select("model", "regime", "row_count", "pearson", "rmse", "mae")
