"""Prediction-analysis jobs over exported validation predictions.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result DataFrame.  Jobs with extra outputs take
``side`` (a dict filled with named side results) and ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators import ensemble, metrics, quality, reports
from tickforge.operators.distribution import density_curves as _density
from tickforge.operators.distribution import histogram as _histogram
from tickforge.sources import storage
from tickforge.sources.tables import read_table

BASE_MODEL = "gbt_main"
MODELS = ["ridge_base", "gbt_main", "gbt_depth6", "gbt_rows90", "gbt_weighted"]


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson, RMSE and MAE per model over all its rows."""
    return metrics.regression_metrics(_preds(spark, data_dir))


def regime_stats(spark: SparkSession, data_dir: str, side: dict | None = None) -> DataFrame:
    """Normal / medium / extreme regimes of the base model's truth, described."""
    preds = _preds(spark, data_dir)
    th = metrics.regime_thresholds(preds, BASE_MODEL)
    if side is not None:
        side["thresholds"] = th
    return metrics.regime_stats(preds, th, BASE_MODEL)


def regime_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors per model overall and per regime, with shares of total error."""
    return metrics.regime_error_report(_preds(spark, data_dir), base_model=BASE_MODEL)


def tail_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias and error beyond the validation q95, both tails and each."""
    return metrics.tail_bias(_preds(spark, data_dir), base_model=BASE_MODEL)


def metric_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's regime metrics minus the base model's."""
    report = metrics.regime_error_report(_preds(spark, data_dir), base_model=BASE_MODEL)
    return metrics.metric_deltas(report, BASE_MODEL)


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread and range of each model's predictions."""
    return metrics.prediction_summary(_preds(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width bins of label, abs label, predictions and market fields."""
    return _histogram(read_table(spark, data_dir, "bars"), _preds(spark, data_dir))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of truth and of each model's predictions."""
    return _density(_preds(spark, data_dir), BASE_MODEL)


BLEND_WEIGHTS = {"gbt_main": 0.5, "gbt_depth6": 0.3, "gbt_rows90": 0.2}


def blend_predictions(spark: SparkSession, data_dir: str, side: dict | None = None) -> DataFrame:
    """Weighted blend of aligned predictions as the new model ``blend``."""
    return ensemble.blend_predictions(_preds(spark, data_dir), BLEND_WEIGHTS, "blend", side)


def blend_search_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-model blend weights on step 0.1 scored by Pearson."""
    return ensemble.blend_search_pearson(_preds(spark, data_dir), ["gbt_main", "ridge_base"], 0.1)


def blend_search_pearson_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-model blend weights on step 0.1 (66 points) scored by Pearson."""
    return ensemble.blend_search_pearson(_preds(spark, data_dir), ["gbt_main", "gbt_depth6", "ridge_base"], 0.1)


TREE_MODELS = ["gbt_main", "gbt_depth6", "gbt_rows90"]


def tree_blend_extreme_report(spark: SparkSession, data_dir: str, side: dict | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Three-model weight grid on step 0.05 ranked on extreme then overall error."""
    preds = _preds(spark, data_dir)
    search = ensemble.tree_blend_search(preds, TREE_MODELS, 0.05, side)
    if side is not None or out_dir:
        search = search.cache()
        blended = ensemble.best_blend_predictions(preds, search, TREE_MODELS, "tree_blend")
        if side is not None:
            side["blend_predictions"] = blended
        if out_dir:
            search.write.mode("overwrite").parquet(f"{out_dir}/tree_blend_weight_search")
            blended.write.mode("overwrite").parquet(f"{out_dir}/tree_blend_predictions")
    return search


def residual_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant tail corrections gated by detector probabilities."""
    return ensemble.residual_calibration(_preds(spark, data_dir), read_table(spark, data_dir, "gate_scores"),
                                         BASE_MODEL)


def correction_alpha_search(spark: SparkSession, data_dir: str, side: dict | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Grid search of the tail-correction scale on overall and extreme errors."""
    rows = ensemble.gated_rows(_preds(spark, data_dir), read_table(spark, data_dir, "gate_scores"), BASE_MODEL)
    search = ensemble.correction_alpha_search(rows)
    if side is not None or out_dir:
        best = search.where("rank = 1").first()["alpha"]
        corrected = ensemble.apply_alpha(rows, best)
        if side is not None:
            side["corrected"] = corrected
        if out_dir:
            corrected.write.mode("overwrite").parquet(f"{out_dir}/corrected_predictions")
    return search


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by Pearson against the base model; at most one promoted."""
    return reports.leaderboard_from_predictions(_preds(spark, data_dir), BASE_MODEL)


def best_model_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best Pearson and best RMSE model overall and on extreme bars."""
    report = metrics.regime_error_report(_preds(spark, data_dir), base_model=BASE_MODEL)
    return reports.best_model_by_regime(report)


def metrics_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regime error report as long ``(model, regime, metric, value)`` rows."""
    report = metrics.regime_error_report(_preds(spark, data_dir), base_model=BASE_MODEL)
    return reports.metrics_unpivot(report)


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of at most 5,000 prediction rows."""
    return reports.prediction_sample(_preds(spark, data_dir), 5000, 42).select(
        "bar_id", "model", "y_true", "y_pred")


def prediction_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences of every model and the gate table against the first model."""
    return quality.prediction_alignment(_preds(spark, data_dir), read_table(spark, data_dir, "gate_scores"))


def prediction_table_io(spark: SparkSession, data_dir: str, models: list[str] | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Write one prediction table per model, then read the requested ones back."""
    preds = _preds(spark, data_dir)
    models = models or MODELS
    root = storage.work_dir(spark, out_dir, "predictions") + "/predictions"
    storage.write_prediction_tables(preds, root, models)
    return storage.read_prediction_tables(spark, root, models)


def model_compare_union(spark: SparkSession, data_dir: str, absent: tuple[str, ...] = ("gbt_catboost_like",),
                        side: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Stack the per-model prediction tables on their shared columns; names
    without a table are skipped and reported."""
    preds = _preds(spark, data_dir)
    root = storage.work_dir(spark, out_dir, "compare") + "/predictions"
    storage.write_prediction_tables(preds, root, MODELS)
    tables: dict[str, DataFrame | None] = {}
    for m in [*MODELS, *absent]:
        tables[m] = (storage.read_prediction_tables(spark, root, [m])
                     if storage.path_exists(spark, f"{root}/model={m}") else None)
    return reports.model_compare_union(tables, side)

