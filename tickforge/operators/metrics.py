"""Error metrics of model predictions, overall, per fold and per volatility regime.

Prediction tables are long: ``bar_id, model, y_true, y_pred``.  Regimes cut the
validation bars by quantiles of absolute truth taken from one reference model
(default ``gbt_main``); every bar carries the regime of that model's truth.
All work is grouped aggregation; thresholds are two numbers brought to the
driver and inlined as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.numeric import NAN, is_finite, is_nan, mae, regression_aggs, rmse, safe_pearson
from tickforge.functions.quantiles import quantile_values

REGIMES = ["overall", "normal", "medium", "extreme"]
REGIME_DEFINITIONS = {
    "normal": "abs(y) <= q80",
    "medium": "q80 < abs(y) <= q95",
    "extreme": "abs(y) > q95",
}


@dataclass(frozen=True)
class RegimeThresholds:
    q80: float
    q95: float

    def regime(self, abs_y) -> "F.Column":
        return (F.when(abs_y <= F.lit(self.q80), "normal")
                .when(abs_y <= F.lit(self.q95), "medium")
                .when(abs_y > F.lit(self.q95), "extreme"))


def regression_metrics(preds: DataFrame, keys: Sequence[str] = ("model",),
                       y: str = "y_true", p: str = "y_pred") -> DataFrame:
    """Row count, Pearson (finite pairs), RMSE and MAE (all rows) per key."""
    return preds.groupBy(*keys).agg(*regression_aggs(y, p))


def regime_thresholds(preds: DataFrame, base_model: str = "gbt_main",
                      levels: tuple[float, float] = (0.8, 0.95)) -> RegimeThresholds:
    """q80 and q95 of ``abs(y_true)`` over the base model's rows."""
    base = preds.where(F.col("model") == base_model).select(F.abs("y_true").alias("a"))
    q80, q95 = quantile_values(base, "a", list(levels))
    if q80 is None:
        raise ValueError(f"no rows for base model {base_model!r}")
    return RegimeThresholds(float(q80), float(q95))


def bar_regimes(preds: DataFrame, th: RegimeThresholds, base_model: str = "gbt_main") -> DataFrame:
    """``bar_id -> regime`` judged by the base model's truth."""
    return (preds.where(F.col("model") == base_model)
            .select("bar_id", th.regime(F.abs("y_true")).alias("regime")))


def regime_stats(preds: DataFrame, th: RegimeThresholds | None = None,
                 base_model: str = "gbt_main") -> DataFrame:
    """One row per regime describing the base model's truth in it."""
    th = th or regime_thresholds(preds, base_model)
    base = (preds.where(F.col("model") == base_model)
            .select(F.col("y_true").cast("double").alias("y"))
            .withColumn("a", F.abs("y"))
            .withColumn("regime", th.regime(F.col("a"))))
    per =base.groupBy("regime").agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.min("a").alias("abs_label_min"), F.max("a").alias("abs_label_max"),
        F.avg("y").alias("label_mean"), F.stddev_pop("y").alias("label_std"),
        F.min("y").alias("label_min"), F.max("y").alias("label_max"))
    regimes = base.sparkSession.createDataFrame(
        [(r, d, i) for i, (r, d) in enumerate(REGIME_DEFINITIONS.items())],
        "regime string, definition string, _order int")
    out = regimes.join(per, "regime", "left").fillna(0, subset=["sample_count"])
    total = out.agg(F.sum("sample_count")).first()[0] or 0
    return (out.select(
        "regime", "definition", F.col("sample_count").cast("long"),
        (F.col("sample_count") / F.lit(float(total) if total else NAN)).alias("sample_ratio"),
        "abs_label_min", "abs_label_max", "label_mean", "label_std", "label_min", "label_max",
        F.lit(th.q80).alias("abs_label_q80_threshold"), F.lit(th.q95).alias("abs_label_q95_threshold"),
        "_order").orderBy("_order").drop("_order"))


def _with_regime(preds: DataFrame, th: RegimeThresholds, base_model: str) -> DataFrame:
    return preds.join(bar_regimes(preds, th, base_model), "bar_id", "left")


def regime_error_report(preds: DataFrame, th: RegimeThresholds | None = None,
                        base_model: str = "gbt_main",
                        regimes: Sequence[str] = tuple(REGIMES)) -> DataFrame:
    """Per model and regime: counts, shares, metrics and shares of total error."""
    th = th or regime_thresholds(preds, base_model)
    rows = _with_regime(preds, th, base_model).select(
        "model", "regime",
        F.col("y_true").cast("double").alias("y"), F.col("y_pred").cast("double").alias("p"))
    rows = rows.withColumn("e", F.coalesce(F.col("y") - F.col("p"), F.lit(NAN)))
    aggs = [F.count(F.lit(1)).alias("row_count"), safe_pearson("y", "p").alias("pearson"),
            rmse("y", "p").alias("rmse"), mae("y", "p").alias("mae"),
            F.sum(F.col("e") * F.col("e")).alias("sse"), F.sum(F.abs("e")).alias("sae")]
    # One aggregation gives both the per-regime rows and each model's overall row
    # (grouping id 1: regime rolled up), so the rows are joined and shuffled once.
    agg = rows.rollup("model", "regime").agg(F.grouping_id().alias("_g"), *aggs)
    stats = (agg.where((F.col("_g") == 1) | ((F.col("_g") == 0) & F.col("regime").isNotNull()))
             .withColumn("regime", F.when(F.col("_g") == 1, F.lit("overall")).otherwise(F.col("regime")))
             .drop("_g"))
    wanted = (stats.where(F.col("regime") == "overall")
              .select("model", F.explode(F.array(*[F.lit(r) for r in regimes])).alias("regime")))
    full = wanted.join(stats, ["model", "regime"], "left")
    tot = Window.partitionBy("model")
    n_all = F.max(F.when(F.col("regime") == "overall", F.col("row_count"))).over(tot)
    sse_all = F.max(F.when(F.col("regime") == "overall", F.col("sse"))).over(tot)
    sae_all = F.max(F.when(F.col("regime") == "overall", F.col("sae"))).over(tot)
    order = F.array_position(F.array(*[F.lit(r) for r in regimes]), F.col("regime"))
    return (full.select(
        "model", "regime",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.try_divide(F.coalesce(F.col("row_count"), F.lit(0)).cast("double"), n_all.cast("double")).alias("share"),
        "pearson", "rmse", "mae", "sse", "sae",
        F.try_divide(F.col("sse"), sse_all).alias("sse_share"),
        F.try_divide(F.col("sae"), sae_all).alias("sae_share"),
        order.alias("_o")).orderBy("model", "_o").drop("_o"))


def tail_bias(preds: DataFrame, th: RegimeThresholds | None = None,
              base_model: str = "gbt_main") -> DataFrame:
    """Per model: bias and error beyond the validation q95, both tails and each."""
    th = th or regime_thresholds(preds, base_model)
    q = F.lit(th.q95)
    y = F.col("y_true").cast("double")
    rows = preds.select("model", y.alias("y"), F.col("y_pred").cast("double").alias("p"))
    tails = F.array(
        F.when(F.abs("y") > q, F.lit("abs_extreme")),
        F.when(F.col("y") > q, F.lit("pos_extreme")),
        F.when(F.col("y") < -q, F.lit("neg_extreme")))
    tagged = rows.select("*", F.explode(F.filter(tails, lambda t: t.isNotNull())).alias("tail"))
    e = F.col("y") - F.col("p")
    stats = tagged.groupBy("model", "tail").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg("y").alias("mean_true"),
        F.avg("p").alias("mean_pred"), F.avg(e).alias("mean_residual"),
        mae("y", "p").alias("mae"), rmse("y", "p").alias("rmse"))
    names = ["abs_extreme", "pos_extreme", "neg_extreme"]
    wanted = rows.select("model").distinct().select(
        "model", F.explode(F.array(*[F.lit(t) for t in names])).alias("tail"))
    order = F.array_position(F.array(*[F.lit(t) for t in names]), F.col("tail"))
    return (wanted.join(stats, ["model", "tail"], "left")
            .select("model", "tail", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                    "mean_true", "mean_pred", "mean_residual", "mae", "rmse", order.alias("_o"))
            .orderBy("model", "_o").drop("_o"))


DELTA_METRICS = ["pearson", "rmse", "mae", "sse_share", "sae_share"]


def metric_deltas(report: DataFrame, base_model: str = "gbt_main",
                  metrics: Sequence[str] = tuple(DELTA_METRICS),
                  higher_is_better: Sequence[str] = ("pearson",)) -> DataFrame:
    """Each model's metric minus the base model's per regime, with a better flag."""
    long = report.unpivot(["model", "regime"], list(metrics), "metric", "value")
    base = long.where(F.col("model") == base_model).select(
        "regime", "metric", F.col("value").alias("base_value"))
    other = long.where(F.col("model") != base_model).withColumnRenamed("value", "model_value")
    out = other.join(base, ["regime", "metric"], "inner")
    delta = F.col("model_value") - F.col("base_value")
    better = F.when(delta.isNull() | is_nan(delta), F.lit(None).cast("boolean")).when(
        F.col("metric").isin(*higher_is_better), delta > 0).otherwise(delta < 0)
    return out.select("model", "regime", "metric", "base_value", "model_value",
                      delta.alias("delta"), better.alias("better"))


def prediction_summary(preds: DataFrame, keys: Sequence[str] = ("model",), p: str = "y_pred") -> DataFrame:
    """Count, mean, population std, min, max and a non-finite flag per key.

    Follows IEEE rules: one NaN makes mean, std, min and max NaN.
    """
    x = F.col(p).cast("double")
    any_nan = F.max(is_nan(x).cast("int")) > 0
    return preds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("std"),
        F.when(any_nan, F.lit(NAN)).otherwise(F.min(x)).alias("min"),
        F.when(any_nan, F.lit(NAN)).otherwise(F.max(x)).alias("max"),
        F.max((~is_finite(x)).cast("int")).cast("boolean").alias("has_nonfinite"))


def fold_metrics(preds: DataFrame, fold_col: str = "fold", keys: Sequence[str] = ("model",)) -> DataFrame:
    """regression_metrics per key and fold."""
    return regression_metrics(preds, [*keys, fold_col])


def cv_summary(fold_results: DataFrame,
               keys: Sequence[str] = ("experiment", "feature_set", "model")) -> DataFrame:
    """Fold count, mean and sample std of Pearson, RMSE and MAE per key.

    Null keys form their own group.  Ranked by mean Pearson within each
    experiment and feature set.
    """
    s = fold_results.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("fold_count"),
        F.avg("pearson").alias("pearson_mean"), F.stddev_samp("pearson").alias("pearson_std"),
        F.avg("rmse").alias("rmse_mean"), F.stddev_samp("rmse").alias("rmse_std"),
        F.avg("mae").alias("mae_mean"), F.stddev_samp("mae").alias("mae_std"))
    group = [k for k in keys if k != "model"]
    w = Window.partitionBy(*group).orderBy(F.col("pearson_mean").desc_nulls_last(), F.col("model").asc_nulls_last())
    return s.withColumn("rank", F.row_number().over(w).cast("int"))


def stability_summary(fold_results: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Fold stability of Pearson per model; score = mean - 0.5 * population std."""
    has_iter = "best_iteration" in fold_results.columns
    it = F.col("best_iteration").cast("double") if has_iter else F.lit(None).cast("double")
    s = fold_results.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("fold_count"),
        F.avg("pearson").alias("pearson_mean"), F.stddev_pop("pearson").alias("pearson_std"),
        F.min("pearson").alias("pearson_min"), F.max("pearson").alias("pearson_max"),
        F.avg("rmse").alias("rmse_mean"), F.avg("mae").alias("mae_mean"),
        F.median(it).alias("best_iteration_median"), F.avg(it).alias("best_iteration_mean"))
    s = s.withColumn("stability_score", F.col("pearson_mean") - 0.5 * F.col("pearson_std"))
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("stability_score").desc_nulls_last(), *keys)
    return s.select(*keys, "fold_count", "pearson_mean", "pearson_std", "pearson_min", "pearson_max",
                    "rmse_mean", "mae_mean", "stability_score", "best_iteration_median",
                    "best_iteration_mean", F.row_number().over(w).cast("int").alias("rank"))


# DuckDB statement of regression_metrics over the model_predictions table.
REGRESSION_METRICS_SQL = """
WITH p AS (
  SELECT model, CAST(y_true AS DOUBLE) AS y, CAST(y_pred AS DOUBLE) AS p,
         isfinite(CAST(y_true AS DOUBLE)) AND isfinite(CAST(y_pred AS DOUBLE)) AS ok
  FROM model_predictions)
SELECT model, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_pop(y) FILTER (WHERE ok) > 0
            AND stddev_pop(p) FILTER (WHERE ok) > 0
       THEN covar_pop(y, p) FILTER (WHERE ok) / (stddev_pop(y) FILTER (WHERE ok) * stddev_pop(p) FILTER (WHERE ok))
  END AS pearson,
  sqrt(avg((y - p) * (y - p))) AS rmse,
  avg(abs(y - p)) AS mae
FROM p GROUP BY model
"""

# DuckDB statement of prediction_summary (IEEE: one NaN makes mean, std, min, max NaN;
# DuckDB sorts NaN above every number, so max is NaN exactly when a NaN is present).
PREDICTION_SUMMARY_SQL = """
SELECT model, CAST(count(*) AS BIGINT) AS row_count,
  avg(CAST(y_pred AS DOUBLE)) AS mean,
  stddev_pop(CAST(y_pred AS DOUBLE)) AS std,
  CASE WHEN (NOT isfinite(max(CAST(y_pred AS DOUBLE))) AND NOT isinf(max(CAST(y_pred AS DOUBLE)))) THEN CAST('NaN' AS DOUBLE) ELSE min(CAST(y_pred AS DOUBLE)) END AS min,
  max(CAST(y_pred AS DOUBLE)) AS max,
  bool_or(NOT isfinite(y_pred)) AS has_nonfinite
FROM model_predictions GROUP BY model
"""

# DuckDB statement of regime_stats: regimes of gbt_main truth cut at q80 / q95 of abs(y_true).
REGIME_STATS_SQL = """
WITH b AS (SELECT CAST(y_true AS DOUBLE) AS y, abs(CAST(y_true AS DOUBLE)) AS a
           FROM model_predictions WHERE model = 'gbt_main'),
q AS (SELECT quantile_cont(a, 0.8) AS q80, quantile_cont(a, 0.95) AS q95, count(*) AS n FROM b),
t AS (SELECT b.y, b.a, CASE WHEN b.a <= q.q80 THEN 'normal' WHEN b.a <= q.q95 THEN 'medium' ELSE 'extreme' END AS regime
      FROM b, q),
r AS (SELECT * FROM (VALUES ('normal', 'abs(y) <= q80', 1), ('medium', 'q80 < abs(y) <= q95', 2),
                            ('extreme', 'abs(y) > q95', 3)) v(regime, definition, o))
SELECT r.regime, r.definition, CAST(count(t.y) AS BIGINT) AS sample_count,
  count(t.y) / CAST(any_value(q.n) AS DOUBLE) AS sample_ratio,
  min(t.a) AS abs_label_min, max(t.a) AS abs_label_max, avg(t.y) AS label_mean,
  stddev_pop(t.y) AS label_std, min(t.y) AS label_min, max(t.y) AS label_max,
  any_value(q.q80) AS abs_label_q80_threshold, any_value(q.q95) AS abs_label_q95_threshold
FROM r CROSS JOIN q LEFT JOIN t ON t.regime = r.regime
GROUP BY r.regime, r.definition, r.o ORDER BY r.o
"""

_REGIME_BASE_SQL = """
WITH g AS (SELECT bar_id, abs(CAST(y_true AS DOUBLE)) AS a FROM model_predictions WHERE model = 'gbt_main'),
q AS (SELECT quantile_cont(a, 0.8) AS q80, quantile_cont(a, 0.95) AS q95 FROM g),
gr AS (SELECT g.bar_id, CASE WHEN g.a <= q.q80 THEN 'normal' WHEN g.a <= q.q95 THEN 'medium'
                             WHEN g.a > q.q95 THEN 'extreme' END AS regime FROM g, q),
p AS (SELECT m.model, gr.regime, CAST(m.y_true AS DOUBLE) AS y, CAST(m.y_pred AS DOUBLE) AS p,
             CAST(m.y_true AS DOUBLE) - CAST(m.y_pred AS DOUBLE) AS e,
             isfinite(CAST(m.y_true AS DOUBLE)) AND isfinite(CAST(m.y_pred AS DOUBLE)) AS ok
      FROM model_predictions m LEFT JOIN gr ON gr.bar_id = m.bar_id)
"""

# DuckDB statement of regime_error_report.
REGIME_ERROR_REPORT_SQL = _REGIME_BASE_SQL + """,
rows_ AS (SELECT model, 'overall' AS regime, y, p, e, ok FROM p
          UNION ALL SELECT model, regime, y, p, e, ok FROM p WHERE regime IS NOT NULL),
grid AS (SELECT m.model, r.regime, r.o FROM (SELECT DISTINCT model FROM p) m,
         (VALUES ('overall', 0), ('normal', 1), ('medium', 2), ('extreme', 3)) r(regime, o)),
s AS (SELECT model, regime, count(*) AS n,
        CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_pop(y) FILTER (WHERE ok) > 0
                  AND stddev_pop(p) FILTER (WHERE ok) > 0
             THEN covar_pop(y, p) FILTER (WHERE ok) / (stddev_pop(y) FILTER (WHERE ok) * stddev_pop(p) FILTER (WHERE ok))
        END AS pearson,
        sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, sum(e * e) AS sse, sum(abs(e)) AS sae
      FROM rows_ GROUP BY model, regime)
SELECT grid.model, grid.regime, CAST(coalesce(s.n, 0) AS BIGINT) AS row_count,
  coalesce(s.n, 0) / CAST(o.n AS DOUBLE) AS share, s.pearson, s.rmse, s.mae, s.sse, s.sae,
  CASE WHEN o.sse <> 0 OR (NOT isfinite(o.sse) AND NOT isinf(o.sse)) THEN s.sse / o.sse END AS sse_share,
  CASE WHEN o.sae <> 0 OR (NOT isfinite(o.sae) AND NOT isinf(o.sae)) THEN s.sae / o.sae END AS sae_share
FROM grid LEFT JOIN s ON s.model = grid.model AND s.regime = grid.regime
JOIN s o ON o.model = grid.model AND o.regime = 'overall'
ORDER BY grid.model, grid.o
"""

# DuckDB statement of tail_bias.
TAIL_BIAS_SQL = """
WITH g AS (SELECT abs(CAST(y_true AS DOUBLE)) AS a FROM model_predictions WHERE model = 'gbt_main'),
q AS (SELECT quantile_cont(a, 0.95) AS q95 FROM g),
p AS (SELECT model, CAST(y_true AS DOUBLE) AS y, CAST(y_pred AS DOUBLE) AS p FROM model_predictions),
t AS (SELECT p.model, 'abs_extreme' AS tail, p.y, p.p FROM p, q WHERE abs(p.y) > q.q95
      UNION ALL SELECT p.model, 'pos_extreme', p.y, p.p FROM p, q WHERE p.y > q.q95
      UNION ALL SELECT p.model, 'neg_extreme', p.y, p.p FROM p, q WHERE p.y < -q.q95),
grid AS (SELECT m.model, r.tail, r.o FROM (SELECT DISTINCT model FROM p) m,
         (VALUES ('abs_extreme', 0), ('pos_extreme', 1), ('neg_extreme', 2)) r(tail, o))
SELECT grid.model, grid.tail, CAST(count(t.y) AS BIGINT) AS row_count, avg(t.y) AS mean_true,
  avg(t.p) AS mean_pred, avg(t.y - t.p) AS mean_residual, avg(abs(t.y - t.p)) AS mae,
  sqrt(avg((t.y - t.p) * (t.y - t.p))) AS rmse
FROM grid LEFT JOIN t ON t.model = grid.model AND t.tail = grid.tail
GROUP BY grid.model, grid.tail, grid.o ORDER BY grid.model, grid.o
"""
