"""Distributions: label statistics per split, train / test drift, equal-width
histograms and Gaussian kernel density curves.

Histograms and densities are re-aimed from plots to tables.  Each variable's
range is a tiny aggregate; kernel densities sum up values in fine bins first,
so a fixed grid of points meets bins and not values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from numpy.polynomial.hermite_e import herme2poly
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.numeric import is_finite, is_nan
from tickforge.functions.quantiles import quantiles
from tickforge.operators.features import MARKET_FEATURE_NAMES, market_features
from tickforge.operators.splits import holdout_bounds
from tickforge.sources.series import bar_series, join_small
from tickforge.sources.tables import MARKET_FIELDS, distinct_bars, x_columns


def label_stats(bars: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Label distribution over all bars, the training prefix and the holdout."""
    s = bar_series(bars, ["label"])
    n = s.count()
    f = holdout_bounds(n, fraction, 0)
    split = F.when(F.col("pos") >= F.lit(f.valid_start), "holdout").otherwise("train")
    rows = s.select(F.col("label").cast("double").alias("y"),
                    F.explode(F.array(F.lit("all"), split)).alias("split"))
    agg = rows.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("count"), F.avg("y").alias("mean"),
        F.stddev_pop("y").alias("std"), F.min("y").alias("min"), F.max("y").alias("max"),
        F.avg((F.abs("y") > 1).cast("double")).alias("share_abs_gt1"),
        F.avg((F.abs("y") > 3).cast("double")).alias("share_abs_gt3"),
        F.stddev_samp("y").alias("_sstd"))
    q = quantiles(rows, "y", [0.01, 0.5, 0.99], ["split"], names=["q01", "q50", "q99"])
    out = agg.join(q, "split", "left")
    sstd = {r["split"]: r["_sstd"] for r in out.select("split", "_sstd").collect()}
    tr = sstd.get("train")
    ratio = (0.0 if not tr else (sstd.get("holdout") or 0.0) / tr)
    order = F.array_position(F.array(F.lit("all"), F.lit("train"), F.lit("holdout")), F.col("split"))
    return out.select("split", "count", "mean", "std", "min", "max", "q01", "q50", "q99",
                      "share_abs_gt1", "share_abs_gt3",
                      F.when(F.col("split") == "holdout", F.lit(float(ratio))).alias("std_ratio"),
                      order.alias("_o")).orderBy("_o").drop("_o")


def _moments(df: DataFrame, features: Sequence[str], side: str) -> DataFrame:
    aggs = []
    for i, c in enumerate(features):
        x = F.when(~is_nan(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias(f"{side}_mean"), F.col(f"s{i}").alias(f"{side}_std"))
        for i, c in enumerate(features)])).alias("_r")).select("_r.*")


def feature_drift(bars: DataFrame, score: DataFrame) -> DataFrame:
    """Mean and sample std per feature in training bars vs scoring rows."""
    train = market_features(distinct_bars(bars))
    test = market_features(score)
    market = list(MARKET_FIELDS) + MARKET_FEATURE_NAMES
    xs = [c for c in x_columns(train) if c in test.columns]
    feats = market + xs
    j = _moments(train, feats, "train").join(_moments(test, feats, "test"), "feature")
    group = F.when(F.col("feature").isin(*market), "market").otherwise("x")
    diff = F.col("test_mean") - F.col("train_mean")
    ratio = F.when(F.col("train_std") == 0, F.lit(None)).otherwise(F.try_divide(F.col("test_std"), F.col("train_std")))
    out = j.select("feature", group.alias("group"), "train_mean", "test_mean", "train_std", "test_std",
                   diff.alias("mean_diff"), ratio.alias("std_ratio"))
    w = Window.partitionBy("group").orderBy(F.abs("mean_diff").desc_nulls_last(), F.col("feature"))
    return out.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("group", "rank")


def histogram_long(values: DataFrame, bins_col: str = "bins") -> DataFrame:
    """Equal-width histogram of ``(variable, x, bins)`` rows, empty bins included.

    Only finite ``x`` count; the maximum goes to the last bin; a constant
    variable puts every value in bin 0.
    """
    v = values.where(is_finite("x")).select("variable", F.col("x").cast("double").alias("x"), bins_col)
    rng = v.groupBy("variable", bins_col).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    rng = rng.withColumn("width", (F.col("hi") - F.col("lo")) / F.col(bins_col))
    j = join_small(v, rng, ["variable", bins_col])
    raw = F.floor((F.col("x") - F.col("lo")) / F.col("width"))
    b1 = F.when(F.col("x") < F.col("lo") + raw * F.col("width"), raw - 1).otherwise(raw)
    b2 = F.when(F.col("x") >= F.col("lo") + (b1 + 1) * F.col("width"), b1 + 1).otherwise(b1)
    b = F.when(F.col("width") == 0, F.lit(0)).otherwise(
        F.least(F.greatest(b2, F.lit(0)), F.col(bins_col) - 1)).cast("int")
    counts = j.select("variable", b.alias("bin")).groupBy("variable", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("variable", "lo", "width", F.explode(F.sequence(F.lit(0), F.col(bins_col) - 1)).alias("bin"))
    out = grid.join(counts, ["variable", "bin"], "left")
    return out.select("variable", F.col("bin").cast("int"),
                      (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_lo"),
                      (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_hi"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count")).orderBy("variable", "bin")


def histogram(bars: DataFrame, preds: DataFrame, label_bins: int = 80, field_bins: int = 60) -> DataFrame:
    """Histograms of label, abs label, each model's predictions and the market fields."""
    b = distinct_bars(bars)
    long_bars = b.select(F.explode(F.array(
        F.struct(F.lit("label").alias("variable"), F.col("label").cast("double").alias("x"),
                 F.lit(label_bins).alias("bins")),
        F.struct(F.lit("abs_label").alias("variable"), F.abs(F.col("label").cast("double")).alias("x"),
                 F.lit(label_bins).alias("bins")),
        *[F.struct(F.lit(m).alias("variable"), F.col(m).cast("double").alias("x"), F.lit(field_bins).alias("bins"))
          for m in MARKET_FIELDS])).alias("_r")).select("_r.*")
    long_preds = preds.select(F.concat(F.lit("pred:"), F.col("model")).alias("variable"),
                              F.col("y_pred").cast("double").alias("x"), F.lit(label_bins).alias("bins"))
    return histogram_long(long_bars.unionByName(long_preds))


SQRT_2PI = math.sqrt(2.0 * math.pi)
DENSITY_BINS = 8  # per bandwidth
DENSITY_TERMS = 8


def density_long(values: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density per ``curve`` of ``(curve, v)`` rows.

    Bandwidth ``h = s * m^(-1/5)`` (Scott), evaluated at ``points`` evenly
    spaced x from ``min - 3h`` to ``max + 3h``; each curve normalised alone.

    Values are first summed up in bins of ``h / 8``.  A bin keeps the power sums
    of its values' distances from its centre, which give the kernels of all its
    values together as a Hermite series, exact to about 1e-12 of the peak.  So
    only bins, not values, meet the points.  The density of a curve whose values
    are all equal is null.
    """
    v = values.where(is_finite("v"))
    st = v.groupBy("curve").agg(F.count(F.lit(1)).alias("m"), F.stddev_samp("v").alias("s"),
                                F.min("v").alias("mn"), F.max("v").alias("mx"))
    st = st.withColumn("h", F.col("s") * F.pow(F.col("m").cast("double"), F.lit(-0.2)))
    st = st.withColumn("lo", F.col("mn") - 3 * F.col("h")).withColumn("hi", F.col("mx") + 3 * F.col("h"))
    st = st.withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(points - 1)))
    h = F.nullif(F.col("h"), F.lit(0.0))
    width = h / DENSITY_BINS
    centre = F.col("mn") + (F.floor((F.col("v") - F.col("mn")) / width) + 0.5) * width
    binned = (join_small(v, st, "curve").withColumn("centre", centre)
              .withColumn("u", (F.col("v") - F.col("centre")) / h)
              .groupBy("curve", "h", "m", "lo", "hi", "step", "centre")
              .agg(*[(F.sum(F.pow("u", F.lit(float(k)))) / math.factorial(k)).alias(f"a{k}") for k in range(DENSITY_TERMS)]))
    hermite = [herme2poly([0] * k + [1]).tolist() for k in range(DENSITY_TERMS)]
    powers = [sum(F.col(f"a{k}") * hermite[k][j] for k in range(j, DENSITY_TERMS) if hermite[k][j]).alias(f"c{j}")
              for j in range(DENSITY_TERMS)]
    point = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    x = F.when(F.col("point") == points - 1, F.col("hi")).otherwise(F.col("point") * F.col("step") + F.col("lo"))
    met = (binned.select("curve", "h", "m", "lo", "hi", "step", "centre", *powers)
           .select("*", point).withColumn("x", x).withColumn("z", (F.col("x") - F.col("centre")) / h))
    series = reduce(lambda total, j: total * F.col("z") + F.col(f"c{j}"), range(DENSITY_TERMS - 2, -1, -1),
                    F.col(f"c{DENSITY_TERMS - 1}"))
    dens = met.groupBy("curve", "point", "x", "h", "m").agg(F.sum(F.exp(-0.5 * F.col("z") * F.col("z")) * series).alias("ks"))
    return dens.select("curve", F.col("point").cast("int"), "x",
                       (F.col("ks") / (F.col("m") * h * F.lit(SQRT_2PI))).alias("density")
                       ).orderBy("curve", "point")


def density_curves(preds: DataFrame, base_model: str = "gbt_main", points: int = 200) -> DataFrame:
    """Density of true values (each bar once, base model's value) and of each
    model's finite predictions."""
    truth = preds.where(F.col("model") == base_model).select(
        "bar_id", F.col("y_true").cast("double").alias("v")).dropDuplicates(["bar_id"]).select(
        F.lit("true").alias("curve"), "v")
    per_model = preds.select(F.col("model").alias("curve"), F.col("y_pred").cast("double").alias("v"))
    return density_long(truth.unionByName(per_model), points)


# DuckDB statement of label_stats (holdout fraction 0.2, sizes rounded half to even).
LABEL_STATS_SQL = """
WITH b AS (SELECT DISTINCT bar_id, ts, CAST(label AS DOUBLE) AS y FROM bars),
s AS (SELECT y, row_number() OVER (ORDER BY ts, bar_id) - 1 AS pos, count(*) OVER () AS n FROM b),
v AS (SELECT any_value(n) - greatest(1, CAST(round_even(any_value(n) * 0.2, 0) AS BIGINT)) AS cut FROM s),
t AS (SELECT 'all' AS split, 0 AS o, y FROM s
      UNION ALL SELECT 'train', 1, s.y FROM s, v WHERE s.pos < v.cut
      UNION ALL SELECT 'holdout', 2, s.y FROM s, v WHERE s.pos >= v.cut),
r AS (SELECT split, o, count(*) AS n, avg(y) AS mean, stddev_pop(y) AS std, min(y) AS mn, max(y) AS mx,
        quantile_cont(y, 0.01) AS q01, quantile_cont(y, 0.5) AS q50, quantile_cont(y, 0.99) AS q99,
        avg(CASE WHEN abs(y) > 1 THEN 1.0 ELSE 0.0 END) AS gt1, avg(CASE WHEN abs(y) > 3 THEN 1.0 ELSE 0.0 END) AS gt3,
        stddev_samp(y) AS sstd
      FROM t GROUP BY split, o)
SELECT r.split, CAST(r.n AS BIGINT) AS count, r.mean, r.std, r.mn AS min, r.mx AS max, r.q01, r.q50, r.q99,
  r.gt1 AS share_abs_gt1, r.gt3 AS share_abs_gt3,
  CASE WHEN r.split = 'holdout' THEN CASE WHEN tr.sstd = 0 THEN 0.0 ELSE r.sstd / tr.sstd END END AS std_ratio
FROM r, (SELECT sstd FROM r WHERE split = 'train') tr ORDER BY r.o
"""

# Variables of the histogram and their bin counts, as (name, SQL value, bins).
_HISTOGRAM_VARIABLES = [("label", "CAST(label AS DOUBLE)", 80), ("abs_label", "abs(CAST(label AS DOUBLE))", 80)] + [
    (c, f"CAST({c} AS DOUBLE)", 60) for c in ("bid_qty", "ask_qty", "buy_qty", "sell_qty", "volume")]

# DuckDB statement of histogram: equal-width bins of finite values, empty bins included.
HISTOGRAM_SQL = """
WITH b AS (SELECT DISTINCT ON (bar_id) * FROM bars),
v AS (""" + "\n      UNION ALL ".join(
    f"SELECT '{name}' AS variable, {bins} AS bins, {expr} AS x FROM b" for name, expr, bins in _HISTOGRAM_VARIABLES) + """
      UNION ALL SELECT 'pred:' || model, 80, CAST(y_pred AS DOUBLE) FROM model_predictions),
f AS (SELECT * FROM v WHERE isfinite(x)),
r AS (SELECT variable, any_value(bins) AS bins, min(x) AS lo, max(x) AS hi FROM f GROUP BY variable),
k AS (SELECT r.variable, g.i, r.lo, (r.hi - r.lo) / r.bins AS w FROM r JOIN range(0, 80) g(i) ON g.i < r.bins),
c AS (SELECT f.variable,
        CASE WHEN r.hi = r.lo THEN 0
             ELSE least(CAST(floor((f.x - r.lo) / ((r.hi - r.lo) / r.bins)) AS BIGINT), r.bins - 1) END AS i,
        count(*) AS n
      FROM f JOIN r ON r.variable = f.variable GROUP BY ALL)
SELECT k.variable, CAST(k.i AS INTEGER) AS bin, k.lo + k.i * k.w AS bin_lo, k.lo + (k.i + 1) * k.w AS bin_hi,
  CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM k LEFT JOIN c ON c.variable = k.variable AND c.i = k.i
"""

# Market fields and the derived market features as DuckDB expressions over double columns b, a, u, s, v.
_MARKET_SQL = {
    "bid_qty": "b", "ask_qty": "a", "buy_qty": "u", "sell_qty": "s", "volume": "v",
    "book_total_qty": "b + a", "trade_total_qty": "u + s", "book_imbalance": "(b - a) / (b + a + 1e-6)",
    "trade_imbalance": "(u - s) / (u + s + 1e-6)", "volume_per_book_qty": "v / (b + a + 1e-6)",
    "volume_per_trade_qty": "v / (u + s + 1e-6)", "log_volume": "ln(1 + greatest(v, 0.0))",
}


def _drift_side_sql(side: str, source: str) -> str:
    xs = ", ".join(f"CAST(X{i} AS DOUBLE) AS X{i}" for i in range(1, 49))
    market = ", ".join(f"{e} AS {n}" for n, e in _MARKET_SQL.items())
    return (f"(SELECT '{side}' AS side, {market}, " + ", ".join(f"X{i}" for i in range(1, 49)) +
            f" FROM (SELECT CAST(bid_qty AS DOUBLE) AS b, CAST(ask_qty AS DOUBLE) AS a, CAST(buy_qty AS DOUBLE) AS u,"
            f" CAST(sell_qty AS DOUBLE) AS s, CAST(volume AS DOUBLE) AS v, {xs} FROM {source}))")


# DuckDB statement of feature_drift between distinct bars and the scoring rows.
FEATURE_DRIFT_SQL = """
WITH w AS (""" + _drift_side_sql("train", "(SELECT DISTINCT ON (bar_id) * FROM bars)") + """
           UNION ALL """ + _drift_side_sql("test", "score_bars") + """),
l AS (UNPIVOT w ON COLUMNS(* EXCLUDE (side)) INTO NAME feature VALUE x),
st AS (SELECT side, feature, avg(x) AS m, stddev_samp(x) AS sd FROM l WHERE NOT (NOT isfinite(x) AND NOT isinf(x)) GROUP BY side, feature),
j AS (SELECT t.feature, CASE WHEN regexp_full_match(t.feature, 'X[0-9]+') THEN 'x' ELSE 'market' END AS "group",
        t.m AS train_mean, e.m AS test_mean, t.sd AS train_std, e.sd AS test_std, e.m - t.m AS mean_diff,
        CASE WHEN t.sd = 0 THEN NULL ELSE e.sd / t.sd END AS std_ratio
      FROM st t JOIN st e ON e.feature = t.feature AND e.side = 'test' WHERE t.side = 'train')
SELECT *, CAST(row_number() OVER (PARTITION BY "group" ORDER BY abs(mean_diff) DESC, feature) AS INTEGER) AS rank
FROM j
"""

# DuckDB statement of density_curves (200 points, Scott bandwidth, base model gbt_main for the truth).
DENSITY_CURVES_SQL = """
WITH v AS (SELECT 'true' AS curve, CAST(y_true AS DOUBLE) AS v
           FROM (SELECT DISTINCT ON (bar_id) bar_id, y_true FROM model_predictions WHERE model = 'gbt_main')
           UNION ALL SELECT model, CAST(y_pred AS DOUBLE) FROM model_predictions),
f AS (SELECT * FROM v WHERE isfinite(v)),
s AS (SELECT curve, count(*) AS m, stddev_samp(v) * pow(CAST(count(*) AS DOUBLE), -0.2) AS h, min(v) AS mn, max(v) AS mx
      FROM f GROUP BY curve),
g AS (SELECT s.curve, p.i AS point, s.h, s.m,
        CASE WHEN p.i = 199 THEN s.mx + 3 * s.h
             ELSE p.i * (((s.mx + 3 * s.h) - (s.mn - 3 * s.h)) / 199.0) + (s.mn - 3 * s.h) END AS x
      FROM s, range(0, 200) p(i))
SELECT g.curve, CAST(g.point AS INTEGER) AS point, g.x,
  sum(exp(-0.5 * ((g.x - f.v) / g.h) * ((g.x - f.v) / g.h))) / (g.m * g.h * sqrt(2 * pi())) AS density
FROM g JOIN f ON f.curve = g.curve GROUP BY g.curve, g.point, g.x, g.h, g.m
"""
