"""Row-local features of bars: market and microstructure formulas, clean-up,
across-column aggregates, precision rounding and calendar keys.

Every operator here is one ``select`` of built-in expressions: no shuffle, and
Catalyst drops derived columns that nobody reads.  Arithmetic is in double;
divisions use ``try_divide`` so that ANSI mode never raises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.functions.numeric import is_finite, zero_nonfinite
from tickforge.sources.tables import MARKET_FIELDS, float_columns, numeric_columns

MARKET_FEATURE_NAMES = ["book_total_qty", "trade_total_qty", "book_imbalance", "trade_imbalance",
                        "volume_per_book_qty", "volume_per_trade_qty", "log_volume"]


def require_columns(df: DataFrame, names: Sequence[str], what: str = "column") -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing {what}: {', '.join(missing)}")


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


def market_feature_columns(eps: float = 1e-6) -> dict[str, Column]:
    """The seven basic market features as named expressions."""
    b, a, u, s, v = (_d(c) for c in MARKET_FIELDS)
    e = F.lit(eps)
    log_volume = F.when(v.isNull(), F.lit(None)).otherwise(F.log1p(F.greatest(v, F.lit(0.0))))
    return {
        "book_total_qty": b + a,
        "trade_total_qty": u + s,
        "book_imbalance": _div(b - a, b + a + e),
        "trade_imbalance": _div(u - s, u + s + e),
        "volume_per_book_qty": _div(v, b + a + e),
        "volume_per_trade_qty": _div(v, u + s + e),
        "log_volume": log_volume,
    }


def market_features(df: DataFrame, eps: float = 1e-6) -> DataFrame:
    """Add the seven market features; fails if a market field is absent."""
    require_columns(df, MARKET_FIELDS, "market field")
    feats = market_feature_columns(eps)
    keep = [c for c in df.columns if c not in feats]
    return df.select(*keep, *[e.alias(n) for n, e in feats.items()])


def microstructure_feature_columns(eps: float = 1e-10) -> dict[str, Column]:
    """The 58 order-book and order-flow features of the feature-table recipe.

    Names that share a formula are all emitted because feature specs select
    by name.  Shorthands: D depth, T traded, N net flow, OFI and DI imbalances.
    """
    b, a, u, s, v = (_d(c) for c in MARKET_FIELDS)
    e = F.lit(eps)
    D = b + a
    T_ = u + s
    N = u - s
    OFI = _div(N, T_ + e)
    DI = _div(b - a, D + e)

    def per_v(x):
        return _div(x, v + e)

    def per_D(x):
        return _div(x, D + e)

    def per_T(x):
        return _div(x, T_ + e)

    absN = F.abs(N)
    spread = F.abs(b - a)
    return {
        # products of book and flow quantities
        "bid_ask_interaction": b * a,
        "bid_buy_interaction": b * u,
        "bid_sell_interaction": b * s,
        "ask_buy_interaction": a * u,
        "ask_sell_interaction": a * s,
        "volume_weighted_sell": s * v,
        "volume_weighted_buy": u * v,
        # ratios and pressures
        "buy_sell_ratio": _div(u, s + e),
        "selling_pressure": per_v(s),
        "buying_pressure": per_v(u),
        "liquidity_ratio": per_v(D),
        "order_flow_imbalance": OFI,
        "net_order_flow": N,
        "total_depth": D,
        "bid_ask_imbalance": DI,
        "depth_imbalance": DI,
        "relative_spread": per_D(spread),
        # logarithms
        "log_volume": F.log1p(v),
        "log_depth": F.log1p(D),
        "log_buy_qty": F.log1p(u),
        "log_sell_qty": F.log1p(s),
        "log_bid_qty": F.log1p(b),
        "log_ask_qty": F.log1p(a),
        # spread and impact proxies
        "effective_spread_proxy": per_v(absN),
        "kyle_lambda": per_v(absN),
        "execution_shortfall_proxy": per_v(absN),
        "realized_spread_proxy": per_v(F.lit(2.0) * absN),
        "normalized_net_flow": per_v(N),
        "net_buying_ratio": per_v(N),
        "price_impact_proxy": per_D(N),
        "trade_informativeness": per_D(N),
        "adverse_selection_proxy": per_D(N) * v,
        # activity and depletion
        "aggressive_flow_ratio": per_D(T_),
        "execution_rate": per_D(T_),
        "liquidity_consumption": per_D(T_),
        "volume_depth_ratio": per_D(v),
        "depth_depletion": per_D(v),
        "market_stress": per_D(v) * F.abs(OFI),
        "flow_toxicity": F.abs(OFI) * v,
        "activity_intensity": per_v(T_),
        "fill_probability": per_T(v),
        "market_efficiency": _div(v, spread + e),
        # interactions and spreads
        "quote_volatility_proxy": F.abs(DI),
        "flow_depth_interaction": N * D,
        "imbalance_volume_interaction": OFI * v,
        "depth_volume_interaction": D * v,
        "buy_sell_spread": absN,
        "bid_ask_spread": spread,
        # shapes and shares
        "sqrt_volume": F.sqrt(v),
        "sqrt_depth": F.sqrt(D),
        "volume_squared": v * v,
        "imbalance_squared": OFI * OFI,
        "bid_ratio": per_D(b),
        "ask_ratio": per_D(a),
        "buy_ratio": per_T(u),
        "sell_ratio": per_T(s),
        "directional_volume": N * F.log1p(v),
        "signed_volume": F.signum(N) * v,
    }


# Names of the microstructure features, in the order they are produced.
MICROSTRUCTURE_NAMES = [
    "bid_ask_interaction", "bid_buy_interaction", "bid_sell_interaction", "ask_buy_interaction",
    "ask_sell_interaction", "volume_weighted_sell", "volume_weighted_buy", "buy_sell_ratio", "selling_pressure",
    "buying_pressure", "liquidity_ratio", "order_flow_imbalance", "net_order_flow", "total_depth",
    "bid_ask_imbalance", "depth_imbalance", "relative_spread", "log_volume", "log_depth", "log_buy_qty",
    "log_sell_qty", "log_bid_qty", "log_ask_qty", "effective_spread_proxy", "kyle_lambda",
    "execution_shortfall_proxy", "realized_spread_proxy", "normalized_net_flow", "net_buying_ratio",
    "price_impact_proxy", "trade_informativeness", "adverse_selection_proxy", "aggressive_flow_ratio",
    "execution_rate", "liquidity_consumption", "volume_depth_ratio", "depth_depletion", "market_stress",
    "flow_toxicity", "activity_intensity", "fill_probability", "market_efficiency", "quote_volatility_proxy",
    "flow_depth_interaction", "imbalance_volume_interaction", "depth_volume_interaction", "buy_sell_spread",
    "bid_ask_spread", "sqrt_volume", "sqrt_depth", "volume_squared", "imbalance_squared", "bid_ratio",
    "ask_ratio", "buy_ratio", "sell_ratio", "directional_volume", "signed_volume",
]


def sanitize_nonfinite(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Null, NaN and +-infinity become 0 in every numeric column."""
    nums = set(numeric_columns(df, tuple(exclude)))
    return df.select(*[zero_nonfinite(c).cast(df.schema[c].dataType).alias(c) if c in nums else F.col(c)
                       for c in df.columns])


def microstructure_features(df: DataFrame, eps: float = 1e-10, keep: Sequence[str] | None = None,
                            key_cols: Sequence[str] = ("bar_id", "score_id")) -> DataFrame:
    """Add the microstructure features, then zero every non-finite value.

    ``keep`` limits which derived columns are produced (all by default).
    """
    require_columns(df, MARKET_FIELDS, "market field")
    feats = microstructure_feature_columns(eps)
    if keep is not None:
        feats = {k: v for k, v in feats.items() if k in set(keep)}
    base = [c for c in df.columns if c not in feats]
    wide = df.select(*base, *[e.alias(n) for n, e in feats.items()])
    return sanitize_nonfinite(wide, exclude=tuple(k for k in key_cols if k in df.columns))


ROW_STATS = ["sum", "mean", "median", "max", "min", "std"]


def _row_stats(values: Sequence[Column]) -> dict[str, Column]:
    k = len(values)
    arr = F.array(*values)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    mean = total / F.lit(float(k))
    srt = F.sort_array(arr)
    if k % 2:
        median = F.element_at(srt, k // 2 + 1)
    else:
        median = (F.element_at(srt, k // 2) + F.element_at(srt, k // 2 + 1)) / F.lit(2.0)
    # The mean is bound once; inside the inner lambda it would be summed again for every value.
    ss = F.get(F.transform(F.array(mean), lambda m: F.aggregate(
        arr, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m))), F.lit(0))
    std = F.sqrt(ss / F.lit(float(k - 1))) if k > 1 else F.lit(None).cast("double")
    return {"sum": total, "mean": mean, "median": median, "max": F.array_max(arr),
            "min": F.array_min(arr), "std": std}


def rowwise_group_stats(df: DataFrame, negative: Sequence[str], positive: Sequence[str],
                        windows: Sequence[int], stats: Sequence[str] = tuple(ROW_STATS),
                        only: Sequence[str] | None = None) -> DataFrame:
    """Across-column sum, mean, median, max, min and sample std over the first
    k names of each list, for every k in ``windows``.

    Produces ``<Side>_features_<k>_<stat>``; ``only`` restricts the output to
    the named aggregate columns.
    """
    wanted = set(only) if only is not None else None
    new: list[Column] = []
    for side, names in (("Negative", list(negative)), ("Positive", list(positive))):
        for k in windows:
            if len(names) < k:
                raise ValueError(f"{side} list has {len(names)} names, fewer than window {k}")
            cols = [f"{side}_features_{k}_{s}" for s in stats]
            if wanted is not None and not wanted.intersection(cols):
                continue
            require_columns(df, names[:k], "feature")
            exprs = _row_stats([_d(n) for n in names[:k]])
            for s, c in zip(stats, cols):
                if wanted is None or c in wanted:
                    new.append(exprs[s].alias(c))
    return df.select("*", *new)


# Largest finite half-precision magnitude.
HALF_MAX = 65504.0


# Veltkamp splitting constant: multiplying by 2^42 + 1 and cancelling keeps
# 53 - 42 = 11 significant bits, the precision of half floats.
_SPLIT = 2.0 ** 42 + 1.0
# Below the smallest normal half value the spacing is fixed at 2^-24.
_HALF_MIN_NORMAL = 2.0 ** -14
_HALF_SUBNORMAL_STEP = 2.0 ** -24


def half_round(c: Column) -> Column:
    """Round a double to the nearest half-precision value, ties to even.

    Normal range: Veltkamp splitting ``hi = x*C - (x*C - x)`` with
    ``C = 2^42 + 1`` rounds to 11 significant bits in plain double arithmetic.
    Subnormal range: a fixed step of 2^-24 with ``rint``.  Zero and non-finite
    values pass through.  Values must lie inside the half range.
    """
    x = c.cast("double")
    scaled = x * F.lit(_SPLIT)
    hi = scaled - (scaled - x)
    small = F.rint(x / F.lit(_HALF_SUBNORMAL_STEP)) * F.lit(_HALF_SUBNORMAL_STEP)
    return F.when(~is_finite(x), x).when(F.abs(x) < F.lit(_HALF_MIN_NORMAL), small).otherwise(hi)


def precision_plan(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, str]:
    """Chosen storage precision per float column: 'half' if the finite range
    lies strictly inside +-65504, else 'single'.  One aggregation pass."""
    cols = list(columns) if columns is not None else float_columns(df)
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        fin = F.when(is_finite(c), F.col(c).cast("double"))
        aggs += [F.min(fin).alias(f"mn{i}"), F.max(fin).alias(f"mx{i}")]
    row = df.agg(*aggs).first()
    plan = {}
    for i, c in enumerate(cols):
        mn, mx = row[f"mn{i}"], row[f"mx{i}"]
        inside = mn is not None and mx is not None and -HALF_MAX < mn and mx < HALF_MAX
        plan[c] = "half" if inside else "single"
    return plan


def precision_downcast(df: DataFrame, plan: dict[str, str] | None = None,
                       side: dict | None = None) -> DataFrame:
    """Round half-precision columns per :func:`precision_plan`; store as float."""
    plan = plan if plan is not None else precision_plan(df)
    if side is not None:
        side["precision"] = plan
    out = []
    for c in df.columns:
        if c in plan:
            x = F.col(c).cast("double")
            out.append((half_round(x) if plan[c] == "half" else x).cast("float").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def precision_report(spark, plan: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(sorted(plan.items()), "column string, precision string")


def calendar_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """hour, minute, weekday (Monday = 0) and hour / minute text keys."""
    t = F.col(ts)
    return df.select("*", F.hour(t).alias("hour"), F.minute(t).alias("minute"),
                     F.weekday(t).alias("dayofweek"),
                     F.date_format(t, "yyyy-MM-dd-HH").alias("hour_key"),
                     F.date_format(t, "yyyy-MM-dd-HH-mm").alias("minute_key"))


FLOAT_MAX = 3.4028234663852886e38


def beyond_float(c: Column) -> Column:
    return is_finite(c) & (F.abs(c) > F.lit(FLOAT_MAX))


# DuckDB statement of market_features over distinct bars.
MARKET_FEATURES_SQL = """
WITH b AS (SELECT DISTINCT ON (bar_id) bar_id, CAST(bid_qty AS DOUBLE) AS b, CAST(ask_qty AS DOUBLE) AS a,
             CAST(buy_qty AS DOUBLE) AS u, CAST(sell_qty AS DOUBLE) AS s, CAST(volume AS DOUBLE) AS v FROM bars)
SELECT bar_id, b + a AS book_total_qty, u + s AS trade_total_qty,
  (b - a) / (b + a + 1e-6) AS book_imbalance, (u - s) / (u + s + 1e-6) AS trade_imbalance,
  v / (b + a + 1e-6) AS volume_per_book_qty, v / (u + s + 1e-6) AS volume_per_trade_qty,
  ln(1 + greatest(v, 0.0)) AS log_volume
FROM b
"""

# DuckDB statement of calendar_features (Monday = 0).
CALENDAR_FEATURES_SQL = """
SELECT DISTINCT bar_id, CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
  CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek, strftime(ts, '%Y-%m-%d-%H') AS hour_key,
  strftime(ts, '%Y-%m-%d-%H-%M') AS minute_key
FROM bars
"""


def _zero_nonfinite_sql(expr: str) -> str:
    # The statements test NaN through isfinite / isinf: DuckDB can fold isnan on a
    # Parquet column to false from column statistics, which do not record NaN.
    return f"CASE WHEN ({expr}) IS NULL OR NOT isfinite({expr}) THEN 0.0 ELSE {expr} END"


# Order-book and order-flow features named in the microstructure recipe, as DuckDB expressions (eps 1e-10).
_MICROSTRUCTURE_SQL = {
    "buy_sell_ratio": "u / (s + 1e-10)",
    "liquidity_ratio": "(b + a) / (v + 1e-10)",
    "relative_spread": "abs(b - a) / (b + a + 1e-10)",
    "kyle_lambda": "abs(u - s) / (v + 1e-10)",
    "market_stress": "v / (b + a + 1e-10) * abs((u - s) / (u + s + 1e-10))",
    "sqrt_volume": "CASE WHEN v >= 0 THEN sqrt(v) ELSE CAST('NaN' AS DOUBLE) END",
    "signed_volume": "sign(u - s) * v",
    "log_volume": "CASE WHEN 1 + v > 0 THEN ln(1 + v) WHEN 1 + v = 0 THEN CAST('-Infinity' AS DOUBLE) "
                  "ELSE CAST('NaN' AS DOUBLE) END",
    "log_depth": "CASE WHEN 1 + b + a > 0 THEN ln(1 + b + a) WHEN 1 + b + a = 0 THEN CAST('-Infinity' AS DOUBLE) "
                 "ELSE CAST('NaN' AS DOUBLE) END",
    "order_flow_imbalance": "(u - s) / (u + s + 1e-10)",
    "depth_imbalance": "(b - a) / (b + a + 1e-10)",
}

# DuckDB statement of microstructure_features for the named features, after zeroing non-finite values.
MICROSTRUCTURE_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT ON (bar_id) bar_id, CAST(bid_qty AS DOUBLE) AS b, CAST(ask_qty AS DOUBLE) AS a,
             CAST(buy_qty AS DOUBLE) AS u, CAST(sell_qty AS DOUBLE) AS s, CAST(volume AS DOUBLE) AS v FROM bars)
SELECT bar_id, """ + ",\n  ".join(f"{_zero_nonfinite_sql(e)} AS {n}" for n, e in _MICROSTRUCTURE_SQL.items()) + """
FROM r
"""

# DuckDB statement of sanitize_nonfinite for the columns that carry nulls, NaN or infinity.
SANITIZE_NONFINITE_SQL = """
SELECT bar_id, instrument, ts, """ + ", ".join(
    f"CAST({_zero_nonfinite_sql(c)} AS FLOAT) AS {c}" for c in ("buy_qty", "X10", "X20", "X21", "label")) + """
FROM bars
"""
