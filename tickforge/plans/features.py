"""Feature, scan and split jobs over the bar tables.

Each job takes ``(spark, data_dir)`` and returns its result DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import features as feat
from tickforge.operators import distribution, splits, temporal, weights
from tickforge.operators.allowlist import time_allowlist_filter as _allowlist
from tickforge.operators.quality import finite_gate
from tickforge.sources.series import bar_series
from tickforge.sources.tables import MARKET_FIELDS, distinct_bars, numeric_columns, read_table, x_columns


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bars")


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven row-local book and trade-flow features per distinct bar."""
    return feat.market_features(distinct_bars(_bars(spark, data_dir)))


def microstructure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 58 microstructure features per distinct bar, non-finite values zeroed."""
    return feat.microstructure_features(distinct_bars(_bars(spark, data_dir)))


def sanitize_nonfinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric null, NaN and infinity of the bars replaced by zero."""
    return feat.sanitize_nonfinite(_bars(spark, data_dir))


def read_spec(spark: SparkSession, data_dir: str) -> dict:
    """The one-row feature specification as plain lists."""
    row = read_table(spark, data_dir, "feature_spec").orderBy("spec_id").first()
    return {"spec_id": row["spec_id"], "windows": list(row["aggregation_windows"]),
            "negative": list(row["negative_features"]), "positive": list(row["positive_features"]),
            "final": list(row["final_features"])}


def rowwise_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Across-column statistics over the first k spec names, per distinct bar."""
    spec = read_spec(spark, data_dir)
    base = feat.microstructure_features(distinct_bars(_bars(spark, data_dir)))
    out = feat.rowwise_group_stats(base, spec["negative"], spec["positive"], spec["windows"])
    aggs = [c for c in out.columns if c.startswith(("Negative_features_", "Positive_features_"))]
    return out.select("bar_id", *aggs)


def precision_downcast(spark: SparkSession, data_dir: str, side: dict | None = None) -> DataFrame:
    """Float columns rounded to half precision where their range allows it."""
    bars = _bars(spark, data_dir)
    cols = [c for c in numeric_columns(bars, ("bar_id",)) if c in set(feat.float_columns(bars))]
    plan = feat.precision_plan(bars, cols)
    out = feat.precision_downcast(bars, plan)
    if side is not None:
        side["precision"] = feat.precision_report(spark, plan)
    return out


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, minute, weekday and text keys per distinct bar."""
    return feat.calendar_features(distinct_bars(_bars(spark, data_dir)).select("bar_id", "ts")).drop("ts")


def time_allowlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bars whose minute is on the allow-list sheet."""
    return _allowlist(_bars(spark, data_dir), read_table(spark, data_dir, "allowed_minutes"))


def scan_ordered(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None,
                 include_label: bool = True, first_n: int | None = None) -> DataFrame:
    """The series in time order with a dense position, chosen columns as float."""
    bars = _bars(spark, data_dir)
    if first_n is not None and first_n <= 0:
        raise ValueError("first_n must be positive")
    nums = [c for c in numeric_columns(bars, ("bar_id",)) if c != "label"]
    wanted = [c for c in columns if c in bars.columns and c != "label"] if columns else nums
    s = bar_series(bars, ["instrument", *wanted, "label"])
    if first_n is not None:
        s = s.where(F.col("pos") < F.lit(first_n))
    cols = ["pos", "bar_id", "instrument", *[F.col(c).cast("float").alias(c) for c in wanted]]
    if include_label:
        cols.append(F.col("label").cast("float").alias("label"))
    return s.orderBy("pos").select(*cols)


def scan_timestamped(spark: SparkSession, data_dir: str, first_n: int | None = None) -> DataFrame:
    """The series with ``timestamp`` exposed, sorted by time, optionally the first N."""
    if first_n is not None and first_n <= 0:
        raise ValueError("first_n must be positive")
    bars = _bars(spark, data_dir)
    s = bar_series(bars)
    if first_n is not None:
        s = s.where(F.col("pos") < F.lit(first_n))
    rest = [c for c in bars.columns if c not in ("ts", "bar_id", "instrument")]
    return s.orderBy("pos").select(F.col("ts").alias("timestamp"), "bar_id", "instrument", *rest)


DEFAULT_FEATURES = [f"X{i}" for i in range(1, 49)] + list(MARKET_FIELDS)
# Default list of the feature scan: signals and book-side features.
SCAN_FEATURES = [f"X{i}" for i in range(1, 10)] + ["bid_qty", "ask_qty", "book_total_qty", "book_imbalance",
                                                   "volume_per_book_qty", "log_volume"]


def scan_for_features(spark: SparkSession, data_dir: str, features: Sequence[str] | None = None) -> DataFrame:
    """Read only what a feature list needs, add market features, gate on finiteness."""
    bars = _bars(spark, data_dir)
    feats = list(features) if features is not None else SCAN_FEATURES
    known = set(bars.columns) | set(feat.MARKET_FEATURE_NAMES)
    unknown = [f for f in feats if f not in known]
    if unknown:
        raise ValueError(f"unknown features: {', '.join(unknown)}")
    raw = [f for f in feats if f in bars.columns and f not in MARKET_FIELDS]
    s = bar_series(bars, [*dict.fromkeys([*raw, *MARKET_FIELDS, "label"])])
    s = feat.market_features(s)
    finite_gate(s, feats, strict=True)
    return s.orderBy("pos").select("bar_id", *[F.col(f).cast("double").alias(f) for f in feats],
                                   F.col("label").cast("double").alias("label"))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags 1, 5, 10 of volume, X1, X2 within each instrument."""
    return temporal.lag_features(_bars(spark, data_dir), keep_input=False)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing means over 5 and 10 rows of volume and X1 within each instrument."""
    return temporal.rolling_mean(_bars(spark, data_dir), keep_input=False)


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing sample stds over 5 and 10 rows of volume and X1 within each instrument."""
    return temporal.rolling_std(_bars(spark, data_dir), keep_input=False)


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """First differences of volume, book imbalance and log volume within each instrument."""
    return temporal.first_difference(_bars(spark, data_dir), keep_input=False)


def temporal_feature_set(spark: SparkSession, data_dir: str, recipe: str = "recorded") -> DataFrame:
    """All bar columns, market features and the recorded lag / rolling recipe."""
    return temporal.temporal_feature_set(_bars(spark, data_dir), recipe)


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_series(_bars(spark, data_dir), [])


def split_holdout(spark: SparkSession, data_dir: str, fraction: float = 0.2, gap: int = 0) -> DataFrame:
    """Training prefix and last-fraction validation, one row per bar on a side."""
    s = _series(spark, data_dir)
    f = splits.holdout_bounds(s.count(), fraction, gap)
    return splits.tag_folds(s, [f]).select("bar_id", "pos", "fold", "role")


def split_expanding(spark: SparkSession, data_dir: str, k: int = 5, gap: int | str = 0) -> DataFrame:
    """Expanding-window folds, one row per fold and bar on a side."""
    s = _series(spark, data_dir)
    folds = splits.expanding_folds(s.count(), k, gap)
    return splits.tag_folds(s, folds).select("fold", "bar_id", "pos", "role")


def split_purged(spark: SparkSession, data_dir: str, groups: int = 6, gap: int = 1) -> DataFrame:
    """Purged group folds, one row per fold and bar on a side."""
    s = _series(spark, data_dir)
    folds = splits.purged_folds(s.count(), groups, gap)
    return splits.tag_folds(s, folds).select("fold", "bar_id", "pos", "role")


def split_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar folds by timestamp with leakage and emptiness checks."""
    bars = distinct_bars(_bars(spark, data_dir)).select("bar_id", "ts")
    return splits.calendar_tag(bars).select("fold", "fold_label", "bar_id", "role")


def sample_weights_bucket(spark: SparkSession, data_dir: str, side: dict | None = None) -> DataFrame:
    """Training weights 1 / 1.5 / 3 by training quantiles of the absolute label."""
    return weights.sample_weights_bucket(_bars(spark, data_dir), side=side)


def sample_weights_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weights ramping between the q80, q95 and q99 of the absolute label."""
    return weights.sample_weights_continuous(_bars(spark, data_dir))


def tail_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal / positive-tail / negative-tail classes of training bars, balanced."""
    return weights.tail_classes(_bars(spark, data_dir))


def x_names(spark: SparkSession, data_dir: str) -> list[str]:
    return x_columns(_bars(spark, data_dir))


def label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label distribution over all bars, the training prefix and the holdout."""
    return distribution.label_stats(_bars(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each feature in training bars against scoring rows."""
    return distribution.feature_drift(_bars(spark, data_dir), read_table(spark, data_dir, "score_bars"))
