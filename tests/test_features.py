"""Row-local features, windows, aggregates and the allow-list filter."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickforge.operators import features as feat


def _bars(spark, rows):
    cols = "bar_id bigint, instrument string, ts timestamp_ntz, bid_qty float, ask_qty float, " \
           "buy_qty float, sell_qty float, volume float, X1 float, label float"
    return spark.createDataFrame(rows, cols)


def _series_rows(values, instrument="A"):
    base = dt.datetime(2025, 1, 6)
    return [(i + 1, instrument, base + dt.timedelta(minutes=i), 1.0, 1.0, 1.0, 1.0, float(v), float(v), 0.0)
            for i, v in enumerate(values)]


def test_row_stats(spark):
    df = spark.createDataFrame([(1.0, 2.0, 4.0, 9.0)], "a double, b double, c double, d double")
    out = feat.rowwise_group_stats(df, ["a", "b", "c", "d"], ["a", "b", "c", "d"], [4]).first()
    assert out["Negative_features_4_sum"] == 16
    assert out["Negative_features_4_mean"] == 4
    assert out["Negative_features_4_median"] == 3
    assert out["Negative_features_4_min"] == 1 and out["Negative_features_4_max"] == 9
    assert abs(out["Negative_features_4_std"] - 3.559026) < 1e-6
    with pytest.raises(ValueError):
        feat.rowwise_group_stats(df, ["a"], ["a"], [2])


def test_log_volume_of_negative_volume(spark):
    bars = _bars(spark, _series_rows([-0.5]))
    assert feat.market_features(bars).first()["log_volume"] == 0.0
    micro = feat.microstructure_features(bars).first()
    assert abs(micro["log_volume"] - math.log1p(-0.5)) < 1e-12
    assert micro["sqrt_volume"] == 0.0  # NaN zeroed


def test_microstructure_names_match_formulas(spark):
    assert list(feat.microstructure_feature_columns().keys()) == feat.MICROSTRUCTURE_NAMES
    assert len(feat.MICROSTRUCTURE_NAMES) == 58


def test_market_features_need_all_fields(spark):
    with pytest.raises(ValueError):
        feat.market_features(_bars(spark, _series_rows([1])).drop("volume"))


def test_sanitize_is_idempotent(spark):
    df = spark.createDataFrame([(1, float("nan"), float("inf"), None, 3.0e38)], "k bigint, a double, b double, "
                                                                                  "c double, d double")
    once = feat.sanitize_nonfinite(df)
    assert once.collect() == feat.sanitize_nonfinite(once).collect()
    assert once.first()["d"] == 3.0e38
