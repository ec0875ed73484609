"""Distributed building blocks against direct NumPy / pandas versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickforge.functions import quantiles as qmod
from tickforge.operators.distribution import density_long
from tickforge.operators.features import half_round
from tickforge.sources.series import bar_series, dense_index, instrument_series


def _bars_frame(spark, n=3000, seed=1, hot_share=1 / 3):
    rng = np.random.default_rng(seed)
    inst = np.where(rng.random(n) < hot_share, "HOT", rng.choice(["A", "B", "C", "D"], n))
    ts = pd.Timestamp("2025-01-06") + pd.to_timedelta(rng.integers(0, 86400 * 5, n), unit="s")
    pdf = pd.DataFrame({"bar_id": np.arange(n, dtype=np.int64), "instrument": inst, "ts": ts,
                        "x": rng.normal(size=n), "label": rng.normal(size=n)})
    pdf.loc[5, "ts"] = pdf.loc[6, "ts"]  # a tie in time, broken by bar_id
    repeated = pdf.iloc[:40]             # re-delivered bars: whole-row copies
    full = pd.concat([pdf, repeated]).sample(frac=1, random_state=3).reset_index(drop=True)
    df = spark.createDataFrame(full).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    return df.repartition(7), pdf


def test_bar_series_is_dense_and_ordered(spark):
    df, pdf = _bars_frame(spark)
    got = bar_series(df).select("bar_id", "pos").toPandas().set_index("bar_id")["pos"]
    want = pdf.sort_values(["ts", "bar_id"]).reset_index(drop=True)
    want = pd.Series(np.arange(len(want)), index=want["bar_id"])
    assert len(got) == len(pdf)
    assert (got.sort_index() == want.sort_index()).all()


def test_instrument_index_with_hot_key(spark):
    df, pdf = _bars_frame(spark)
    got = instrument_series(df).select("bar_id", "idx").toPandas().set_index("bar_id")["idx"].sort_index()
    want = pdf.sort_values(["instrument", "ts", "bar_id"]).groupby("instrument").cumcount()
    want.index = pdf.sort_values(["instrument", "ts", "bar_id"])["bar_id"].values
    assert (got == want.sort_index()).all()


def test_dense_index_survives_repartitioning(spark):
    df, _ = _bars_frame(spark)
    a = dense_index(df.repartition(3), ["ts", "bar_id"], dedupe_cols=["bar_id", "ts"]).select("bar_id", "pos")
    b = dense_index(df.repartition(11), ["ts", "bar_id"], dedupe_cols=["bar_id", "ts"], num_partitions=5)
    assert sorted(a.collect()) == sorted(b.select("bar_id", "pos").collect())


@pytest.mark.parametrize("limit", [0, 10**9], ids=["distributed", "in_memory"])
def test_quantiles_match_numpy(spark, monkeypatch, limit):
    monkeypatch.setattr(qmod, "IN_MEMORY_GROUP_LIMIT", limit)
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 2001, p=[0.6, 0.3, 0.1]), "v": rng.standard_t(3, 2001)})
    pdf.loc[:50, "v"] = 1.5  # ties
    df = spark.createDataFrame(pdf)
    got = qmod.quantiles(df, "v", [0.01, 0.5, 0.8, 0.95], ["g"], names=["a", "b", "c", "d"]).toPandas()
    for _, row in got.iterrows():
        want = np.quantile(pdf[pdf.g == row["g"]].v, [0.01, 0.5, 0.8, 0.95])
        assert np.allclose([row.a, row.b, row.c, row.d], want, rtol=0, atol=1e-12)
    g = qmod.quantile_values(df, "v", [0.8])[0]
    assert abs(g - np.quantile(pdf.v, 0.8)) < 1e-12


def test_half_round_matches_numpy_float16(spark):
    rng = np.random.default_rng(0)
    h = rng.normal(0, 100, 2000).astype(np.float16).astype(np.float64)
    spacing = np.abs(np.spacing(h.astype(np.float16)).astype(np.float64))
    xs = np.concatenate([rng.normal(0, 1, 3000), rng.uniform(-65000, 65000, 3000), rng.normal(0, 1e-6, 1000),
                         h + spacing / 2, h - spacing / 2, [0.0, -0.0]])
    df = spark.createDataFrame(pd.DataFrame({"x": xs}))
    got = df.select(half_round(F.col("x")).alias("r")).toPandas()["r"].to_numpy()
    want = xs.astype(np.float16).astype(np.float64)
    assert np.array_equal(got, want)


def test_half_round_passes_non_finite(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (None,)], "x double")
    got = [r["r"] for r in df.select(half_round(F.col("x")).alias("r")).collect()]
    assert np.isnan(got[0]) and got[1] == float("inf") and got[2] is None


def test_timestamps_are_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 6, 23, 59, 30),)], "ts timestamp_ntz")
    assert df.select(F.hour("ts")).first()[0] == 23


def test_binned_densities_match_the_sum_over_all_values(spark):
    rng = np.random.default_rng(4)
    curves = {"wide": np.append(rng.normal(size=4000), [40.0, -1e3]), "two": np.array([1.0, 2.0]), "same": np.full(5, 3.0)}
    rows = spark.createDataFrame([(c, float(v)) for c, values in curves.items() for v in [*values, np.nan]], "curve string, v double")
    found = density_long(rows, points=50).toPandas()
    assert len(found) == 150 and found[found.curve == "same"].density.isna().all()
    for curve in ("wide", "two"):
        v, got = curves[curve], found[found.curve == curve]
        h = v.std(ddof=1) * len(v) ** -0.2
        x = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 50)
        want = np.exp(-0.5 * ((x[:, None] - v) / h) ** 2).sum(1) / (len(v) * h * np.sqrt(2 * np.pi))
        assert np.allclose(got.x, x) and np.abs(got.density - want).max() <= 1e-11 * want.max()
