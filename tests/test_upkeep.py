"""Late bars, streamed bars and weekly correlations against whole rebuilds and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickforge.operators.stability import window_correlations, window_stability
from tickforge.sources.tables import distinct_bars, read_table


@pytest.fixture(scope="module")
def bars(spark, sf0001):
    return read_table(spark, sf0001, "bars").persist()


def differing(a, b) -> int:
    return a.exceptAll(b.select(a.columns)).count() + b.select(a.columns).exceptAll(a).count()


def test_weekly_correlations_match_numpy(bars):
    one = distinct_bars(bars)
    features = ["X1", "X2", "X7", "X20", "buy_qty"]
    names = [*features, "minus"]
    rows = one.withColumn("minus", -F.col("X1").cast("double")).withColumn("week", F.date_trunc("week", "ts"))
    found = {r.feature: r for r in window_stability(window_correlations(rows, names)).collect()}
    data = rows.select("week", "label", *names).toPandas()
    for name in names:
        values = []
        for _, week in data.groupby("week"):
            x, y = week[name].astype(float).to_numpy(), week["label"].astype(float).to_numpy()
            ok = np.isfinite(x) & np.isfinite(y)
            if ok.sum() > 1 and x[ok].std() > 0 and y[ok].std() > 0:
                values.append(np.corrcoef(x[ok], y[ok])[0, 1])
        r = found[name]
        assert r.window_count == len(values)
        if values:
            same = np.mean(np.sign(values) == np.sign(np.mean(values)))
            assert np.allclose([r.corr_mean, r.corr_std, r.corr_min, r.corr_max, r.same_sign_share, r.stability_score],
                               [np.mean(values), np.std(values), min(values), max(values), same,
                                abs(np.mean(values)) - np.std(values) / 2], atol=1e-9)
    assert found["X7"].window_count == 0 and found["X7"].corr_mean is None
    assert np.isclose(found["minus"].corr_mean, -found["X1"].corr_mean)
    assert np.isclose(found["minus"].stability_score, found["X1"].stability_score)
