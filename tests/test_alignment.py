"""Comparing prediction tables, and long chains of correlated features."""

from __future__ import annotations

import pytest

from tickforge.operators.selection import connected_components
from tickforge.plans.modeling import on_shared_bars

PREDICTION = "bar_id long, y_true double, y_pred double, model string"


def test_models_are_compared_on_shared_bars(spark):
    given = spark.createDataFrame([(1, 0.5, 0.1, "a"), (2, 0.25, 0.1, "a")], PREDICTION)
    new = spark.createDataFrame([(2, 0.25, 0.3, "b"), (3, 1.0, 0.3, "b")], PREDICTION)
    old, fresh, dropped = on_shared_bars(given, new, "a")
    assert [r.bar_id for r in old.collect()] == [r.bar_id for r in fresh.collect()] == [2]
    assert {(r.bar_id, r.side) for r in dropped.collect()} == {(1, "given"), (3, "new")}


def test_a_differing_truth_fails(spark):
    given = spark.createDataFrame([(1, 0.5, 0.1, "a")], PREDICTION)
    with pytest.raises(ValueError, match="disagree"):
        on_shared_bars(given, spark.createDataFrame([(1, 0.75, 0.1, "b")], PREDICTION), "a")


def test_a_long_chain_is_one_component(spark):
    names = [f"f{k:03d}" for k in range(130)]
    nodes = spark.createDataFrame([(n,) for n in names], "feature string")
    edges = spark.createDataFrame(list(zip(names, names[1:], strict=False)), "a string, b string")
    assert {r.component for r in connected_components(nodes, edges).collect()} == {"f000"}
