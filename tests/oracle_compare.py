"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["bars", "score_bars", "submission_template", "model_predictions", "gate_scores",
          "importance_runs", "allowed_minutes", "feature_spec"]


def run_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str], rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    cols = [c for c in duck_pdf.columns]
    assert set(cols) <= set(spark_pdf.columns), (cols, list(spark_pdf.columns))
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    a = spark_pdf[cols].sort_values(key).reset_index(drop=True)
    b = duck_pdf[cols].sort_values(key).reset_index(drop=True)
    for c in cols:
        # An integer column with nulls arrives from Spark as float with NaN.
        integral = str(b[c].dtype).lower().startswith(("int", "uint"))
        for i, (x, y) in enumerate(zip(a[c].tolist(), b[c].tolist())):
            x, y = _norm(x), _norm(y)
            if integral and x == "nan":
                x = None
            if isinstance(x, float) and isinstance(y, float):
                if math.isinf(x) or math.isinf(y):
                    assert x == y, (c, i, x, y)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, i, x, y)
            else:
                if isinstance(x, float) != isinstance(y, float) and x is not None and y is not None \
                        and x != "nan" and y != "nan":
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, i, x, y)
                else:
                    assert x == y, (c, i, x, y)
