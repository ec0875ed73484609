"""Data-quality reports: shapes, bad-value audits, finite gates, prediction
alignment, order-free content fingerprints and key-based table diffs.

Per-column audits run as one wide aggregation (a single scan); the one-row
result is turned into long rows inside Spark with ``explode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.functions.numeric import is_inf, is_nan
from tickforge.sources.tables import MARKET_FIELDS, numeric_columns


def table_profile(tables: dict[str, DataFrame], label: str = "label",
                  market: Sequence[str] = tuple(MARKET_FIELDS)) -> DataFrame:
    """One row per table: counts, column list, label and market-field presence."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        found = [m for m in market if m in cols]
        missing = [m for m in market if m not in cols]
        row = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(cols)).cast("int").alias("column_count"),
            F.lit(",".join(cols)).alias("columns"),
            F.lit(label in cols).alias("has_label"),
            F.lit(",".join(found)).alias("found_market"),
            F.lit(",".join(missing)).alias("missing_market"))
        out = row if out is None else out.unionByName(row)
    return out


def nonfinite_counts(df: DataFrame, columns: Sequence[str] | None = None,
                     as_float: bool = False) -> DataFrame:
    """Long table ``column, null_count, nan_count, inf_count, total`` in one scan.

    With ``as_float`` values are first cast to 32-bit float, so magnitudes
    beyond the float range count as infinity.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("float") if as_float else F.col(c)
        fl = isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)) or as_float
        aggs.append(F.count_if(x.isNull()).alias(f"n{i}"))
        aggs.append((F.count_if(is_nan(x)) if fl else F.lit(0).cast("long")).alias(f"a{i}"))
        aggs.append((F.count_if(is_inf(x)) if fl else F.lit(0).cast("long")).alias(f"f{i}"))
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").cast("long").alias("null_count"),
                 F.col(f"a{i}").cast("long").alias("nan_count"), F.col(f"f{i}").cast("long").alias("inf_count"),
                 F.lit(i).alias("_ord"))
        for i, c in enumerate(cols)])).alias("_r")
    long = one.select(rows).select("_r.*")
    return long.withColumn("total", F.col("null_count") + F.col("nan_count") + F.col("inf_count"))


def nonfinite_audit(df: DataFrame, worst: int = 30, side: dict | None = None) -> DataFrame:
    """Per numeric column bad-value counts with a rank for the worst columns."""
    counts = nonfinite_counts(df)
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("total").desc(), F.col("column").asc())
    ranked = counts.withColumn("_r", F.row_number().over(w))
    out = ranked.select("column", "null_count", "nan_count", "inf_count", "total",
                        F.when((F.col("_r") <= worst) & (F.col("total") > 0), F.col("_r"))
                        .cast("int").alias("worst_rank"), "_ord").orderBy("_ord").drop("_ord")
    if side is not None:
        side["totals"] = counts.agg(
            F.sum("null_count").alias("null_count"), F.sum("nan_count").alias("nan_count"),
            F.sum("inf_count").alias("inf_count"), F.sum("total").alias("total"),
            F.count_if(F.col("total") > 0).cast("int").alias("affected_columns"))
    return out


def data_check_report(tables: dict[str, DataFrame], label: str = "label",
                      market: Sequence[str] = tuple(MARKET_FIELDS)) -> DataFrame:
    """Per table: a summary row (column null) and one row per numeric column."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        missing = ",".join(sorted(m for m in market if m not in cols))
        counts = nonfinite_counts(df)
        rc = df.count()
        per_col = counts.select(
            F.lit(name).alias("table_name"), "column", F.lit(rc).cast("long").alias("row_count"),
            F.lit(len(cols)).cast("int").alias("column_count"), F.lit(label in cols).alias("has_label"),
            F.lit(missing).alias("missing_market"), "null_count", "nan_count", "inf_count", "total",
            F.lit(None).cast("int").alias("affected_columns"))
        summary = counts.agg(
            F.sum("null_count").cast("long").alias("null_count"), F.sum("nan_count").cast("long").alias("nan_count"),
            F.sum("inf_count").cast("long").alias("inf_count"), F.sum("total").cast("long").alias("total"),
            F.count_if(F.col("total") > 0).cast("int").alias("affected_columns")).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("column"),
            F.lit(rc).cast("long").alias("row_count"), F.lit(len(cols)).cast("int").alias("column_count"),
            F.lit(label in cols).alias("has_label"), F.lit(missing).alias("missing_market"),
            "null_count", "nan_count", "inf_count", "total", "affected_columns")
        part = summary.unionByName(per_col)
        out = part if out is None else out.unionByName(part)
    return out


class NonFiniteError(ValueError):
    """Raised by the strict finite gate; carries the report rows."""

    def __init__(self, message: str, report: list | None = None):
        super().__init__(message)
        self.report = report or []


def finite_gate(df: DataFrame, features: Sequence[str], strict: bool = False) -> DataFrame:
    """Null, NaN and infinity counts per listed feature (values taken as float).

    Fails on an empty list or an unknown name.  With ``strict`` it also fails
    when any count is above zero, after computing the report.
    """
    features = list(features)
    if not features:
        raise ValueError("the feature list is empty")
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"features not in the table: {', '.join(missing)}")
    counts = nonfinite_counts(df, features, as_float=True)
    report = counts.select(F.col("column").alias("feature"), "null_count", "nan_count", "inf_count")
    if strict:
        rows = report.collect()
        bad = [r for r in rows if r["null_count"] or r["nan_count"] or r["inf_count"]]
        if bad:
            names = ", ".join(r["feature"] for r in bad)
            raise NonFiniteError(f"non-finite values in: {names}", rows)
    return report


def prediction_alignment(preds: DataFrame, gates: DataFrame | None = None, tol: float = 1e-12,
                         strict: bool = False) -> DataFrame:
    """Differences of every model (and the gate table) against the first model
    in name order: missing or extra bars, y_true mismatches and count mismatch."""
    models = [r["model"] for r in preds.select("model").distinct().orderBy("model").collect()]
    if not models:
        raise ValueError("no predictions")
    ref_name = models[0]
    ref = preds.where(F.col("model") == ref_name).select("bar_id", F.col("y_true").alias("ref_y"))
    others = preds.where(F.col("model") != ref_name).select("model", "bar_id", F.col("y_true").alias("mod_y"))
    # Pair each model with the reference on bar_id; the reference is repeated per model.
    ref_per_model = ref.select("bar_id", "ref_y", F.explode(F.array(*[F.lit(m) for m in models[1:]]))
                               .alias("model")) if len(models) > 1 else None
    parts = []
    if ref_per_model is not None:
        j = ref_per_model.join(others, ["model", "bar_id"], "full_outer")
        kind = (F.when(F.col("mod_y").isNull() & F.col("ref_y").isNotNull(), "missing_in_model")
                .when(F.col("ref_y").isNull() & F.col("mod_y").isNotNull(), "extra_in_model")
                .when(F.abs(F.col("ref_y") - F.col("mod_y")) > F.lit(tol), "y_true_mismatch"))
        parts.append(j.select("model", "bar_id", kind.alias("kind"),
                              F.col("ref_y").cast("double").alias("reference_value"),
                              F.col("mod_y").cast("double").alias("model_value")).where("kind is not null"))
        counts = preds.groupBy("model").agg(F.count(F.lit(1)).alias("n"))
        ref_count = counts.where(F.col("model") == ref_name).first()["n"]
        parts.append(counts.where((F.col("model") != ref_name) & (F.col("n") != F.lit(ref_count))).select(
            "model", F.lit(None).cast("long").alias("bar_id"), F.lit("row_count").alias("kind"),
            F.lit(float(ref_count)).alias("reference_value"), F.col("n").cast("double").alias("model_value")))
    if gates is not None:
        g = gates.select("bar_id", F.lit(1).alias("_g"))
        j = ref.join(g, "bar_id", "full_outer")
        kind = (F.when(F.col("_g").isNull(), "missing_in_model").when(F.col("ref_y").isNull(), "extra_in_model"))
        parts.append(j.select(F.lit("gate_scores").alias("model"), "bar_id", kind.alias("kind"),
                              F.col("ref_y").cast("double").alias("reference_value"),
                              F.lit(None).cast("double").alias("model_value")).where("kind is not null"))
        ref_count = ref.count()
        gn = gates.count()
        if gn != ref_count:
            parts.append(preds.sparkSession.createDataFrame(
                [("gate_scores", None, "row_count", float(ref_count), float(gn))],
                "model string, bar_id bigint, kind string, reference_value double, model_value double"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if strict:
        n = out.count()
        if n:
            raise ValueError(f"predictions are misaligned: {n} differences")
    return out


def _canonical_row(df: DataFrame) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def table_fingerprint(df: DataFrame, name: str) -> DataFrame:
    """Shape and an order-free SHA-256 of the rows.

    Each row is rendered as JSON (nulls and NaN distinct), hashed, and the
    32-bit slices of all row hashes are summed exactly as decimals; the sums
    and the count are hashed again.  Equal multisets of rows give equal
    hashes whatever the partitioning; repeated rows count.
    """
    h = F.sha2(_canonical_row(df), 256)
    slices = [F.conv(F.substring(h, 1 + 8 * i, 8), 16, 10).cast("decimal(38,0)") for i in range(8)]
    agg = df.select(*[s.alias(f"s{i}") for i, s in enumerate(slices)]).agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        *[F.coalesce(F.sum(f"s{i}"), F.lit(0).cast("decimal(38,0)")).alias(f"t{i}") for i in range(8)])
    digest = F.sha2(F.concat_ws(":", F.col("row_count").cast("string"),
                                *[F.col(f"t{i}").cast("string") for i in range(8)]), 256)
    return agg.select(F.lit(name).alias("table_name"), "row_count",
                      F.lit(len(df.columns)).cast("int").alias("column_count"),
                      digest.alias("content_hash"))


def compare_fingerprints(actual: DataFrame, recorded: DataFrame) -> DataFrame:
    j = actual.alias("a").join(recorded.alias("r"), "table_name", "full_outer")
    return j.select("table_name", (F.col("a.row_count").eqNullSafe(F.col("r.row_count"))
                                   & F.col("a.column_count").eqNullSafe(F.col("r.column_count"))
                                   & F.col("a.content_hash").eqNullSafe(F.col("r.content_hash"))).alias("match"))


def table_diff(actual: DataFrame, expected: DataFrame, key: str = "bar_id", tol: float = 1e-12,
               ignored: Sequence[str] = ()) -> DataFrame:
    """Cell-by-cell differences of two tables joined on ``key``."""
    ign = set(ignored) | {key}
    exp_cols = [c for c in expected.columns if c not in ign]
    act_cols = [c for c in actual.columns if c not in ign]
    common = [c for c in exp_cols if c in act_cols]
    only = [c for c in exp_cols if c not in act_cols] + [c for c in act_cols if c not in exp_cols]
    e = expected.select(key, *[F.col(c).alias(f"e_{c}") for c in common], F.lit(1).alias("_e"))
    a = actual.select(key, *[F.col(c).alias(f"a_{c}") for c in common], F.lit(1).alias("_a"))
    j = e.join(a, key, "full_outer")
    cells = []
    for c in common:
        dt = expected.schema[c].dataType
        ev, av = F.col(f"e_{c}"), F.col(f"a_{c}")
        if isinstance(dt, (T.FloatType, T.DoubleType)):
            e_miss = ev.isNull() | is_nan(ev)
            a_miss = av.isNull() | is_nan(av)
            ed, ad = ev.cast("double"), av.cast("double")
            same = ((e_miss & a_miss) | (~e_miss & ~a_miss & ((ed == ad) | (F.abs(ed - ad) <= F.lit(tol)))))
        else:
            same = ev.eqNullSafe(av)
        cells.append(F.when(~same, F.struct(F.lit(c).alias("column"), ev.cast("string").alias("expected"),
                                            av.cast("string").alias("actual"))))
    both = F.col("_e").isNotNull() & F.col("_a").isNotNull()
    diffs = (j.where(both).select(key, F.explode(F.filter(F.array(*cells), lambda s: s.isNotNull())).alias("_d"))
             .select(key, "_d.column", F.lit("value_mismatch").alias("kind"), "_d.expected", "_d.actual")
             if cells else None)
    rows = j.where(~both).select(
        key, F.lit(None).cast("string").alias("column"),
        F.when(F.col("_a").isNull(), "missing_row").otherwise("extra_row").alias("kind"),
        F.lit(None).cast("string").alias("expected"), F.lit(None).cast("string").alias("actual"))
    out = rows if diffs is None else diffs.unionByName(rows)
    if only:
        spark = expected.sparkSession
        cols_df = spark.createDataFrame(
            [(None, c, "missing_column", "present" if c in exp_cols else None,
              "present" if c in act_cols else None) for c in only],
            f"{key} bigint, column string, kind string, expected string, actual string")
        out = out.unionByName(cols_df)
    return out


# DuckDB statement of nonfinite_audit over every numeric column of bars.
NONFINITE_AUDIT_SQL = """
WITH l AS (SELECT "column", CAST(v AS DOUBLE) AS v
           FROM (SELECT * EXCLUDE (instrument, ts) FROM bars)
           UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))),
c AS (SELECT "column", CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_count,
        CAST(count(*) FILTER (WHERE (NOT isfinite(v) AND NOT isinf(v))) AS BIGINT) AS nan_count,
        CAST(count(*) FILTER (WHERE isinf(v)) AS BIGINT) AS inf_count
      FROM l GROUP BY "column"),
t AS (SELECT *, null_count + nan_count + inf_count AS total FROM c),
r AS (SELECT *, row_number() OVER (ORDER BY total DESC, "column") AS k FROM t)
SELECT "column", null_count, nan_count, inf_count, total,
  CASE WHEN k <= 30 AND total > 0 THEN CAST(k AS INTEGER) END AS worst_rank
FROM r
"""


def _column_counts_sql(table: str, numeric: str) -> str:
    return f"""SELECT '{table}' AS table_name, "column",
    count(*) FILTER (WHERE v IS NULL) AS null_count,
    count(*) FILTER (WHERE NOT isfinite(v) AND NOT isinf(v)) AS nan_count,
    count(*) FILTER (WHERE isinf(v)) AS inf_count
  FROM (SELECT "column", CAST(v AS DOUBLE) AS v FROM ({numeric}) UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*))))
  GROUP BY "column\""""


# Tables of the data check and their numeric columns (as a DuckDB query each).
_CHECKED_TABLES = [("bars", "SELECT * EXCLUDE (instrument, ts) FROM bars"),
                   ("score_bars", "SELECT * EXCLUDE (instrument) FROM score_bars"),
                   ("submission_template", "SELECT * FROM submission_template")]

# DuckDB statement of data_check_report: per numeric column counts plus one summary row per table.
DATA_CHECK_REPORT_SQL = """
WITH c AS (""" + "\n  UNION ALL ".join(_column_counts_sql(t, q) for t, q in _CHECKED_TABLES) + """),
sch AS (SELECT table_name, CAST(count(*) AS INTEGER) AS column_count, bool_or(column_name = 'label') AS has_label
        FROM information_schema.columns
        WHERE table_name IN ('bars', 'score_bars', 'submission_template') GROUP BY table_name),
mk AS (SELECT t.table_name, coalesce(string_agg(f.name, ',' ORDER BY f.name)
          FILTER (WHERE NOT EXISTS (SELECT 1 FROM information_schema.columns i
                                    WHERE i.table_name = t.table_name AND i.column_name = f.name)), '') AS missing_market
       FROM sch t, (VALUES ('bid_qty'), ('ask_qty'), ('buy_qty'), ('sell_qty'), ('volume')) f(name)
       GROUP BY t.table_name),
n AS (""" + "\n  UNION ALL ".join(f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
                                   for t, _ in _CHECKED_TABLES) + """),
base AS (SELECT sch.table_name, n.row_count, sch.column_count, sch.has_label, mk.missing_market
         FROM sch JOIN n ON n.table_name = sch.table_name JOIN mk ON mk.table_name = sch.table_name)
SELECT base.table_name, c."column", base.row_count, base.column_count, base.has_label, base.missing_market,
  CAST(c.null_count AS BIGINT) AS null_count, CAST(c.nan_count AS BIGINT) AS nan_count,
  CAST(c.inf_count AS BIGINT) AS inf_count, CAST(c.null_count + c.nan_count + c.inf_count AS BIGINT) AS total,
  CAST(NULL AS INTEGER) AS affected_columns
FROM base JOIN c ON c.table_name = base.table_name
UNION ALL
SELECT base.table_name, NULL, base.row_count, base.column_count, base.has_label, base.missing_market,
  CAST(sum(c.null_count) AS BIGINT), CAST(sum(c.nan_count) AS BIGINT), CAST(sum(c.inf_count) AS BIGINT),
  CAST(sum(c.null_count + c.nan_count + c.inf_count) AS BIGINT),
  CAST(count(*) FILTER (WHERE c.null_count + c.nan_count + c.inf_count > 0) AS INTEGER)
FROM base JOIN c ON c.table_name = base.table_name
GROUP BY base.table_name, base.row_count, base.column_count, base.has_label, base.missing_market
"""

# DuckDB statement of table_profile over the three input tables.
TABLE_PROFILE_SQL = """
WITH sch AS (SELECT table_name, CAST(count(*) AS INTEGER) AS column_count,
               string_agg(column_name, ',' ORDER BY ordinal_position) AS columns,
               bool_or(column_name = 'label') AS has_label
             FROM information_schema.columns
             WHERE table_name IN ('bars', 'score_bars', 'submission_template') GROUP BY table_name),
f AS (SELECT * FROM (VALUES (1, 'bid_qty'), (2, 'ask_qty'), (3, 'buy_qty'), (4, 'sell_qty'), (5, 'volume')) v(o, name)),
mk AS (SELECT sch.table_name,
         coalesce(string_agg(f.name, ',' ORDER BY f.o) FILTER (WHERE i.column_name IS NOT NULL), '') AS found_market,
         coalesce(string_agg(f.name, ',' ORDER BY f.o) FILTER (WHERE i.column_name IS NULL), '') AS missing_market
       FROM sch CROSS JOIN f
       LEFT JOIN information_schema.columns i ON i.table_name = sch.table_name AND i.column_name = f.name
       GROUP BY sch.table_name),
n AS (SELECT 'bars' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bars
      UNION ALL SELECT 'score_bars', CAST(count(*) AS BIGINT) FROM score_bars
      UNION ALL SELECT 'submission_template', CAST(count(*) AS BIGINT) FROM submission_template)
SELECT sch.table_name, n.row_count, sch.column_count, sch.columns, sch.has_label, mk.found_market, mk.missing_market
FROM sch JOIN n ON n.table_name = sch.table_name JOIN mk ON mk.table_name = sch.table_name
"""

# DuckDB statement of prediction_alignment against the first model in name order, gate table included.
PREDICTION_ALIGNMENT_SQL = """
WITH r AS (SELECT min(model) AS ref FROM model_predictions),
rp AS (SELECT bar_id, CAST(y_true AS DOUBLE) AS ref_y FROM model_predictions, r WHERE model = r.ref),
o AS (SELECT model, bar_id, CAST(y_true AS DOUBLE) AS mod_y FROM model_predictions, r WHERE model <> r.ref),
rpm AS (SELECT ms.model, rp.bar_id, rp.ref_y FROM (SELECT DISTINCT model FROM o) ms, rp),
j AS (SELECT coalesce(rpm.model, o.model) AS model, coalesce(rpm.bar_id, o.bar_id) AS bar_id, rpm.ref_y, o.mod_y
      FROM rpm FULL OUTER JOIN o ON o.model = rpm.model AND o.bar_id = rpm.bar_id),
d AS (SELECT model, bar_id,
        CASE WHEN mod_y IS NULL AND ref_y IS NOT NULL THEN 'missing_in_model'
             WHEN ref_y IS NULL AND mod_y IS NOT NULL THEN 'extra_in_model'
             WHEN abs(ref_y - mod_y) > 1e-12 THEN 'y_true_mismatch' END AS kind,
        ref_y AS reference_value, mod_y AS model_value FROM j),
c AS (SELECT model, count(*) AS n FROM model_predictions GROUP BY model),
rc AS (SELECT c.n FROM c, r WHERE c.model = r.ref),
gn AS (SELECT count(*) AS n FROM gate_scores),
g AS (SELECT 'gate_scores' AS model, coalesce(rp.bar_id, gs.bar_id) AS bar_id,
        CASE WHEN gs.bar_id IS NULL THEN 'missing_in_model' WHEN rp.bar_id IS NULL THEN 'extra_in_model' END AS kind,
        rp.ref_y AS reference_value, CAST(NULL AS DOUBLE) AS model_value
      FROM rp FULL OUTER JOIN gate_scores gs ON gs.bar_id = rp.bar_id)
SELECT * FROM d WHERE kind IS NOT NULL
UNION ALL
SELECT c.model, CAST(NULL AS BIGINT), 'row_count', CAST(rc.n AS DOUBLE), CAST(c.n AS DOUBLE)
FROM c, rc, r WHERE c.model <> r.ref AND c.n <> rc.n
UNION ALL
SELECT * FROM g WHERE kind IS NOT NULL
UNION ALL
SELECT 'gate_scores', CAST(NULL AS BIGINT), 'row_count', CAST(rc.n AS DOUBLE), CAST(gn.n AS DOUBLE)
FROM rc, gn WHERE rc.n <> gn.n
"""
