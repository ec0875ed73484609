"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  ANSI mode may be on: divisions that can hit zero use
``try_divide`` and statistics that are undefined come back as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
NAN = float("nan")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_nan(c: str | Column) -> Column:
    """True for NaN, false otherwise; Spark's ``isnan`` is false for null."""
    return F.isnan(col(c))


def is_inf(c: str | Column) -> Column:
    """True for +-infinity; NULL for a null input (false inside filters)."""
    return F.abs(col(c)) == F.lit(INF)


def is_finite(c: str | Column) -> Column:
    """True only for a non-null value that is neither NaN nor infinite.

    Never NULL: for a null input the first conjunct is false.
    """
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def zero_nonfinite(c: str | Column) -> Column:
    """Null, NaN and +-infinity become 0; finite values are unchanged."""
    x = col(c)
    return F.when(is_finite(x), x).otherwise(F.lit(0))


def ieee_avg(c: str | Column) -> Column:
    """Mean that propagates NaN like NumPy: a null input counts as NaN."""
    return F.avg(F.coalesce(col(c).cast("double"), F.lit(NAN)))


def safe_pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over pairs where both sides are finite.

    NULL when fewer than two such pairs exist or either side is constant
    among them (Spark's ``corr`` raises there under ANSI mode).
    """
    ok = is_finite(x) & is_finite(y)
    xm = F.when(ok, col(x).cast("double"))
    ym = F.when(ok, col(y).cast("double"))
    sx = F.stddev_pop(xm)
    sy = F.stddev_pop(ym)
    return F.when((F.count(xm) >= 2) & (sx > 0) & (sy > 0),
                  F.try_divide(F.covar_pop(xm, ym), sx * sy))


def rmse(y: str | Column, p: str | Column) -> Column:
    """sqrt(mean((y-p)^2)) over all rows; a NaN or null error propagates as NaN."""
    e = col(y).cast("double") - col(p).cast("double")
    return F.sqrt(ieee_avg(e * e))


def mae(y: str | Column, p: str | Column) -> Column:
    e = col(y).cast("double") - col(p).cast("double")
    return ieee_avg(F.abs(e))


def regression_aggs(y: str = "y_true", p: str = "y_pred", prefix: str = "") -> list[Column]:
    """Row count, Pearson, RMSE and MAE as aggregate columns."""
    return [F.count(F.lit(1)).alias(f"{prefix}row_count"),
            safe_pearson(y, p).alias(f"{prefix}pearson"),
            rmse(y, p).alias(f"{prefix}rmse"),
            mae(y, p).alias(f"{prefix}mae")]
