"""Reading the input tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers stay
lazy so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The five raw order-book and trade-flow fields every bar carries.
MARKET_FIELDS = ["bid_qty", "ask_qty", "buy_qty", "sell_qty", "volume"]

X_NAME = re.compile(r"^X[0-9]+$")

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def distinct_bars(bars: DataFrame) -> DataFrame:
    """One row per ``bar_id``; re-delivered bars are whole-row copies."""
    return bars.dropDuplicates(["bar_id"])


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def float_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)) and f.name not in exclude]


def x_columns(df: DataFrame) -> list[str]:
    """Anonymous signal columns (``X`` followed by digits) in numeric order."""
    names = [c for c in df.columns if X_NAME.match(c)]
    return sorted(names, key=lambda c: int(c[1:]))
