"""From raw documents to packed training sequences, one saved table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import chosen_path, importance, lines, packing, suffixes
from tickforge.llm.store import fresh_path, saved


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is such a column, for the present text."""
    return docs.withColumns({c: F.char_length("text").cast(docs.schema[c].dataType) for c in docs.columns if c == "n_chars"})


def _not_emptied(docs: DataFrame, text_before: str) -> DataFrame:
    """``docs`` without rows of which a stage left only white space, and without the column ``text_before``."""
    ink = r"[^\s]"
    return docs.where(F.coalesce(F.col("text").rlike(ink) | ~F.col(text_before), F.lit(True))).drop(text_before)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that look unlike texts labelled as good."""
    return importance.resampled(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def single_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of all lines that resemble each other; documents of which nothing is left go.

    Texts that were null, empty or blank before stay as they are.
    """
    marked = docs.withColumn("_had_text", F.col("text").rlike(r"[^\s]"))
    return _recounted(_not_emptied(lines.without_repeated_lines(marked), "_had_text"))


def single_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Different texts under one id are judged apart.  Of rows that repeat both id
    and text, one stays.  Rows without an id all stay.
    """
    rows = _told_apart(docs)
    found = chosen_path.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), words=5)
    extra = found.where("not kept").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(extra, "_row", "left_anti").select([f"`{c}`" for c in docs.columns])


def _told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated rows, and a unique ``_row``: the id, or a large number for further texts under it."""
    text, own = F.xxhash64("text"), F.col("doc_id").cast("long")
    again = saved(docs.where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("_n"), F.min(text).alias("_first")).where("_n > 1").drop("_n"))
    if again.isEmpty():
        return docs.withColumn("_row", own)
    further = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(2**62))
    several = docs.join(again, "doc_id").withColumn("_row", F.when(text == F.col("_first"), own).otherwise(further))
    columns = [*(f"`{c}`" for c in docs.columns), "_row"]
    return saved(docs.join(again, "doc_id", "left_anti").withColumn("_row", own).select(columns).union(
        several.dropDuplicates(["_row"]).select(columns)))


def single_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 100 bytes or more that an earlier document has; documents of which nothing is left go.

    Texts that were null, empty or blank before stay as they are.
    """
    marked = docs.withColumn("_had_text", F.col("text").rlike(r"[^\s]"))
    return _recounted(_not_emptied(suffixes.cleaned(marked), "_had_text"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 2048."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("lines", single_lines),
    ("near duplicates", single_documents),
    ("repeated passages", single_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each reads the table that the one before it wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
