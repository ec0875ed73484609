"""Corpus jobs over the tables ``documents``, ``pages``, ``embeddings`` and ``labels`` of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import (
    alignment, chosen_path, cover_tree, fingerprints, importance, lines, mixture, packing, periodic, suffixes, toxicity,
    unigram, warc)
from tickforge.llm.store import fresh_path, saved


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 80% or more, and the one of each group that stays."""
    return chosen_path.near_duplicates(table(spark, folder, "documents"), words=4)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier passage of 100 bytes, and a digest of the rest."""
    return suffixes.digests(suffixes.without_repeats(table(spark, folder, "documents"), length=100))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that resemble an earlier line of any document."""
    return lines.without_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, to see how they react to edits."""
    return fingerprints.fingerprinted(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives on shared storage and list the records found there."""
    archives = fresh_path(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, by a model that has not seen the labels of a fifth of them."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    machine = toxicity.fitted(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.scored(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with one label and a cosine of 0.93 or more."""
    return cover_tree.near_vectors(table(spark, folder, "embeddings"), cosine=0.93)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that importance resampling towards good texts draws."""
    return importance.resampled(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 2048 ids."""
    return packing.packed(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all documents, checked by decoding."""
    return unigram.encoded(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How many runs each text has, its run of most periods, and digests of all runs and of the text without repeats."""
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        (run.length / run.period).alias("times"), (-run.start).alias("start"), (-run.period).alias("period"), run.length)))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(
        run.start.cast("string"), F.lit(","), run.length.cast("string"), F.lit(","), run.period.cast("string"), F.lit("\n"))), "")
    return periodic.periodic_runs(docs).select("doc_id", "runs", "text", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common the matches are."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = alignment.aligned(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    counted = alignment.with_pair_counts(found.withColumn("groups", digest), alignment.piece_count(files[1]))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.col("groups").alias("groups_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    placed = saved(mixture.sized(table(spark, folder, "documents")))
    taken = mixture.mixed(placed).groupBy("source", "first").agg(F.sum("length").alias("taken"))
    some = placed.where("size > 0").join(taken, ["source", "first"], "left")
    return some.unionByName(placed.where("size = 0"), allowMissingColumns=True).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
