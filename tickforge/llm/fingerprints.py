"""Document fingerprints by one-permutation MinHash, in built-in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.store import partitions

BINS = 256
BITS = 4
PROBES = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprint(text: Column, words: int = 5) -> Column:
    """256 hexadecimal digits, one for each bin of a text's hashed word shingles; empty for a text without words.

    Every shingle is hashed once; the hash's high byte names its bin, and the
    rest competes for the bin's minimum.  An empty bin takes the value of
    another one: it looks at eight bins in an order of its own, then at all
    filled bins, so that equal sets agree and similar sets agree in proportion
    to their similarity.  Of each minimum, the four low bits are kept.  Case of
    letters doesn't count; a text with fewer words is one shingle.
    """
    split = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return _let(split, lambda w: F.when(F.size(w) == 0, "").otherwise(_digits(F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - (words - 1), F.lit(1))),
        lambda first, k: F.xxhash64(first, *[F.get(w, k + n) for n in range(1, words)])))))


def _digits(hashes: Column) -> Column:
    def bin_of(h: Column) -> Column:
        return F.shiftrightunsigned(h, 56).cast("int")

    # in ascending order, the first hash of each bin is its minimum
    firsts = _let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, k: (k == 0) | (bin_of(h) != bin_of(F.get(s, F.greatest(k - 1, F.lit(0)))))))

    def filled(found: Column) -> Column:
        by_bin = _let(F.map_from_arrays(F.transform(found, bin_of), found), lambda table: F.transform(
            F.sequence(F.lit(0), F.lit(BINS - 1)), lambda k: F.try_element_at(table, k)))
        return _let(by_bin,
                    lambda bins: F.transform(bins, lambda h, k: F.coalesce(h, *[
                        F.get(bins, F.pmod(F.xxhash64(k, F.lit(p)), F.lit(BINS)).cast("int")) for p in range(PROBES)],
                        F.array_min(F.transform(found, lambda g: F.struct(
                            F.xxhash64(k, bin_of(g)).alias("turn"), g.alias("h")))).getField("h"))))

    low = _let(firsts, filled)
    return F.array_join(F.transform(low, lambda h: F.lower(F.hex(h.bitwiseAND(F.lit(2**BITS - 1))))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the sets behind two fingerprints, corrected for digits that agree by chance."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda k: F.substring(a, k, 1) == F.substring(b, k, 1)))
    chance = 2.0**-BITS
    found = F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(found)


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text, of an edited text, and how alike they are.

    The edited text has the last half of its characters replaced by the first
    as many of the next document, in descending order of ``doc_id``; the first
    document follows the last.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``.

    Ids are dealt into ranges by approximate quantiles.  The first row of each
    range is copied to the range before it, so every range finds its successors
    alone and no task sees all rows.  Null texts count as empty.  Rows without
    an id follow one another in no fixed order, and the last of them follows
    nothing.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ranges = 3 * partitions(spark)
    bounds = docs.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.2 / ranges)
    limits = F.array(*[F.lit(int(b)) for b in sorted(set(bounds))]).cast("array<long>")
    place = F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), F.lit(ranges)).cast("int") - ranges).otherwise(
        F.size(F.filter(limits, lambda b: b <= F.col("doc_id"))))
    heads = docs.where("doc_id is not null").groupBy(place.alias("place")).agg(F.max("doc_id").alias("head")).orderBy(
        "place").collect()  # one row per range
    guests = spark.createDataFrame([(r["head"], heads[(k + 1) % len(heads)]["place"]) for k, r in enumerate(heads)],
                                   "head long, guest int")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place")).withColumn(
        "print", fingerprint(F.col("text")))
    placed = rows.join(F.broadcast(guests), F.col("doc_id") == F.col("head"), "left").select(
        "doc_id", "text", "print", F.explode(F.filter(F.array(
            F.struct("place", F.lit(False).alias("copy")), F.struct(F.col("guest").alias("place"), F.lit(True).alias("copy"))),
            lambda x: x["place"].isNotNull())).alias("at")).select("doc_id", "text", "print", "at.*")
    order = Window.partitionBy("place").orderBy("copy", F.desc_nulls_last("doc_id"), "text")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = placed.withColumn("next", F.lead(F.struct("text", "print")).over(order)).where(~F.col("copy")).withColumn(
        "n_chars", F.char_length("text").cast("long")).withColumn("edited", F.concat(
            F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
            F.coalesce(F.substring("next.text", F.lit(1), half), F.lit("")))).withColumn(
                "edited_fingerprint", fingerprint(F.col("edited")))
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.col("print").alias("fingerprint"),
        "edited_fingerprint", likeness(F.col("print"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("print"), F.coalesce("next.print", F.lit(""))).alias("near_next"))
