"""A training order that mixes sources by weight, in blocks of equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.store import saved

BLOCK = 2048
REPEATS = 3
WEIGHTS = (5, 2, 1)
GROUP = 2_000
SPAN = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def shares(sizes: list[int], weights: list[float], repeats: int = REPEATS) -> list[float]:
    """Split the sum of ``sizes`` by weight, but give none more than ``repeats`` times its size.

    What a source can't take goes to the others by weight, until none has too much.
    """
    out, rest, open_ = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while open_:
        level = rest / sum(weights[k] for k in open_)
        full = [k for k in open_ if level * weights[k] >= repeats * sizes[k]]
        if not full:
            for k in open_:
                out[k] = level * weights[k]
            break
        for k in full:
            out[k] = float(repeats * sizes[k])
        rest -= sum(out[k] for k in full)
        open_ = [k for k in open_ if k not in set(full)]
    return out


def sized(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Give every document its place in a shuffled stream of its source, and the source its target.

    Returns ``doc_id``, ``source`` (a number by code points, null last),
    ``size`` in words, ``first`` (words of the source before it), ``source_size``
    and ``target``.  Sources take ``weights`` in turn.  One row per source goes
    through the driver.  The order within a source is that of a hash, so reruns
    agree, and it is found in groups of about two thousand documents, so a
    source of any size is spread over many tasks.

    Null and empty texts have size 0.  Documents that repeat an id and a size
    are interchangeable.  Other columns are ignored.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = saved(docs.select("doc_id", "source", words.alias("size")).withColumn("_draw", F.xxhash64("doc_id", "size")))
    found = rows.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("docs")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = shares([r.n for r in found], [weights[k % len(weights)] for k in range(len(found))], repeats)
    groups = max([1, *(-(-r.docs // GROUP) for r in found)])
    sources = spark.createDataFrame(
        [(r.source, k, r.n, t) for k, (r, t) in enumerate(zip(found, targets, strict=True))],
        "source string, number long, source_size long, target double")
    sources = F.broadcast(sources) if len(found) < SPAN else sources
    numbered = rows.join(sources, rows.source.eqNullSafe(sources.source)).select(
        "doc_id", F.col("number").alias("source"), "size", "source_size", "target", "_draw",
        F.pmod(F.shiftright("_draw", 16), F.lit(groups)).alias("_group"))
    return running(numbered, "_group", ["_draw", "doc_id", "size"], F.col("size"), "first").drop("_draw", "_group")


def running(rows: DataFrame, group: str, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over the rows of the same ``source`` that come earlier by ``group`` and ``order``."""
    before = Window.partitionBy("source").orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", group).agg(F.sum(amount).alias("_sum"))
    sums = sums.select("source", group, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("source", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(
        sums, ["source", group]).withColumn(name, F.col("_base") + F.col("_inside")).drop("_base", "_inside")


def schedule(sources: DataFrame, block: int = BLOCK) -> DataFrame:
    """Which block of which source each slot of the mix holds.

    Every source owns as many values as it has blocks, side by side in a range of
    2^m.  Slot ``i`` takes the source that owns the van der Corput point of
    ``i``, its ``m`` bits reversed, so that any stretch of slots holds all
    sources nearly by weight.  Slots whose point nobody owns are left out.  The
    ``n``-th slot of a source gets its ``n``-th block.  ``sources`` has one row
    for each ``source``, with its ``target``; returns ``slot``, ``source`` and
    ``block``.
    """
    counts = sorted((r.source, -(-round(r.target) // block)) for r in sources.collect())
    bits = max(1, (sum(n for _, n in counts) - 1).bit_length())
    owned, first = [], 0
    for source, n in counts:
        owned.extend((source, first + k, min(SPAN, n - k)) for k in range(0, n, SPAN))
        first += n
    values = sources.sparkSession.createDataFrame(owned, "source long, first long, n long").repartition("first").select(
        "source", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("value"))
    reverse = F.conv(F.reverse(F.lpad(F.bin("value"), bits, "0")), 2, 10).cast("long")
    slots = values.select("source", reverse.alias("slot")).withColumn("_span", F.floor(F.col("slot") / SPAN))
    return running(slots, "_span", ["slot"], F.lit(1), "block").select("slot", "source", "block")


def mixed(placed: DataFrame, block: int = BLOCK) -> DataFrame:
    """The mix: which words of which document each slot holds.

    ``placed`` is the result of :func:`sized`.  A source's stream is repeated up
    to its target and cut into blocks of ``block`` words, of which only the last
    may be shorter.  Returns ``slot``, ``source``, ``first`` and ``doc_id`` of
    the document, and ``start`` and ``length`` of the piece; read it by ``slot``
    and ``place``, the piece's offset in the slot.
    """
    size, target = F.col("size"), F.round("target").cast("long")
    passes = F.explode(F.sequence(F.lit(0), F.floor((target - F.col("first") - 1) / F.col("source_size"))))
    spans = placed.where((size > 0) & (F.col("first") < target)).select("*", passes.alias("_pass")).withColumn(
        "_from", F.col("_pass") * F.col("source_size") + F.col("first"))
    spans = spans.withColumn("_to", F.least(F.col("_from") + size, target))
    pieces = spans.select("*", F.explode(F.sequence(F.expr(f"_from div {block}"), F.expr(f"(_to - 1) div {block}"))).alias("block"))
    start = F.greatest("_from", F.col("block") * block)
    end = F.least("_to", (F.col("block") + 1) * block)
    slots = schedule(placed.groupBy("source").agg(F.first("target").alias("target")), block)
    return pieces.join(slots, ["source", "block"]).select(
        "slot", (start - F.col("block") * block).alias("place"), "source", "first", "doc_id",
        (start - F.col("_from")).alias("start"), (end - start).alias("length"))
