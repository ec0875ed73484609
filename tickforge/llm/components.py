"""Connected components of a link table, found by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.store import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that has a link.

    ``links`` holds two long columns ``a`` and ``b``.  Returns ``id``,
    ``component``; ids without a link to another id, and null ids, are absent.

    Large-star and small-star steps alternate: each hangs neighbours on the
    smallest id known nearby, the number of links never grows, and the rounds
    needed grow with the logarithm of the longest chain.  Minima are combined
    before the shuffle and the joins carry one row per link, which adaptive
    execution can split where one id has a large share of all links.
    """
    stars = (links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    stars, before = saved(stars), None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                stars.select(F.col("v").alias("id"), F.col("v").alias("component"))).distinct()
        before = now
        stars = saved(_small_star(_large_star(stars)))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
