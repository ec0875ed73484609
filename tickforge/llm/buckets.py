"""From shared buckets to groups of similar texts, without comparing all members of a bucket with each other."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.components import connected_components
from tickforge.llm.shingles import close, sketch_matrix, slices
from tickforge.llm.store import saved
from tickforge.llm.verify import similar_pairs

SMALL = 400
LOWEST = 4096
FEW = 16
WIDE = 2048
WIDER = 8


def shared_buckets(members: DataFrame) -> DataFrame:
    """The ``members`` (``bucket``, ``id``) of buckets with several ids, once each, with the smallest id as ``leader``."""
    own = Window.partitionBy("bucket")
    led = members.select("bucket", "id", F.min("id").over(own).alias("leader"), F.max("id").over(own).alias("last"))
    return saved(led.where("leader < last").select("bucket", "id", "leader").distinct())


def linked_groups(shared: DataFrame, sketches: DataFrame, texts: Callable[[DataFrame], DataFrame],
                  shingled: Callable, percent: int, branch: Callable[[DataFrame], DataFrame] | None = None, small: int = SMALL) -> DataFrame:
    """Group ids (``id``, ``component``) of texts that a chain of similar pairs connects.

    ``shared``, from :func:`shared_buckets`, says which texts may be similar,
    ``sketches`` (``id``, ``sketch``) holds their minwise values, and ``texts``
    reads whole texts (``id``, ``text``) for a table of ids.

    1. Each text is compared with the leader (smallest id) that it shares most
       buckets with.  This joins the bulk of every group of copies at a cost
       that is linear in its size, however large the group is.
    2. Buckets whose members all ended in one group are done.  In the others,
       every pair of members from different groups is compared by sketch, and
       by whole text if the sketches are close.  The largest group of a bucket
       is dealt out in blocks, each of which meets all other members, first one
       block, then ever more: who has joined the group needs no further links,
       so their number doesn't grow with that of the blocks.  Members carry
       their smallest shingle hashes, for nearly all texts the whole set, so a
       large group of texts just below the limit yields no pairs to confirm.
    3. A bucket with more than ``small`` members beside its largest group goes
       through ``branch`` first, which deals its members into narrower buckets
       (``bucket``, ``child``, ``id``).  Where that would leave more than half
       of the bucket's pairs to compare, because its members are too alike to
       part, and without ``branch``, they are dealt into blocks that all meet.
    """
    led = shared.where("id != leader").groupBy("id", "leader").count().groupBy("id").agg(
        F.max(F.struct("count", (-F.col("leader")).alias("leader"))).alias("best"))
    tested = saved(led.select(F.col("id").alias("a"), (-F.col("best.leader")).alias("b")))
    groups, left = connected_components(similar_pairs(tested, sketches, texts, shingled, percent)), shared.select("bucket", "id", F.lit(branch is None).alias("alike"))
    while True:
        named = left.join(groups, "id", "left").select(
            "bucket", "id", "alike", F.coalesce("component", "id").alias("component"))
        sizes = named.groupBy("bucket", "component").count().groupBy("bucket").agg(
            F.sum("count").alias("n"), F.max(F.struct("count", "component")).alias("top")).where("n > top.count")
        mixed = saved(named.join(sizes, "bucket"))
        if mixed.isEmpty():
            return groups
        ready = F.expr(f"alike or n - top.count <= {small}")
        near = mixed.where(ready).withColumn("few", F.expr(f"n - top.count <= {small}")).withColumn(
            "blocks", F.expr(f"cast(ceil(if(few, top.count, n) / {small}) as int)"))
        most, low, high = near.agg(F.max("blocks")).first()[0] or 0, 0, 1
        lowest = texts(near.select("id").distinct()).mapInArrow(partial(_lowest, shingled=shingled), "id long, lowest binary").distinct()
        lowest = saved(lowest) if most > 1 else lowest  # several passes follow
        while most and low <= most // 2:
            apart = saved(_still_apart(near, groups, low) if low else near.withColumn("group", F.col("component")))
            if apart.isEmpty():
                break
            rows = apart.join(sketches, "id").join(lowest, "id")
            fresh = saved(_across(rows, percent, low, high).join(tested, ["a", "b"], "left_anti"))
            more, tested = similar_pairs(fresh, sketches, texts, shingled, percent), tested.union(fresh.select("a", "b"))
            if not fresh.where("sure").join(more, ["a", "b"], "left_anti").isEmpty():  # hashes clashed: other links may be needed
                fresh = saved(_across(rows, percent, low, high, spanning=False).join(tested, ["a", "b"], "left_anti"))
                more = more.union(similar_pairs(fresh, sketches, texts, shingled, percent))
                tested = tested.union(fresh.select("a", "b"))
            if not more.isEmpty():
                groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
            low, high = high, high * WIDER
        if not branch:
            return groups
        left = _narrowed(mixed.where(~ready).join(sketches, "id"), branch)
        if left.isEmpty():
            return groups


def _narrowed(members: DataFrame, branch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Members of the narrower buckets, or of the old one, marked ``alike``, where branching doesn't halve its pairs."""
    dealt = saved(branch(members.select("bucket", "id", "sketch")))
    pairs = dealt.groupBy("bucket", "child").count().groupBy("bucket").agg(
        F.sum(F.expr("if(count > 1, double(count) * count, 0)")).alias("pairs"))
    judged = members.select("bucket", "n").distinct().join(pairs, "bucket").select(
        "bucket", F.expr("pairs > double(n) * n / 2").alias("alike"))
    parted = dealt.join(judged.where("not alike"), "bucket").select(F.col("child").alias("bucket"), "id", "alike")
    return saved(parted.union(members.select("bucket", "id").join(judged.where("alike"), "bucket")))


def _still_apart(members: DataFrame, groups: DataFrame, low: int) -> DataFrame:
    """Members of buckets with blocks ``low`` apart whose pairs may still connect groups, with their present ``group``."""
    top = groups.select(F.col("id").alias("first"), F.col("component").alias("top_group"))
    named = members.where(F.expr("blocks div 2") >= low).join(
        groups.select("id", F.col("component").alias("group")), "id", "left").join(
        top, F.col("top.component") == F.col("first"), "left").withColumns(
        {"group": F.coalesce("group", "id"), "top_group": F.coalesce("top_group", "top.component")})
    away = F.col("group") != F.col("top_group")
    some = named.where(~F.col("few") | (F.col("component") == F.col("top.component")) | away)
    return some.join(named.where(away).select("bucket").distinct(), "bucket", "left_semi").select(*members.columns, "group")


def _across(members: DataFrame, percent: int, low: int, high: int, spanning: bool = True) -> DataFrame:
    """Pairs from different groups with close sketches, found block by block within each bucket.

    Blocks lie on a circle; those that are ``low`` to ``high`` - 1 steps apart
    meet.  Pairs whose whole sets were compared are ``sure``.  With
    ``spanning``, a block gives only as many of these as connect its groups, so
    a large family of similar texts yields no more links than members.
    """
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    steps = "least(pmod(k - block, blocks), pmod(block - k, blocks))"
    every = f"filter(sequence(0, blocks - 1), k -> {steps} >= {low} and {steps} < {high})"
    others = f"transform({every}, k -> struct(k as x, k as y))"
    if not low:  # members outside the largest group also meet each other, once
        others = f"if(blocks > 1, concat({others}, array(struct(-1 as x, -1 as y))), {others})"
    meet = F.expr(f"""case when not few then transform({every}, k -> struct(least(k, block) as x, greatest(k, block) as y))
        when component = top.component then array(struct(block as x, block as y)) else {others} end""")
    rows = members.withColumn("block", block).select(
        "bucket", "id", F.col("group").alias("component"), "sketch", "lowest", F.explode(meet).alias("meet"))
    rows = rows.select("bucket", "meet.x", "meet.y", "id", "component", "sketch", "lowest")
    return rows.repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y", "id").mapInArrow(
        partial(_close, percent=percent, spanning=spanning), "a long, b long, sure boolean").groupBy("a", "b").agg(
            F.max("sure").alias("sure"))


def _lowest(batches: Iterator[pa.RecordBatch], shingled: Callable) -> Iterator[pa.RecordBatch]:
    """The smallest shingle hashes of each text, in ascending order."""
    for batch in batches:
        for part in slices(batch, "text"):
            value, bounds = shingled(part.column("text"))
            short = (value >> np.uint64(32)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(
                [short[a:min(b, a + LOWEST)].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)],
                pa.binary())], ["id", "lowest"])


def may_be_similar(left: np.ndarray, right: np.ndarray, percent: int, most: int = LOWEST) -> bool:
    """Whether the ``most`` smallest hashes of two sets allow a similarity of ``percent``.

    Shorter arrays are whole sets and give the similarity itself.  Otherwise
    the hashes that both arrays reach are a sample, judged with a margin of 4
    standard errors.  Hashes that collide can only raise the similarity.
    """
    cut = [x[-1] for x in (left, right) if len(x) >= most]
    if cut:
        left, right = (x[: x.searchsorted(min(cut), "right")] for x in (left, right))
    few, big = (left, right) if len(left) < len(right) else (right, left)
    if not len(few):
        return False
    same = np.count_nonzero(big.take(big.searchsorted(few), mode="clip") == few)
    union = len(few) + len(big) - same
    margin = 4 * (percent * (100 - percent) * union) ** 0.5 if cut else 0
    return 100 * same >= percent * union - margin


def _close(batches: Iterator[pa.RecordBatch], percent: int, spanning: bool) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next ones of its block; blocks arrive together and are small."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        start = _block_starts(table)
        rest = table.slice(start[-1])
        yield from _near(table.slice(0, start[-1]), percent, spanning)
    if rest is not None:
        yield from _near(rest, percent, spanning)


def connecting(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the links between groups connect groups that the links before them don't."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    keep = np.zeros(len(left), bool)
    for k, (a, b) in enumerate(zip(left.tolist(), right.tolist(), strict=True)):
        a, b = root(a), root(b)
        if a != b:
            parent[a], keep[k] = b, True
    return keep


def _block_starts(table: pa.Table) -> np.ndarray:
    keys = [table.column(x).to_numpy() for x in ("bucket", "x", "y")]
    new = np.ones(table.num_rows, bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def _near(table: pa.Table, percent: int, spanning: bool) -> Iterator[pa.RecordBatch]:
    if not table.num_rows:
        return
    ids, groups = (table.column(x).to_numpy() for x in ("id", "component"))
    sketch = sketch_matrix(table.column("sketch"))
    lowest = [np.frombuffer(x, np.uint32) for x in table.column("lowest").to_pylist()]
    start = _block_starts(table)
    sizes = np.diff(start, append=len(ids))

    short, block = np.array([len(x) for x in lowest]) < LOWEST, np.repeat(np.arange(len(start)), sizes)
    sure_a, sure_b = [], []

    def named(a: np.ndarray, b: np.ndarray, sure: bool = False) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(ids[a], ids[b])), pa.array(np.minimum(ids[a], ids[b])),
                                           pa.array(np.full(len(a), sure))], ["a", "b", "sure"])

    def possible(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        near = np.flatnonzero(close(sketch[a], sketch[b], percent)) if len(a) else a
        keep = near[[may_be_similar(lowest[a[k]], lowest[b[k]], percent) for k in near.tolist()]] if len(near) else near
        sure = short[a[keep]] & short[b[keep]]
        sure_a.append(a[keep][sure])
        sure_b.append(b[keep][sure])
        return named(a[keep][~sure], b[keep][~sure])

    for first, size in zip(start[sizes > FEW].tolist(), sizes[sizes > FEW].tolist(), strict=True):
        some = lowest[first: first + size]
        length = np.array([len(x) for x in some])
        apart = np.triu(groups[first: first + size, None] != groups[first: first + size])
        whole = (length < LOWEST)[:, None] & (length < LOWEST)
        same = shared_counts(some)
        a, b = (first + k for k in np.nonzero(
            apart & whole & (same > 0) & (100 * same >= percent * (length[:, None] + length - same))))
        kept = connecting(groups[a], groups[b]) if spanning else np.ones(len(a), bool)
        yield named(a[kept], b[kept], sure=True)
        for k in np.flatnonzero((apart & ~whole).any(1)).tolist():
            other = np.flatnonzero(apart[k] & ~whole[k])
            yield possible(np.full(len(other), first + k), first + other)
    sizes[sizes > FEW] = 0
    left = np.repeat(start + sizes, np.diff(start, append=len(ids))) - np.arange(len(ids))
    for far in range(1, int(sizes.max())):
        a = np.flatnonzero(left > far)
        a = a[groups[a] != groups[a + far]]
        yield possible(a, a + far)
    a, b = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (sure_a, sure_b))
    number = np.unique(groups, return_inverse=True)[1] + block * len(groups)  # a group of one block
    kept = connecting(number[a], number[b]) if spanning else np.ones(len(a), bool)
    yield named(a[kept], b[kept], sure=True)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two different sets share, as a matrix whose diagonal means nothing.

    Hashes that a set holds twice can only raise the count.
    """
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, WIDE):
        a, b = np.searchsorted(column, [low, low + WIDE])
        held = np.bincount(row[a:b] * WIDE + column[a:b] - low, minlength=len(sets) * WIDE)
        held = held.reshape(-1, WIDE).astype(np.float32)
        out += held @ held.T
    return out
