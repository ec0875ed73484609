"""Removal of repeated passages: suffixes grouped by hashes of ever longer parts, up to the threshold length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickforge.llm.shingles import mixed, powers, prefix_sums, range_hash, slices, text_bytes
from tickforge.llm.store import saved

LENGTH = 100
PIECE = 10
SLICE = 250_000
RUN = "digit long, whole long, doc_id long, start int, n int, at int"


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte that a passage of ``length`` bytes covers which also starts earlier.

    Texts are compared as UTF-8 bytes; a passage lies within one document, and
    earlier means a smaller ``doc_id`` or an earlier start in the same document.
    Returns ``doc_id``, ``n_bytes``, ``spans`` (the removed runs as start and
    end) and ``kept`` (the remaining bytes).

    Only the first ``length`` bytes of suffixes matter, and only whether they
    are equal, so suffixes are grouped by hash and not put in order, which a
    radix sort would do in a pass over all of them for each leading digit.
    Three passes use ever longer parts as digits, and a suffix leaves as soon as
    its digit is unique: (1) a short gram, the one with the smallest hash in the
    suffix's first ``length`` bytes, which any equal suffix chooses too; (2) the
    bytes that ten neighbouring suffixes share; (3) the full length.
    Neighbouring suffixes with one digit travel as one row, and leave together
    if an equal row exists.  Groups that are equal after the last pass are
    exactly the repeated passages, of which the earliest stays.

    Null texts count as empty.  Rows without an id are neither searched nor
    changed.  Rows that repeat both id and text are alike and don't remove each
    other.  Other columns are ignored.
    """
    return docs.select("doc_id", "text").join(_removed(docs, length), "doc_id", "left").mapInArrow(
        partial(_kept, length=length), "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def cleaned(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All rows and columns of ``docs``, with ``text`` reduced to what ``without_repeats`` keeps.

    Where a removed run begins or ends inside a character, its other bytes go too.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    marked = docs.select(row, "doc_id", "text").join(_removed(docs, length), "doc_id", "left")
    kept = marked.mapInArrow(partial(_kept, length=length), StructType([marked.schema["row"]]).add("text", "string"))
    return kept.select(*[F.col("text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def _removed(docs: DataFrame, length: int) -> DataFrame:
    """Runs of suffixes to remove, listed by document."""
    known = docs.select("doc_id", "text").where("doc_id is not null")
    marked, open_runs = _grouped_pass(known.mapInArrow(partial(_runs, length=length), RUN))
    placed = open_runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "at")).alias("runs"))
    spans = saved(known.join(placed, "doc_id").mapInArrow(
        partial(_cut_out, length=length), "doc_id long, start int, n int, at int, bytes binary"))
    more, open_pieces = _grouped_pass(spans.mapInArrow(partial(_pieces, length=length, width=PIECE), RUN))
    narrow = open_pieces.select("doc_id", "at", F.col("start").alias("from"), F.col("n").alias("wanted")).join(
        spans, ["doc_id", "at"]).where("from >= start and from < start + n")
    last, _ = _grouped_pass(narrow.mapInArrow(partial(_pieces, length=length, width=1), RUN))
    return marked.union(more).union(last).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))


def _grouped_pass(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group runs of suffixes by digit: those repeated as a whole, and the first of each kind that needs a longer digit."""
    repeated = runs.groupBy("digit").count().where("count > 1").select("digit")
    live = saved(runs.join(repeated, "digit"))
    firsts = saved(live.groupBy("digit", "whole").agg(F.min(F.struct("doc_id", "start", "n", "at")).alias("first")))
    later = F.struct("doc_id", "start") > F.struct("first.doc_id", "first.start")
    marked = saved(live.join(firsts, ["digit", "whole"]).where(later).select("doc_id", "start", "n"))
    several = firsts.groupBy("digit").count().where("count > 1").select("digit")
    return marked, firsts.join(several, "digit").select("first.*").distinct()


def _rows(part: pa.RecordBatch, row: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    ids = part.column("doc_id").cast(pa.int64()).take(pa.array(row))
    digit, whole, start, n, at = values
    return pa.RecordBatch.from_arrays(
        [pa.array(digit.view(np.int64)), pa.array(whole.view(np.int64)), ids,
         *(pa.array(x.astype(np.int32)) for x in (start, n, at))], ["digit", "whole", "doc_id", "start", "n", "at"])


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """All suffixes with ``length`` bytes or more, as runs of neighbours that choose the same gram."""
    gram = max(1, length // 4)
    wide = length - gram + 1
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            data, bounds = text_bytes(part.column("text"))
            if len(data) < length:
                continue
            sums = prefix_sums(data)
            least = (sums[gram:] - sums[:-gram]) * powers(len(sums))[1][: len(data) - gram + 1]
            least *= np.uint64(0xD6E8FEB86659FD93)
            place = np.uint64(2 ** len(data).bit_length() - 1)
            least &= ~place
            least |= np.arange(len(least), dtype=np.uint64)
            done = 1
            while done < wide:
                step = min(done, wide - done)
                least = np.minimum(least[:-step], least[step:])
                done += step
            at = (least & place).astype(np.int64)
            for end in bounds[1:].tolist():
                at[max(0, end - length + 1):end] = -1
            first = np.flatnonzero(np.diff(at, prepend=-2))
            n = np.diff(first, append=len(at))
            keep = at[first] >= 0
            start, n = first[keep], n[keep]
            at = at[start]
            row = np.searchsorted(bounds, start, side="right") - 1
            whole = range_hash(sums, start, start + n - 1 + length) ^ mixed((at - start).astype(np.uint64))
            yield _rows(part, row, range_hash(sums, at, at + gram), whole, start - bounds[row], n, at - bounds[row])


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes under each run."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, bounds = text_bytes(part.column("text"))
            runs = part.column("runs")
            row = pc.list_parent_indices(runs).to_numpy()
            start, n, at = (runs.flatten().field(k).to_numpy() for k in range(3))
            low = bounds[row] + start
            raw = data.tobytes()
            cut = [raw[a:b] for a, b in zip(low.tolist(), (low + n - 1 + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()).take(pa.array(row)), pa.array(start), pa.array(n), pa.array(at),
                 pa.array(cut, pa.binary())], ["doc_id", "start", "n", "at", "bytes"])


def _pieces(batches: Iterator[pa.RecordBatch], length: int, width: int) -> Iterator[pa.RecordBatch]:
    """Runs cut into pieces of up to ``width`` suffixes, by their distance from the gram, which equal suffixes share."""
    for batch in batches:
        for part in slices(batch, "bytes", SLICE):
            data, bounds = text_bytes(part.column("bytes"))
            if not len(data):
                continue
            start, n, at = (part.column(x).to_numpy().astype(np.int64) for x in ("start", "n", "at"))
            low, high = at - start - n + 1, at - start
            if "from" in part.schema.names:
                begin, wanted = (part.column(x).to_numpy().astype(np.int64) for x in ("from", "wanted"))
                low, high = at - begin - wanted + 1, at - begin
            count = high // width - low // width + 1
            row = np.repeat(np.arange(len(n)), count)
            kind = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + (low // width)[row]
            far, near = np.minimum(kind * width + width - 1, high[row]), np.maximum(kind * width, low[row])
            base = bounds[row] + (at - start)[row]
            sums = prefix_sums(data)
            digit = range_hash(sums, base - kind * width, base - kind * width - width + 1 + length)
            whole = range_hash(sums, base - far, base - near + length)
            salt = mixed(kind.astype(np.uint64) + np.uint64(1))
            yield _rows(part, row, digit ^ salt, whole ^ mixed(far.astype(np.uint64)), at[row] - far, far - near + 1,
                        at[row])


def _kept(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes under the marked runs."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for part in slices(batch, "text"):
            data, bounds = text_bytes(part.column("text"))
            raw, spans, kept = data.tobytes(), [], []
            runs = part.column("runs")
            start, n = (runs.flatten().field(k).to_numpy() for k in range(2))
            ends = np.cumsum(pc.fill_null(pc.list_value_length(runs), 0).to_numpy())
            for k, (a, b) in enumerate(zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True)):
                low, high = int(bounds[k]), int(bounds[k + 1])
                if a == b:
                    spans.append([])
                    kept.append(raw[low:high])
                    continue
                order = np.argsort(start[a:b], kind="stable")
                left = start[a:b][order].astype(np.int64)
                right = np.maximum.accumulate(left + n[a:b][order] - 1 + length)
                new = np.flatnonzero(np.append(True, left[1:] > right[:-1]))
                left, right = left[new].tolist(), right[np.append(new[1:] - 1, len(right) - 1)].tolist()
                spans.append([{"start": x, "end": y} for x, y in zip(left, right, strict=True)])
                kept.append(b"".join(raw[low + x: low + y] for x, y in zip(
                    [0, *right], [*left, high - low], strict=True)))
            if "row" in part.schema.names:
                text = pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pc.if_else(part.column("text").is_null(), pa.scalar(None, pa.string()), text)],
                    ["row", "text"])
                continue
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds)), pa.array(spans, kind),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def digests(found: DataFrame) -> DataFrame:
    """Sizes and SHA-256 of what ``without_repeats`` kept."""
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
