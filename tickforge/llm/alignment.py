"""Which tokens of two tokenizers cover the same text, and how often each pair of ids does so in the whole corpus."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.packing import Encoder
from tickforge.llm.shingles import slices
from tickforge.llm.store import fresh_path, saved

MOST_PAIRS = 1_000_000
KNOWN = 150_000
SLICE = 500_000
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<int>"


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary, which writes unprintable bytes as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, k in vocabulary.items():
        out[k] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return out


def piece_tokens(model) -> list[bytes]:
    """The bytes of each id of a loaded SentencePiece model, with spaces for U+2581."""
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    return [bytes([int(x[3:5], 16)]) if model.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(pieces)]


class PieceEncoder:
    """Ids of a SentencePiece model; words between single spaces are looked up, as no piece reaches over a space."""

    def __init__(self, model: bytes, most: int = KNOWN):
        from sentencepiece import SentencePieceProcessor

        self.model, self.known, self.most = SentencePieceProcessor(model_proto=model), {}, most
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.apart = not any("▁" in x.lstrip("▁") for x in pieces)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text after one space."""
        split = [x.split(" ") if self.apart else [""] for x in texts]
        if len(self.known) > self.most:
            self.known.clear()
        fresh = list(set().union(*split) - self.known.keys() - {""})
        self.known.update((w, array("I", x).tobytes())
                          for w, x in zip(fresh, self.model.encode(fresh, num_threads=1), strict=True))
        return [np.array(self.model.encode(text), np.uint32) if "" in words else
                np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)
                for text, words in zip(texts, split, strict=True)]


def piece_count(piece_model: str) -> int:
    """How many ids a SentencePiece model has."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_model).get_piece_size()


def align(a: bytes, b: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Match two token sequences over the same bytes, given the size of each token.

    While tokens end together at the current shift between the sequences, ever
    longer stretches are compared at once and jumped.  Where they don't, single
    steps lead to the next common end, and the shift changes.  Returns the
    places ``from, to, from, to`` of the groups that aren't one token to one,
    and the places of the overlapping tokens within these groups.
    """
    i = j = 0
    groups, links = [], []
    while i < len(a):
        step = 1
        while i < len(a) and a[i: i + step] == b[j: j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1:
            step //= 2
            if a[i: i + step] == b[j: j + step]:
                i, j = i + step, j + step
        if i < len(a):
            p, q, ahead = i, j, a[i] - b[j]
            links += (p, q)
            while ahead:
                if ahead < 0:
                    p += 1
                    ahead += a[p]
                else:
                    q += 1
                    ahead -= b[q]
                links += (p, q)
            groups += (i, p + 1, j, q + 1)
            i, j = p + 1, q + 1
    return np.array(groups, np.int64).reshape(-1, 4), np.array(links, np.int64).reshape(-1, 2)


def _inside(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in one of the ranges."""
    edge = np.zeros(n + 1, np.int64)
    edge[start] += 1
    edge[end] -= 1
    return np.cumsum(edge[:-1]) > 0


def numerals(n: int) -> np.ndarray:
    """The numbers below ``n`` in decimal, one row of characters each, zeros after the last digit and in a spare column."""
    width = len(str(n - 1)) + 1
    return np.frombuffer("".join(str(k).ljust(width, "\0") for k in range(n)).encode(), np.uint8).reshape(n, width)


def listed(ids: tuple[np.ndarray, np.ndarray], first: tuple[np.ndarray, np.ndarray], numeral: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2;`` and where each group ends in that; ``first`` has the places where groups begin."""
    after = [np.append(f[1:], len(x)) for x, f in zip(ids, first, strict=True)]
    text = np.empty((len(ids[0]) + len(ids[1]), numeral.shape[1]), np.uint8)
    for x, before, own, mark in ((ids[0], first[1], after[0] - first[0], "|"), (ids[1], after[0], after[1] - first[1], ";")):
        place = np.arange(len(x)) + np.repeat(before, own)
        text[place] = numeral[x]
        text[place, -1] = ord(",")
        text[place[np.cumsum(own) - 1], -1] = ord(mark)
    shown = text > 0
    sizes = np.cumsum(np.count_nonzero(shown, axis=1))
    return text[shown].tobytes(), sizes[after[0] + after[1] - 1]


def aligned(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Align the tokens of every whole text under two tokenizers by the bytes that they cover.

    A is a byte-level ``tokenizers`` JSON file, B a SentencePiece model; both see
    the text after one space.  Byte offsets where tokens of both end cut them
    into groups.  Returns ``doc_id``, the numbers of tokens and groups, the
    groups as text, and ``links``: a number ``a * size of B + b`` for every two
    tokens that overlap.

    Texts that are null, empty, or changed by a tokenizer have no tokens: zeros,
    an empty text and no links.  Repeated rows and rows without an id are
    aligned like all others.  Other columns are ignored.
    """
    with open(byte_tokenizer, encoding="utf-8") as file:
        rules = file.read()
    with open(piece_model, "rb") as file:
        model = file.read()
    return docs.select("doc_id", "text").mapInArrow(partial(_aligned, rules=rules, model=model), ALIGNED)


class Tokens:
    """The bytes of all ids of a vocabulary in one array."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(x) for x in tokens])
        if self.size.max() > 255:
            raise ValueError("tokens of over 255 bytes are not supported")
        self.start, self.data = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        return self.data[np.repeat(self.start[ids] - np.cumsum(size) + size, size) + np.arange(size.sum())]


def _bounds(sizes: list[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _unchanged(texts: list[bytes], tokens: list[tuple[Tokens, list[np.ndarray]]]) -> list[int]:
    """The texts that are not empty and that both lists of ids give back."""
    kept = [k for k, x in enumerate(texts) if len(x) > 1 and all(t.size[ids[k]].sum() == len(x) for t, ids in tokens)]
    if not kept:
        return kept
    whole, starts = np.frombuffer(b"".join(texts[k] for k in kept), np.uint8), _bounds([len(texts[k]) for k in kept])[:-1]
    wrong = sum(np.add.reduceat(t.joined(np.concatenate([ids[k] for k in kept])) != whole, starts, dtype=np.int64) for t, ids in tokens)
    return [k for k, n in zip(kept, wrong.tolist(), strict=True) if not n]


def _aligned(batches: Iterator[pa.RecordBatch], rules: str, model: bytes) -> Iterator[pa.RecordBatch]:
    encoder, pieces = Encoder(rules, most=KNOWN), PieceEncoder(model)
    token_a, token_b = Tokens(byte_level_tokens(encoder.tokenizer.get_vocab())), Tokens(piece_tokens(pieces.model))
    pieces_b = len(token_b.size)
    if len(token_a.size) * pieces_b > np.iinfo(np.int32).max:
        raise ValueError("the vocabularies are too large for links of 32 bits")
    numeral = numerals(max(len(token_a.size), pieces_b))
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            texts = [" " + (x or "") for x in part.column("text").to_pylist()]
            a = [np.frombuffer(x, np.uint32) for x in encoder.encode(texts)]
            b = pieces.encode([x[1:] for x in texts])
            kept = _unchanged([x.encode() for x in texts], [(token_a, a), (token_b, b)])
            counts, groups, links = np.zeros((len(texts), 4), np.int64), [""] * len(texts), np.zeros(0, np.int64)
            if kept:
                ids = tuple(np.concatenate([x[k] for k in kept]).astype(np.int64) for x in (a, b))
                found, pairs = align(*(t.size[x].astype(np.uint8).tobytes() for t, x in zip((token_a, token_b), ids, strict=True)))
                single = [~_inside(len(x), found[:, k], found[:, k + 1]) for x, k in zip(ids, (0, 2), strict=True)]
                pairs = np.concatenate([np.stack([np.flatnonzero(x) for x in single], axis=1), pairs])
                pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
                links = ids[0][pairs[:, 0]] * pieces_b + ids[1][pairs[:, 1]]
                for x, k in zip(single, (0, 2), strict=True):
                    x[found[:, k]] = True
                first = tuple(np.flatnonzero(x) for x in single)
                written, ends = listed(ids, first, numeral)
                limits = [_bounds([len(x[k]) for k in kept]) for x in (a, b)]
                last, cut = np.searchsorted(first[0], limits[0]), np.concatenate([[0], ends])
                counts[kept] = np.stack([np.diff(x) for x in (*limits, last, np.searchsorted(pairs[:, 0], limits[0]))], axis=1)
                for k, start, end in zip(kept, cut[last[:-1]].tolist(), cut[last[1:]].tolist(), strict=True):
                    groups[k] = written[start: end - 1].decode()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), *map(pa.array, counts.T[:3]), pa.array(groups),
                 pa.ListArray.from_arrays(pa.array(_bounds(counts[:, 3]).astype(np.int32)), pa.array(links.astype(np.int32)))],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
    encoder.known.clear()
    pieces.known.clear()
    pa.default_memory_pool().release_unused()  # the worker waits beside later stages


def with_pair_counts(found: DataFrame, pieces: int, most: int = MOST_PAIRS) -> DataFrame:
    """Add how common the links of each row are: ``n_links``, ``n_best`` and ``count_sum``.

    ``found`` has ``links`` as from :func:`aligned`; ``pieces`` is the size of B.
    The count of a link is how often it occurs in all rows.  ``count_sum`` adds
    up the counts of a row's links, and ``n_best`` counts those that no other
    token of A beats for their token of B.  Counts are broadcast in tables of
    about ``most`` pairs at most, one pass over the links for each.
    """
    spark = found.sparkSession
    path = fresh_path(spark, "links")
    found.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    links = rows.select("_row", F.explode("links").alias("pair"))
    pairs = links.groupBy("pair").count()
    best = F.col("count") == F.max("count").over(Window.partitionBy(F.col("pair") % pieces))
    pairs = saved(pairs.withColumn("best", best.cast("long")))
    passes = max(1, -(-pairs.count() // most))
    tables = [pairs.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == k) for k in range(passes)]
    total = reduce(DataFrame.union, [links.join(F.broadcast(x), "pair") for x in tables]).groupBy("_row").agg(
        F.sum("best").alias("n_best"), F.sum("count").alias("count_sum"))
    return rows.withColumn("n_links", F.size("links").cast("long")).drop("links").join(total, "_row", "left").drop(
        "_row").fillna(0, ["n_best", "count_sum"])
