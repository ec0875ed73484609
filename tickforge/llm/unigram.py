"""SentencePiece encoding and decoding: best segmentation by piece scores over a double-array trie."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickforge.llm.shingles import slices

MARK = "▁"
UNIT = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
UNKNOWN = 10.0
KNOWN = 400_000
LONG = 64
FLATTENING = 100


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """Piece ids of every whole text, and whether decoding them gives the text back.

    ``model`` is the path of a SentencePiece model, whose pieces are used with
    the scores of :func:`log_scores`.  A text gets a leading space, spaces become
    U+2581, and each run of characters up to the next space takes the pieces with
    the highest total score.  Characters outside the vocabulary become UTF-8 byte
    pieces.  Returns ``doc_id``, ``ids`` and ``round_trip``; a text that holds
    U+2581 itself decodes to spaces there.  Null and empty texts have no ids.
    Rows without an id and repeated rows are encoded like all others.  Other
    columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encoded, vocabulary=Vocabulary.read(model)), "doc_id long, ids array<int>, round_trip boolean")


def log_scores(scores: list[float]) -> list[float]:
    """Scores of pieces as log probabilities, whose sums can be compared.

    A model trained by merges gives each piece minus its rank instead.  Pieces
    are merged in the order of their frequency, which falls about as one over
    the rank (Zipf's law, flattened for the first ranks), so the logarithm of
    that stands for the log probability.  Scores that look like log
    probabilities already, with none below -100, stay as they are.
    """
    if min(scores) >= -100:
        return scores
    return [-float(np.log(FLATTENING + min(max(-x, 0), len(scores)))) for x in scores]


class Vocabulary:
    """Pieces in a double-array trie over UTF-8 bytes: state ``s`` steps by byte ``b`` to ``base[s] + b``."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], plain: list[bool]):
        self.pieces, self.scores, self.byte_ids = pieces, np.array(scores), byte_ids
        self.unknown = min(s for s, p in zip(scores, plain, strict=True) if p) - UNKNOWN
        tree: list[dict[int, int]] = [{}]
        ends = {}
        for k, piece in enumerate(pieces):
            if plain[k]:
                node = 0
                for b in piece.encode():
                    if b not in tree[node]:
                        tree[node][b] = len(tree)
                        tree.append({})
                    node = tree[node][b]
                ends[node] = k
        self.longest = max(len(p.encode()) for p, ok in zip(pieces, plain, strict=True) if ok)
        self._lay_out(tree, ends)

    def _lay_out(self, tree: list[dict[int, int]], ends: dict[int, int]) -> None:
        size = 16 * len(tree) + 1024
        base, check, piece = ([-1] * size for _ in range(3))
        used, at, high = bytearray(size), {0: 0}, 1
        used[0] = 1
        for node, steps in enumerate(tree):
            state = at.pop(node)
            piece[state] = ends.get(node, -1)
            if steps:
                labels = sorted(steps)
                first = max(1, high - 64 - labels[0])  # gaps further back are too few to search
                while any(used[first + b] for b in labels):
                    first += 1
                base[state] = first
                for b in labels:
                    used[first + b], check[first + b], at[steps[b]] = 1, state, first + b
                high = max(high, first + labels[-1])
        self.base, self.check, self.piece = (np.array(x[: high + 257], np.int32) for x in (base, check, piece))

    @classmethod
    def read(cls, model: str) -> Vocabulary:
        import sentencepiece

        found = sentencepiece.SentencePieceProcessor(model_file=model)
        ids = range(found.get_piece_size())
        plain = [not (found.is_byte(k) or found.is_control(k) or found.is_unknown(k) or found.is_unused(k)) for k in ids]
        return cls([found.id_to_piece(k) for k in ids], log_scores([found.get_score(k) for k in ids]),
                   [found.piece_to_id(f"<0x{b:02X}>") for b in range(256)], plain)

    def segment(self, units: list[str]) -> list[bytes]:
        """Ids of the best pieces of each unit, as bytes; short units advance together, long ones alone."""
        raw = [x.encode() for x in units]
        out = [self._best_of_long(x) if len(x) > LONG else b"" for x in raw]
        order = sorted((k for k, x in enumerate(raw) if len(x) <= LONG), key=lambda k: len(raw[k]))
        a = 0
        while a < len(order):
            b = a + 1
            while b < len(order) and b - a < 20_000 and len(raw[order[b]]) <= len(raw[order[a]]) + 4:
                b += 1
            for k, ids in zip(order[a:b], self._best([raw[k] for k in order[a:b]]), strict=True):
                out[k] = ids
            a = b
        return out

    def _best(self, raw: list[bytes]) -> list[bytes]:
        sizes = np.array([len(x) for x in raw])
        width, n = int(sizes.max()), len(raw)
        text = np.zeros((n, width + 4), np.int64)
        text[np.arange(width + 4) < sizes[:, None]] = np.frombuffer(b"".join(raw), np.uint8)
        score = np.full((n, width + 5), -np.inf)
        came, piece = np.zeros((n, width + 5), np.int32), np.full((n, width + 5), -1, np.int32)
        score[:, 0] = 0
        for i in range(width):
            rows = np.flatnonzero((i < sizes) & (score[:, i] > -np.inf))
            lead = text[rows, i]
            step = 1 + (lead >= 0xC0).astype(int) + (lead >= 0xE0) + (lead >= 0xF0)
            single, live, state = np.zeros(len(rows), bool), np.arange(len(rows)), np.zeros(len(rows), np.int64)
            for j in range(i, min(width, i + self.longest)):
                to = self.base[state] + text[rows[live], j]
                on = (self.base[state] >= 0) & (self.check[to] == state) & (j < sizes[rows[live]])
                live, state = live[on], to[on]
                if not len(live):
                    break
                found = self.piece[state]
                hit = found >= 0
                self._reach(score, came, piece, rows[live[hit]], i, j + 1, self.scores[found[hit]], found[hit])
                single[live[hit]] |= step[live[hit]] == j + 1 - i
            for size in (1, 2, 3, 4):
                lost = rows[~single & (step == size)]
                self._reach(score, came, piece, lost, i, i + size, self.unknown, -1)
        return [self._trace(x, came[k], piece[k]) for k, x in enumerate(raw)]

    def _best_of_long(self, raw: bytes) -> bytes:
        """As ``_best`` for one unit of any length, byte by byte."""
        base, check, piece, scores = map(memoryview, (self.base, self.check, self.piece, self.scores))
        n = len(raw)
        best, came, last = array("d", [-inf]) * (n + 1), array("q", [0]) * (n + 1), array("i", [-1]) * (n + 1)
        best[0] = 0.0
        for i, lead in enumerate(raw):
            so_far = best[i]
            if so_far == -inf:  # inside a character
                continue
            end = i + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            if so_far + self.unknown > best[end]:
                best[end], came[end], last[end] = so_far + self.unknown, i, -1
            state = 0
            for j in range(i, n):
                to = base[state] + raw[j]
                if base[state] < 0 or check[to] != state:
                    break
                state, k = to, piece[to]
                if k >= 0 and so_far + scores[k] > best[j + 1]:
                    best[j + 1], came[j + 1], last[j + 1] = so_far + scores[k], i, k
        return self._trace(raw, came, last)

    @staticmethod
    def _reach(score, came, piece, rows, i: int, end: int, gain, found) -> None:
        total = score[rows, i] + gain
        better = total > score[rows, end]
        rows = rows[better]
        score[rows, end], came[rows, end] = total[better], i
        piece[rows, end] = found[better] if isinstance(found, np.ndarray) else found

    def _trace(self, raw: bytes, came: np.ndarray | array, piece: np.ndarray | array) -> bytes:
        ids, end = [], len(raw)
        while end:
            start = int(came[end])
            ids.extend([int(piece[end])] if piece[end] >= 0 else [self.byte_ids[b] for b in reversed(raw[start:end])])
            end = start
        return np.array(ids[::-1], np.int32).tobytes()

    def decoder(self) -> list[bytes]:
        """What each id stands for, with spaces for the marks."""
        out = [x.replace(MARK, " ").encode() for x in self.pieces]
        for b, k in enumerate(self.byte_ids):
            out[k] = bytes([b])
        return out


def decoded(ids: list[int], table: list[bytes]) -> str:
    """The text of piece ids, by the ``decoder`` table of their vocabulary."""
    return b"".join(map(table.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    known: dict[str, bytes] = {}
    table = vocabulary.decoder()
    for batch in batches:
        for part in slices(batch, "text"):
            text = [x or "" for x in part.column("text").to_pylist()]
            units = [UNIT.findall(MARK + x.replace(" ", MARK)) if x else [] for x in text]
            if len(known) > KNOWN:
                known.clear()
            fresh = list(set().union(*units) - known.keys())
            known.update(zip(fresh, vocabulary.segment(fresh), strict=True))
            ids = [np.frombuffer(b"".join(map(known.__getitem__, x)), np.int32) for x in units]
            same = [decoded(x.tolist(), table) == y for x, y in zip(ids, text, strict=True)]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))), pa.array(same)],
                ["doc_id", "ids", "round_trip"])
