"""Token sequences of one length from documents of any length, by sum-of-squares online packing."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickforge.llm.shingles import slices

WINDOW = 2048
END = np.array([1], np.uint32).tobytes()
KNOWN = 1_000_000
RUN = 50
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def packed(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Place all token ids of all documents in sequences of at most ``window`` ids, one row per piece.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file; each document ends
    with id 1.  A document fills whole sequences first.  Its rest goes to the
    open sequence, or a new one, for which the sum of squared counts of open
    sequences per fill level grows least, which keeps many levels available
    and the padding small.  Each task packs its own documents, so nothing is
    shuffled and a repeated task gives the same rows.

    Strings of special tokens in a text get the ids of these tokens.  Null and
    empty texts have one id, the end.  Rows without an id are packed
    too.  Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        rules = file.read()
    return docs.select("doc_id", "text").mapInArrow(partial(_pieces, rules=rules, window=window), PIECE)


class Levels:
    """Open sequences by fill level, and the rule that picks one for the next piece."""

    def __init__(self, window: int):
        self.window, self.count, self.open, self.made = window, np.zeros(window + 1, np.int64), {}, 0

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``size`` ids."""
        after = 2 * self.count[size:] + 1
        after[-1] = 0
        change = after - 2 * self.count[: self.window + 1 - size] + 1
        change[self.count[: self.window + 1 - size] == 0] = np.iinfo(np.int64).max
        change[0] = after[0]
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        if level:
            sequence = self.open[level].pop()
            self.count[level] -= 1
        else:
            sequence, self.made = self.made, self.made + 1
        if level + size < self.window:
            self.open.setdefault(level + size, []).append(sequence)
            self.count[level + size] += 1
        return sequence, level


class Encoder:
    """Token ids as bytes; words seen before are looked up.

    No token reaches over a single space between two other characters, so the
    text between such spaces can be encoded alone.  New words are encoded in
    runs, which costs less, and cut apart where a token begins with a space.
    With ``special``, the strings of special tokens in a text become these
    tokens, and texts that hold one are encoded whole.
    """

    def __init__(self, rules: str, special: bool = False, most: int = KNOWN):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core; more threads only take memory
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.most = Tokenizer.from_str(rules), {}, most
        self.tokenizer.encode_special_tokens = True
        self.whole = Tokenizer.from_str(rules) if special else None
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()] if special else []
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[k for token, k in vocabulary.items() if token.startswith("Ġ")]] = True  # a space in byte-level vocabularies

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it."""
        runs, out = [words[k: k + RUN] for k in range(0, len(words), RUN)], []
        for run, ids in zip(runs, self._encoded([" " + " ".join(x) for x in runs]), strict=True):
            cuts = (4 * np.flatnonzero(self.opens[np.frombuffer(ids, np.uint32)])).tolist()
            out.extend([ids[a:b] for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True)] if len(cuts) == len(run)
                       else self._encoded([" " + x for x in run]))
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.most:
            self.known.clear()
        split = [x.split(" ") for x in texts]
        fresh = [x for x in set().union(*(x[1:] for x in split)) if x not in self.known]
        alone = [x for x in fresh if x and not x[0].isspace() and not x[-1].isspace()]
        self.known.update(dict.fromkeys(fresh))
        self.known.update(zip(alone, self._words(alone), strict=True))
        heads = self._encoded([x[0] for x in split])
        out = []
        for text, words, head in zip(texts, split, heads, strict=True):
            if any(x in text for x in self.special):
                out.append(np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32).tobytes())
                continue
            try:
                if words[0] and words[0][-1].isspace():
                    raise TypeError
                out.append(head + b"".join(map(self.known.__getitem__, words[1:])))
            except TypeError:  # white space next to a space
                out.extend(self._encoded([text]))
        return out


def _pieces(batches: Iterator[pa.RecordBatch], rules: str, window: int) -> Iterator[pa.RecordBatch]:
    encoder, levels = Encoder(rules, special=True), Levels(window)
    first = TaskContext.get().partitionId() << 33
    for batch in batches:
        for part in slices(batch, "text"):
            rows = []
            ids = encoder.encode([x or "" for x in part.column("text").to_pylist()])
            for doc, tokens in zip(part.column("doc_id").to_pylist(), ids, strict=True):
                tokens += END
                total = len(tokens) // 4
                for start in range(0, total, window):
                    piece = tokens[4 * start: 4 * (start + window)]
                    sequence, offset = levels.place(len(piece) // 4)
                    rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), total, first + sequence, offset))
            names = [x.split()[0] for x in PIECE.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names)
