"""Periodic runs, token alignment and source mixing against plain Python versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tickforge.llm import alignment, importance, mixture, packing, periodic, queries
from tickforge.llm.buckets import connecting
from tickforge.llm.store import saved

ODD = [None, "", " \n ", "one", "x " * 23, "x " * 24, "a  b\tc\x0b" * 9, "  é ▁ <|endoftext|> </s> \U0001f600" * 8]


def plain_runs(words: list, least: int = 24) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > i and end - i + period >= max(least, 3 * period):
                found.setdefault((i, end - i + period), period)
            i = end + 1
    return sorted((*k, q) for k, q in found.items())


def looping(draw: random.Random) -> list[int]:
    words = [draw.randint(0, 5) for _ in range(draw.randint(0, 30))]
    for _ in range(draw.randint(0, 4)):
        unit = [draw.randint(0, draw.choice([1, 3, 30])) for _ in range(draw.randint(1, 20))]
        words += (unit * 12)[: draw.randint(0, 12 * len(unit))] + [draw.randint(0, 9) for _ in range(draw.randint(0, 9))]
    return words


def test_runs_match_a_scan_of_all_periods():
    draw = random.Random(3)
    for _ in range(200):
        texts = [looping(draw) for _ in range(3)]
        bounds = np.cumsum([0, *map(len, texts)])
        found = periodic.runs_of(np.array(sum(texts, []), np.int64), bounds, 24)
        wanted = [(start + a, n, q) for a, words in zip(bounds, texts, strict=False) for start, n, q in plain_runs(words)]
        assert list(map(tuple, found.tolist())) == wanted


def test_a_text_keeps_the_first_period_of_its_runs(spark):
    texts = [*ODD, "start " + "one two three " * 9 + "end"]
    rows = spark.createDataFrame([(k, t, "noise") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic.periodic_runs(rows).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {i for start, n, q in runs for i in range(start + q, start + n)}
        assert [tuple(r) for r in found[k].runs] == runs
        assert found[k].text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert found[len(ODD)].text == "start one two three end"
    assert periodic.periodic_runs(rows.limit(0)).count() == 0
    digests = {r.doc_id: r for r in queries.run_digests(rows).collect()}
    assert (digests[5].n_runs, digests[5].start, digests[5].length, digests[5].exponent_milli) == (1, 0, 24, 24000)
    assert digests[0].n_runs == 0 and digests[0].period is None and len(digests[0].runs_sha256) == 64


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(text: str | None, tokenizer, pieces, bytes_a: list[bytes], bytes_b: list[bytes]):
    """Groups as text and the linked ids, by looking at every byte."""
    whole = (" " + (text or "")).encode()
    a, b = tokenizer.encode(whole.decode(), add_special_tokens=False).ids, pieces.encode(text or "")
    if not text or b"".join(bytes_a[k] for k in a) != whole or b"".join(bytes_b[k] for k in b) != whole:
        return "", []
    of_a, of_b = ([k for k, t in enumerate(ids) for _ in table[t]] for ids, table in ((a, bytes_a), (b, bytes_b)))
    cuts = [k for k in range(1, len(whole) + 1)
            if k == len(whole) or (of_a[k] != of_a[k - 1] and of_b[k] != of_b[k - 1])]
    groups = defaultdict(lambda: ([], []))
    for side, (ids, of) in enumerate(((a, of_a), (b, of_b))):
        for k, t in enumerate(ids):
            groups[bisect_left(cuts, of.index(k) + 1)][side].append(str(t))
    return (";".join(",".join(x) + "|" + ",".join(y) for _, (x, y) in sorted(groups.items())),
            [(a[i], b[j]) for i, j in sorted(set(zip(of_a, of_b, strict=True)))])


def test_alignment_matches_every_byte(spark, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    tokenizer.encode_special_tokens = True
    tables = alignment.byte_level_tokens(tokenizer.get_vocab()), alignment.piece_tokens(pieces)
    texts = [*ODD, "Tokenizers disagree about unfriendliness, 12345 and naïve  spacing.\n\n\tIndeed!", "one", "日本語 текст",
             "plain <|endoftext|> text </s> here"]
    rows = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, links int")
    found = saved(alignment.aligned(rows, *files))
    wanted = [plain_alignment(t, tokenizer, pieces, *tables) for t in texts]
    count = Counter(pair for _, pairs in wanted for pair in pairs)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    for most in (1_000_000, 40):  # all counts at once, and in several tables
        got = {r.doc_id: r for r in alignment.with_pair_counts(found, len(tables[1]), most).collect()}
        for k, (groups, pairs) in enumerate(wanted):
            assert got[k].groups == groups
            assert (got[k].n_links, got[k].n_best, got[k].count_sum) == (
                len(pairs), sum(count[p] == best[p[1]] for p in pairs), sum(count[p] for p in pairs))
    assert alignment.with_pair_counts(alignment.aligned(rows.limit(0), *files), len(tables[1])).count() == 0


def test_shares_reshare_what_a_source_cannot_take():
    assert mixture.shares([10, 1000, 990], [5, 2, 1]) == [30, pytest.approx(1970 * 2 / 3), pytest.approx(1970 / 3)]
    assert mixture.shares([0, 5], [5, 2]) == [0, 5]
    assert mixture.shares([0, 0], [5, 2]) == [0, 0]
    assert mixture.shares([], []) == []


def test_a_mix_meets_its_targets_and_spreads_its_sources(spark):
    draw = random.Random(4)
    texts = [(k, "w " * draw.randint(0, 90), draw.choice(["a", "a", "a", "b", "É", None])) for k in range(600)]
    texts += [(None, None, "a"), (1, texts[1][1], texts[1][2]), (700, "w " * 5000, "b")]
    rows = spark.createDataFrame([(*x, 1.0) for x in texts], "doc_id long, text string, source string, target double")
    placed = saved(mixture.sized(rows))
    pieces = mixture.mixed(placed, block=50).collect()
    sizes, targets, taken, spans = Counter(), {}, Counter(), defaultdict(list)
    for r in placed.collect():
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
    assert [sizes[k] for k in range(4)] == [
        sum(len((t or "").split()) for _, t, s in texts if s == name) for name in ("a", "b", "É", None)]
    for r in pieces:
        taken[r.source] += r.length
        spans[r.slot].append((r.place, r.length, r.source))
    assert all(abs(taken[k] - targets[k]) <= 0.5 and taken[k] <= 3 * sizes[k] for k in targets)
    short = 0
    for span in spans.values():
        span.sort()
        assert [a for a, _, _ in span] == np.cumsum([0, *(n for _, n, _ in span)])[:-1].tolist()
        assert len({s for _, _, s in span}) == 1
        short += sum(n for _, n, _ in span) < 50
    assert short <= 4
    assert mixture.mixed(mixture.sized(rows.limit(0))).count() == 0
    order = [spans[k][0][2] for k in sorted(spans)]
    half = Counter(order[: len(order) // 2])
    assert all(abs(half[k] - order.count(k) / 2) <= 4 for k in targets)


def test_every_document_of_a_mix_is_reported(spark, tmp_path):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, None, None), (3, "", "y"), (4, "d " * 30, "y")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.mixed_documents(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r["size"], r.source_size, r.taken) for r in found) == [
        (1, 3, 6, 9), (1, 3, 6, 9), (2, 0, 0, 0), (3, 0, 30, 0), (4, 30, 30, 18)]


def test_new_words_are_found_without_a_walk_over_all_known_ones():
    class Words(dict):
        def __iter__(self):
            raise AssertionError("the cost of a text must not grow with the number of known words")

        keys = items = values = __iter__

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = packing.Encoder(file.read())
    encoder.known = Words()
    first, again = encoder.encode(["one two three"]), encoder.encode(["one two three", "one four two"])
    assert first[0] == again[0] and list(encoder.tokenizer.encode("one four two").ids) == np.frombuffer(again[1], np.uint32).tolist()


def test_special_tokens_in_packed_texts_match_the_plain_tokenizer(spark, files):
    from tokenizers import Tokenizer

    texts = ["before <|endoftext|> after", "<|endoftext|>", "a <|endoftext|><|endoftext|> b  c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.ids_crc32 for r in packing.packed(rows, files[0]).collect()}
    plain = Tokenizer.from_file(files[0])
    ids = [[*plain.encode(x, add_special_tokens=False).ids, 1] for x in texts]
    assert found == {k: zlib.crc32(np.array(x, np.uint32).tobytes()) for k, x in enumerate(ids)}
    assert all(50256 in x for x in ids)


def test_links_of_a_family_are_no_more_than_its_members():
    pairs = np.array([(a, b) for b in range(60) for a in range(b)])
    kept = connecting(pairs[:, 0], pairs[:, 1])
    assert kept.sum() == 59
    parts = np.array([(1, 2), (3, 4), (2, 1), (2, 3), (1, 4), (5, 5)])
    assert connecting(parts[:, 0], parts[:, 1]).tolist() == [True, True, False, True, False, False]


def test_resampling_keeps_columns_and_follows_the_labels(spark):
    texts = [*("clean prose about rivers and hills " * 3,) * 20, *("buy cheap pills now $$$ click " * 3,) * 20, None, ""]
    rows = spark.createDataFrame([(k, f"{t}{k}" if t else t, 1, 2, 3) for k, t in enumerate(texts)],
                                 "doc_id long, text string, `a.b` int, _id int, rank int")
    labels = spark.createDataFrame([(k, int(k < 20)) for k in range(40)], "doc_id long, quality int")
    found = importance.resampled(rows, labels)
    assert found.schema == rows.schema and found.count() == 21
    assert sum(r.doc_id < 20 for r in found.collect()) >= 18
    assert importance.resampled(rows, labels.where("quality = 0")).count() == 0
    assert importance.resampled(rows, labels.limit(0)).count() == len(texts)
    assert importance.resampled(rows.limit(0), labels).count() == 0


def test_the_pipeline_runs_and_leaves_one_of_equal_texts(spark, tmp_path):
    draw = random.Random(9)
    words = ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    texts = [" ".join(draw.choice(words) for _ in range(60)) for _ in range(8)]
    rows = [(k, t, 1) for k, t in enumerate([*[texts[0]] * 6, *texts[1:], None, ""])]
    spark.createDataFrame(rows, "doc_id long, text string, `row.id` int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(9)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted({r.doc_id for r in found.collect()}) == [0, *range(6, 15)]
