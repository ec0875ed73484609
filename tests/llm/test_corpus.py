"""Corpus operators against brute-force versions over small rows, odd ones included.

All texts, labels and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickforge.llm import (
    buckets, chosen_path, cover_tree, fingerprints, importance, lines, packing, suffixes, toxicity, unigram, warc)
from tickforge.llm.buckets import linked_groups, may_be_similar, shared_counts
from tickforge.llm.shingles import minwise, slices
from tickforge.llm.store import fresh_path
from tickforge.llm.verify import similar_pairs

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra") for b in ("dor", "fin", "gal", "hem", "pos", "tul", "vex")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 200).split(" ")
    near = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in (20, 90, 150)]
    return [(1, " ".join(base)), (2, near[0]), (3, near[1]), (4, near[2]), (5, prose(2, 150)), (6, prose(2, 150)),
            (7, None), (8, ""), (9, " \n "), (10, "two words"), (11, "Two WORDS"), (12, prose(3, 3000)), (13, "é" * 130),
            (14, prose(4, 30) + "\n" + prose(5, 30)), (15, prose(4, 30) + "x\n" + prose(6, 30)), (None, "two words")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "noise", 1) for i, t in rows], "doc_id long, text string, row string, n int")


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    ids = [i for i in sets if i is not None]
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in chosen_path.near_duplicates(docs, words=4).collect()}
    assert {i: found[i].component_id for i in ids} == group
    assert all(found[i].kept == (group[i] == i) and found[i].n_shingles == len(sets[i]) for i in ids)
    assert found[None].component_id is None and found[None].kept


def test_links_within_a_large_family_of_looser_copies_are_found(spark, monkeypatch):
    draw, base = random.Random(9), prose(8, 200).split(" ")

    def edited(words, tag):
        words = list(words)
        for k in range(5):
            words[draw.randrange(40 * k, 40 * k + 36)] = f"{tag}-{k}"
        return words

    family = [edited(base, k) for k in range(300)]
    texts = family + [edited(w, 300 + k) for k, w in enumerate(family)]
    sets = [{tuple(w[k:k + 4]) for k in range(197)} for w in texts]
    group = list(range(600))
    links = [(a, b) for a in range(600) for b in range(a)
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert len(set(group)) > 200 and len(links) > 250
    monkeypatch.setattr(chosen_path, "linked_groups", partial(linked_groups, small=10))
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in chosen_path.near_duplicates(table, words=4).collect()}
    assert [found[k] for k in range(600)] == group


def test_texts_are_read_twice_however_many_passes_follow(spark, monkeypatch):
    base, read = prose(31, 200).split(" "), spark.sparkContext.accumulator(0)
    texts = [" ".join(f"own-{n}" if k % 40 == n % 35 else w for k, w in enumerate(base)) for n in range(100)]

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(chosen_path, "linked_groups", partial(linked_groups, small=10))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").mapInArrow(counted, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in chosen_path.near_duplicates(table, words=4).collect()}
    assert found == {k: k % 35 for k in range(100)}
    assert read.value == 2 * len(texts)


def test_a_family_of_long_lines_is_linked_without_comparing_all_its_pairs(spark, monkeypatch):
    base, confirmed = prose(12, 220), []
    texts = [prose(13, 220)] + [base.replace(" ", f" {k:03d} ", 1) for k in range(200)]
    table = spark.createDataFrame([(k, x.encode()) for k, x in enumerate(texts)], "id long, text binary")
    value, bounds = lines.character_shingles(pa.array(texts))
    assert np.diff(bounds).min() > 512
    sketches = spark.createDataFrame(
        [(k, x.tobytes()) for k, x in enumerate(minwise(value, bounds, 40))], "id long, sketch binary")

    def counted(pairs, *rest):
        confirmed.append(pairs.count())
        return similar_pairs(pairs, *rest)

    monkeypatch.setattr(buckets, "similar_pairs", counted)
    shared = buckets.shared_buckets(table.select(F.lit(1).cast("long").alias("bucket"), "id"))
    found = linked_groups(shared, sketches, lambda ids: table.join(ids, "id"), lines.character_shingles, 80, small=10)
    assert {tuple(r) for r in found.collect()} == {(k, 1) for k in range(1, 201)}
    assert sum(confirmed) < 4 * len(texts)


def test_texts_that_share_an_id_are_judged_apart(spark):
    first, near, other = prose(1, 200), prose(1, 200) + " end", prose(2, 80)
    data = [(1, first), (5, near), (5, other), (6, prose(3, 80)), (6, prose(3, 80)), (None, first), (None, first)]
    table = spark.createDataFrame(data, "doc_id long, text string")
    found = corpus_pipeline.single_documents(spark, table, "").collect()
    want = [(1, first), (5, other), (6, prose(3, 80)), (None, first), (None, first)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_memory_of_freed_arrays_goes_back_to_the_system():
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    arrays = [np.ones(8000) for _ in range(4000)]
    arrays = arrays[::100]  # those that stay keep the heap from shrinking by itself
    before = resident()
    assert len(list(slices(pa.RecordBatch.from_pydict({"text": ["a", "b"]}), "text"))) == 1
    assert resident() < before - 150 and len(arrays) == 40


def test_smallest_hashes_judge_whole_sets_exactly_and_lose_no_similar_pair():
    draw = np.random.default_rng(7)
    for size in (1, 9, 60, 900):
        for _ in range(60):
            pool = np.unique(draw.integers(0, 2**32, 2 * size, dtype=np.uint32))
            left, right = (pool[draw.random(len(pool)) < 0.9] for _ in range(2))
            both = len(np.intersect1d(left, right))
            similar = both > 0 and 100 * both >= 80 * (len(left) + len(right) - both)
            assert may_be_similar(left, right, 80, most=5000) == similar
            assert may_be_similar(left[:100], right[:100], 80, most=100) or not similar


def test_repeated_passages_match_brute_force(docs, rows):
    seen, want = set(), {}
    for i, text in sorted(r for r in rows if r[0] is not None):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(raw[k:k + 100])
        kept = bytes(x for x, g in zip(raw, gone, strict=True) if not g)
        want[i] = (len(raw), sum(gone), hashlib.sha256(kept).hexdigest())
    found = suffixes.digests(suffixes.without_repeats(docs)).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in found} == want
    assert suffixes.cleaned(docs).columns == docs.columns


def test_fuzzy_lines_keep_the_first(docs):
    found = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    assert found[14] == prose(4, 30) + "\n" + prose(5, 30) and found[15] == prose(6, 30)
    assert found[6] == "" and found[7] is None and found[9] == " \n " and found[None] == "two words"


def test_packing_covers_every_id_once(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, texts = Tokenizer.from_file(path), dict(rows)
    found = packing.packed(docs, path).where("doc_id is not null").orderBy("doc_id", "start").collect()
    for i in {r.doc_id for r in found}:
        ids = np.array([*plain.encode(texts[i] or "", add_special_tokens=False).ids, 1], np.uint32)
        own = [r for r in found if r.doc_id == i]
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    assert all(r.offset + r.length <= 2048 for r in found)


def test_unigram_round_trip_and_best_score(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert all(r.round_trip for r in unigram.encoded(docs, model).collect())
    small = unigram.Vocabulary(["a", "b", "ab", "abb"], [-3.0, -3.0, -2.0, -5.5], [0] * 256, [True] * 4)
    assert np.frombuffer(small.segment(["abb"])[0], np.int32).tolist() == [2, 1]
    assert unigram.encoded(docs.limit(0), model).count() == 0


def test_segmentations_have_the_best_of_all_scores():
    draw = random.Random(8)
    pieces = ["a", "b", "é", *{"".join(draw.choice("abé") for _ in range(draw.randint(2, 5))) for _ in range(25)}]
    letters = unigram.Vocabulary([*pieces, *(f"<0x{b:02X}>" for b in range(256))], [-draw.uniform(1, 9) for _ in pieces] + [0.0] * 256,
                                 [len(pieces) + b for b in range(256)], [True] * len(pieces) + [False] * 256)
    score = dict(zip(pieces, letters.scores, strict=False))

    def best(text: str) -> float:
        totals = [0.0]
        for end in range(1, len(text) + 1):
            totals.append(max(totals[a] + score.get(text[a:end], letters.unknown if end == a + 1 else -np.inf) for a in range(end)))
        return totals[-1]

    texts = ["".join(draw.choice("abbé漢") for _ in range(n)) for n in [*range(1, 40), 63, 64, 65, 66, 500]]
    for text, ids in zip(texts, letters.segment(texts), strict=True):
        ids = np.frombuffer(ids, np.int32)
        assert b"".join(letters.decoder()[k] for k in ids).decode() == text
        total = sum(letters.scores[k] for k in ids if k < len(pieces)) + letters.unknown * text.count("漢")
        assert total == pytest.approx(best(text))


def test_pieces_are_about_as_many_as_merges_give():
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "The quick brown fox jumps over the lazy dog while people read about rivers and mountains of the country. " * 3
    pieces = unigram.Vocabulary.read(model)
    found = sum(len(x) // 4 for x in pieces.segment(unigram.UNIT.findall("▁" + text.replace(" ", "▁"))))
    assert found == pytest.approx(len(SentencePieceProcessor(model_file=model).encode(text)), rel=0.05)
    assert unigram.log_scores([-1.5, -20.0]) == [-1.5, -20.0]


def test_shared_counts_match_set_intersections():
    draw = np.random.default_rng(3)
    pool = np.unique(draw.integers(0, 2**32, 6000, dtype=np.uint32))
    sets = [pool[draw.random(len(pool)) < share] for share in (0, 0.01, 0.3, 0.9, 0.9)]
    found = shared_counts(sets)
    assert all(found[a, b] == len(np.intersect1d(sets[a], sets[b])) for a in range(5) for b in range(5) if a != b)


@pytest.mark.parametrize("noise", [0, 0.01, 0.1, 0.3])
@pytest.mark.parametrize("apart", [False, True])
def test_trees_find_all_links(noise, apart):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(9, 8))[draw.integers(0, 9, 1500)] + noise * draw.normal(size=(1500, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.93) & ~np.eye(1500, dtype=bool)
    links, cut = cover_tree.Links(x, 0.93), 600 if apart else 1500
    a = b = cover_tree.tree(x, np.arange(cut))
    if apart:
        b = cover_tree.tree(x, np.arange(cut, 1500))
        near[:cut, :cut] = near[cut:, cut:] = False
    links.traverse(a, b)
    assert links.count.tolist() == near.sum(1).tolist()
    assert all(links.root(p) == links.root(q) for p, q in np.argwhere(near).tolist())


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(7)
    centre = draw.normal(size=(6, 16))
    x = np.concatenate([centre[k % 6] + draw.normal(size=(1, 16)) * 0.25 for k in range(90)]).reshape(90, 16)
    data = [(k, v.tolist(), k % 2) for k, v in enumerate(x)]
    data += [(90, None, 0), (91, [0.0] * 16, 0), (92, [float("nan")] * 16, 0), (93, x[0].tolist(), None)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(90)[:, None] % 2 == np.arange(90) % 2) & ~np.eye(90, dtype=bool)
    found = {r.vec_id: r for r in cover_tree.near_vectors(spark.createDataFrame(
        data, "vec_id long, embedding array<double>, label int"), block=20).collect()}
    assert [found[k].n_links for k in range(94)] == [*near.sum(1).tolist(), 0, 0, 0, 0]
    assert all(found[a].component_id == found[b].component_id for a, b in np.argwhere(near).tolist())


def test_archives_round_trip(spark):
    page = "<p>" + "x" * 200
    data = [(1, "u", page), (2, "u\nv", page), (3, None, "short"), (4, "u", "short"), (5, "u", None)]
    folder = fresh_path(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(data, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert [found[k].record_type for k in range(1, 6)] == ["response", "revisit", *["response"] * 3]
    assert found[2].refers_to == 1 and found[2].payload_bytes == 203
    assert all(found[i].payload_digest == hashlib.sha256((h or "").encode()).hexdigest() for i, _, h in data)
    assert warc.SAME_PAYLOAD.encode() in warc._record(2, "u", b"x", "0", 1)


def test_archives_of_many_frames_and_pages_without_ids(spark):
    draw = random.Random(5)
    data = [(k or None, "u", "".join(draw.choices("abcdefgh", k=400_000))) for k in range(8)]
    rows = spark.createDataFrame(data, "page_id long, url string, html string")
    folder, empty = fresh_path(spark, "warc-test"), fresh_path(spark, "warc-test")
    warc.write_archives(rows.coalesce(1), folder)
    found = warc.read_archives(spark, folder).collect()
    assert {(r.page_id, r.payload_digest) for r in found} == {(k, hashlib.sha256(h.encode()).hexdigest()) for k, _, h in data}
    assert len(found) == 8 and len({r.frame for r in found}) > 1
    warc.write_archives(rows.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_fingerprints_estimate_similarity(docs, rows):
    found = {r.doc_id: r for r in fingerprints.fingerprinted(docs).where("doc_id is not null").collect()}
    texts = [(i, t or "") for i, t in sorted((r for r in rows if r[0] is not None), reverse=True)]
    for k, (i, text) in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[(k + 1) % len(texts)][1][:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[5].fingerprint == found[6].fingerprint and found[6].near_next == 1
    assert abs(found[4].near_next - 186 / 206) < 0.12


def test_toxicity_learns_pairs(spark):
    kinds = [("grand", "folk", 0), ("vile", "folk", 1), ("vile", "weather", 0), ("grand", "weather", 0)]
    data = [(k, f"{prose(k, 20)} {kinds[k % 4][0]} {kinds[k % 4][1]}", kinds[k % 4][2]) for k in range(800)]
    table = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    machine = toxicity.fitted(table, table.where("doc_id < 600"))
    held = {r.doc_id: r.score for r in toxicity.scored(table.where("doc_id >= 600"), machine).collect()}
    assert np.mean([(held[i] >= 0.5) == bool(y) for i, _, y in data[600:]]) > 0.95


def test_toxicity_learns_pairs_with_a_word_that_is_neutral_alone():
    kinds = [("vile", "folk", 1)] * 4 + [("vile", "weather", 0), *[("grand", "folk", 0)] * 2, *[("grand", "weather", 1)] * 2]
    texts = pa.array([f"{prose(k, 20)} {kinds[k % 9][0]} {kinds[k % 9][1]}" for k in range(1350)])
    truth = np.array([kinds[k % 9][2] for k in range(1350)], float)
    term, bounds = toxicity.hashed_terms(texts[:900])
    machine = toxicity.learned(term, np.repeat(np.arange(900), np.diff(bounds)), truth[:900])
    assert np.mean((machine.score(*toxicity.hashed_terms(texts[900:])) >= 0.5) == truth[900:]) > 0.95


def test_resampling_prefers_good_texts(spark):
    data = [(k, prose(k, 40) if k % 4 else "!! ".join(prose(k, 40).upper().split()), int(k % 4 > 0)) for k in range(400)]
    table = spark.createDataFrame(data, "doc_id long, text string, quality int")
    kept = {r.doc_id for r in importance.resampled(table.drop("quality"), table.where("doc_id < 200")).collect()}
    assert len(kept) == 300 and all(k % 4 for k in kept)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert chosen_path.near_duplicates(none).count() == lines.without_repeated_lines(none).count() == 0
    assert suffixes.without_repeats(none).count() == fingerprints.fingerprinted(none).count() == 0
