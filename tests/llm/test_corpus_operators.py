"""Operators that compare documents with each other, against brute force on small tables."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rivulet.llm import components, mixing, packing, repeats, simhash, vector_search

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_packing_places_every_token_once(spark):
    rng = random.Random(1)
    texts = [" ".join(["word"] * rng.choice([0, 1, 5, 40, 70, 99, 100, 250])) for _ in range(300)] + [None, "x"]
    docs = spark.createDataFrame([(i % 290, t) for i, t in enumerate(texts)], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_MODEL)
    pieces = packing.pack_documents(docs, path, capacity=100, keep_ids=True).collect()
    tokens = [len((t or "").split()) + 1 for t in texts]
    assert sum(p.length for p in pieces) == sum(tokens) and len(pieces) == sum(-(-n // 100) for n in tokens)
    sequences = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 100
    assert len(sequences) <= 1.05 * sum(tokens) / 100 + 1
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def fewest_bins(sizes, capacity):
    """Smallest number of bins, by trying every way (for a few items)."""
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= sizes[i]}:
            rest = list(rooms)
            rest.remove(room)
            place(i + 1, [*rest, room - sizes[i]])
        place(i + 1, [*rooms, capacity - sizes[i]])

    place(0, [])
    return best


def test_dominant_sets_never_cost_a_sequence():
    rng = random.Random(2)
    for _ in range(150):
        sizes = sorted((rng.randint(1, 20) for _ in range(7)), reverse=True)
        counts = np.bincount(sizes, minlength=21)
        fixed = packing.dominant_sets(counts, 20)
        left = [n for n in range(20, 0, -1) for _ in range(counts[n])]
        assert sum(times for _, times in fixed) + fewest_bins(left, 20) == fewest_bins(sizes, 20)


def near_texts(n, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.5:
            text = rng.choice(texts).split()
            for _ in range(rng.randint(0, 2)):
                if text:
                    text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text))
        else:
            texts.append(" ".join(rng.choice(words) for _ in range(rng.choice([0, 2, 120, 300]))))
    return texts


@pytest.mark.parametrize("leaf", [1024, 4])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, leaf):
    monkeypatch.setattr(simhash, "LEAF_FINGERPRINTS", leaf)
    texts = [*near_texts(150, 3), None, "", "One Two  three", "one two three"]
    ids = [10 * i for i in range(len(texts))]
    docs = spark.createDataFrame([*zip(ids, texts, strict=True), (None, "one two three"), (0, texts[0])],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash.fingerprint_of((t or "").encode()) for t in texts]
    group = list(ids)
    for _ in range(len(ids)):
        group = [min(g for g, q in zip(group, prints, strict=True) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [found[i].component_id for i in ids] == group
    assert [found[i].fingerprint for i in ids] == [f"{p:016x}" for p in prints]
    assert found[None].component_id is None


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(1001, 1040)]
    links = [*chain, *star, (5, 5), (2000, 2001)]
    rng.shuffle(links)
    found = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 61)} | {i: 1000 for i in range(1001, 1040)} | {2001: 2000}


@pytest.mark.parametrize("shard_bytes, many_copies", [(8_000_000, 1_000), (500, 2)])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, shard_bytes, many_copies):
    monkeypatch.setattr(repeats, "_SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeats, "_MANY_COPIES", many_copies)
    rng = random.Random(5)
    words = ["a", "b", "of", "the", "x1", "x2", "é", "zz"]
    passage = [rng.choice(words) for _ in range(30)]
    texts = []
    for _ in range(80):
        text = [rng.choice(words) for _ in range(rng.choice([0, 5, 60]))]
        if rng.random() < 0.4:
            start = rng.randrange(15)
            text += passage[start:start + rng.randint(5, 20)] + [rng.choice(words)] * rng.randint(0, 14)
        texts.append(" \n".join(text))
    texts += [None, texts[1], "the " * 40, *[" ".join(f"n{i}" for i in range(25))] * 3, *["few n1 n2"] * 3]
    ids = [None, *range(1, len(texts) - 6), *[500] * 3, *[501] * 3]
    docs = spark.createDataFrame([*zip(ids, texts, strict=True)], "doc_id long, text string")
    size = 10
    split = [(t or "").split() for t in texts]
    times = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    wanted = []
    for w in split:
        gone = {j for i in range(len(w) - size + 1) if times[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        wanted.append((len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    found = repeats.without_repeats(docs, window=size, anchor=3).collect()
    assert [tuple(r)[1:] for r in sorted(found, key=lambda r: r.doc_id or 0)] == wanted


def test_passages_are_found_whole_and_in_part():
    passage = [b"p%d" % i for i in range(50)]
    finder = repeats.PassageFinder([passage, [b"x"] * 9, passage[40:] + [b"q"] * 3], 9)
    text = [b"a", *passage[7:20], b"b", *passage[30:38], *[b"x"] * 14, *passage[35:], *[b"q"] * 5]
    flags = finder.covered(text)
    assert [i for i, flag in enumerate(flags) if flag] == [*range(1, 14), *range(23, 23 + 14 + 15 + 3)]
    assert not any(repeats.PassageFinder([], 9).covered(text))


def test_very_many_words_leave_few_ways_on_from_a_state():
    passages = [[b"w%d" % (9 * i + j) for j in range(9)] for i in range(10_000)]
    finder = repeats.PassageFinder(passages, 9)
    _, ways, _ = finder.automaton.dump()
    assert max(Counter(state for state, _, _ in ways).values()) < 500
    text = [b"new", *passages[9_999], b"new", *passages[4][:8], *passages[77]]
    assert finder.covered(text) == bytes([0]) + bytes([1]) * 9 + bytes(9) + bytes([1]) * 9


def test_overlapping_runs_of_windows_are_one_passage():
    assert repeats._joined([(2, 5, 9), (1, 0, 3), (1, 9, 9), (1, 2, 6), (1, 7, 7), (1, 1, 2)]) == {
        1: [[0, 7], [9, 9]], 2: [[5, 9]]}


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=6).round(2).tolist()) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(30)]
    odd = [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (550, [float("nan")] * 6), (None, [9.0] * 6), (600, [1.0, 2.0]),
           (551, [float("inf")] * 6), (650, [])]
    found = vector_search.top_matches(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), k=5)
    levels = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    wanted = set()
    for q in range(0, 430, 50):
        scores = sorted((-int(levels[q] @ v), i) for i, v in levels.items() if i != q)[:5]
        wanted |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found.collect()} == wanted


def test_mixture_follows_weights_and_shortages(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(5, 15), "en" if i % 4 else "de", f"site{i % 7 % 3}", None) for i in range(2000)]
    rows += [(3000, None, None, None, None), (3001, "", "en", "site0", None), (3002, "one", "fr", "rare1", None)]
    docs = spark.createDataFrame(rows, DOCS)
    size = sum(len((r[1] or "").split()) for r in rows)
    uses = mixing.mixed(docs, {"en": 0.5, "de": 0.5}).collect()
    tokens = Counter()
    for r in uses:
        tokens[r.lang] += len((r.text or "").split())
    assert tokens["fr"] == mixing.EPOCHS                       # all that it has, in every epoch
    assert abs(tokens["en"] - size / 2) < 60 and abs(tokens["de"] - size / 2) < 60
    times = Counter((r.lang, r.source, r.doc_id) for r in uses)
    leaves = defaultdict(set)
    for (lang, source, doc_id), n in times.items():
        if doc_id < 3000:
            leaves[lang, source].add(n)
    assert all(max(n) - min(n) <= 1 for n in leaves.values())  # whole epochs and a part of the next
    assert mixing.mixed(docs.limit(0)).count() == 0
