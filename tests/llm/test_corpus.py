"""Corpus-wide operators against brute force, and the pipeline. All texts and vectors are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from leadcast.llm import components, embedding_dedup, language_model, packing, simhash, toxicity


def brute_components(n: int, links) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        before = root[:]
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


# ---- components

def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    links += [(rng.randint(200, 299), rng.randint(200, 299)) for _ in range(70)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    want = brute_components(300, links)
    assert got == {i: want[i] for a, b in links if a != b for i in (a, b)}


def test_components_without_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


# ---- SimHash

def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_trie_join_equals_all_pairs():
    rng = np.random.default_rng(1)
    prints = set()
    for centre in rng.integers(0, 2**63, 30).tolist():
        for _ in range(12):
            prints.add(centre ^ sum({1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))}))
    p = np.array(sorted(prints), np.uint64)
    a, b = simhash.trie_links(p, np.zeros(len(p), int), 4)
    near = np.argwhere(np.bitwise_count(p[:, None] ^ p) <= 4).tolist()
    assert brute_components(len(p), list(zip(a.tolist(), b.tolist()))) == brute_components(len(p), near)


@pytest.mark.parametrize("part", [simhash.TRIE_PART, 3])
def test_near_duplicate_texts(spark, monkeypatch, part):
    """Also with tries cut into tiny parts, as happens to very large ones."""
    monkeypatch.setattr(simhash, "TRIE_PART", part)
    rng = random.Random(2)
    texts = [None, "", "one", "One  two"]
    for _ in range(12):
        base = sentence(rng, 400)
        texts += [base, base.upper(), base + " tail", "head " + base, base.replace("a", "b", 1)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fp string")
    got = {r.id: r for r in simhash.near_duplicate_texts(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fp % 2**64 for i in range(len(texts))] == prints
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert [got[i].component for i in range(len(texts))] == brute_components(len(texts), links)


def test_near_duplicates_of_no_and_repeated_rows(spark):
    schema = "doc_id bigint, text string"
    assert simhash.near_duplicate_texts(spark.createDataFrame([], schema)).count() == 0
    rows = simhash.near_duplicate_texts(spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "a b")], schema)).collect()
    assert [r.component for r in rows] == [5, 5, 5]


# ---- embeddings

def test_vectors_equal_brute_force(spark, monkeypatch):
    """Groups far larger than the window, chains with outer members, and unusable vectors."""
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 16))
    close = np.repeat(centres, [120, 40, 2, 2, 1, 1], axis=0)
    x = np.vstack([close + rng.standard_normal(close.shape) * 0.12, rng.standard_normal((100, 16))])
    vectors = [v.tolist() for v in x.astype(np.float32)]
    vectors += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0], vectors[0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    got = {r.id: r for r in embedding_dedup.near_duplicate_vectors(df, window=16).collect()}
    unit = np.array([*vectors[:len(x)], vectors[0]], np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    ids = [*range(len(x)), len(vectors) - 1]
    near = unit @ unit.T >= 0.9
    assert [got[i].n_links for i in ids] == (near.sum(axis=1) - 1).tolist()
    want = brute_components(len(ids), np.argwhere(near).tolist())
    assert [got[i].component for i in ids] == [ids[c] for c in want]
    assert all(got[i].n_links == 0 and got[i].component == i for i in range(len(x), len(vectors) - 1))


def test_copies_do_not_part_close_vectors(spark):
    rng = np.random.default_rng(3)
    planes = embedding_dedup._hyperplanes(8, 1)

    def key(v, middle=0.0):
        return np.packbits(v / np.linalg.norm(v) @ planes > middle).view(">i8").astype(np.int64)[0]

    while True:  # a vector that stands between two close ones, though far from both
        a, c = rng.standard_normal((2, 8))
        b = a + 0.1 * rng.standard_normal(8)
        middle = np.mean([v / np.linalg.norm(v) for v in (a, b, c)], axis=0) @ planes
        keys = [key(v, middle) for v in (a, b, c)]
        if min(keys[:2]) < keys[2] < max(keys[:2]) and abs(a @ c) < 0.5 * np.linalg.norm(a) * np.linalg.norm(c):
            break
    rows = [(i, v.tolist()) for i, v in enumerate([a, b] + [c] * 20)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {r.id: (r.n_links, r.component) for r in embedding_dedup.near_duplicate_vectors(df, passes=1, window=4).collect()}
    assert got == {0: (1, 0), 1: (1, 0)} | {i: (19, 2) for i in range(2, 22)}


@pytest.mark.parametrize("lean", [0.0, 0.5, 0.7])
@pytest.mark.parametrize("n", [5_000, 100_000])
def test_recall_stays_as_vectors_grow_and_lean_one_way(n, lean):
    """Pairs at cosine 0.9 among vectors whose mean cosine is ``lean``."""
    rng, window = np.random.default_rng(5), 512
    x = rng.standard_normal((n, 32))
    x[:, 0] = 0
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    apart = (0.9 - lean) / (1 - lean)
    side = x[1000:2000] - (x[:1000] * x[1000:2000]).sum(axis=1, keepdims=True) * x[:1000]
    x[1000:2000] = apart * x[:1000] + np.sqrt(1 - apart**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    x *= np.sqrt(1 - lean)
    x[:, 0] = np.sqrt(lean)
    assert (x[:1000] * x[1000:2000]).sum(axis=1) == pytest.approx(0.9)
    mean = x.mean(axis=0)
    passes = embedding_dedup.passes_needed(n, 0.9, window, embedding_dedup.mean_cosine(n, mean))
    planes, found = embedding_dedup._hyperplanes(32, passes), np.zeros(1000, bool)
    for k in range(passes):
        part = planes[:, 64 * k:64 * k + 64]
        place = np.argsort(np.argsort(np.packbits(x @ part > mean @ part, axis=1).view(">i8")[:, 0]))
        found |= np.abs(place[:1000] - place[1000:2000]) <= window
    assert found.mean() > 0.95


def test_means_of_vectors_by_length(spark):
    rows = [(i, [1.0, float(i)]) for i in range(4)] + [(9, [3.0])]
    means = embedding_dedup.mean_vectors(spark.createDataFrame(rows, "id bigint, unit array<double>").repartition(3))
    assert {size: (n, mean.tolist()) for size, (n, mean) in means.items()} == {2: (4, [1.0, 1.5]), 1: (1, [3.0])}


def test_vectors_of_an_empty_table(spark):
    assert embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


# ---- packing

def test_closest_fill_is_the_best_subset():
    rng = random.Random(6)
    for _ in range(200):
        counts = {rng.randint(1, 63): rng.randint(1, 4) for _ in range(rng.randint(1, 6))}
        totals = {0}
        for length, n in counts.items():
            totals = {t + k * length for t in totals for k in range(n + 1) if t + k * length <= 64}
        taken = packing.closest_fill(counts, 64)
        assert sum(length * n for length, n in taken.items()) == max(totals)
        assert all(n <= counts[length] for length, n in taken.items())


@pytest.mark.parametrize("at_once", [packing.TOKENS_AT_ONCE, 500])
def test_every_token_lies_in_one_piece(spark, monkeypatch, at_once):
    monkeypatch.setattr(packing, "TOKENS_AT_ONCE", at_once)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    rng = random.Random(8)
    texts = [None, "", "<|endoftext|>", "é 漢字 \U0001F600"] + [sentence(rng, rng.choice([1, 30, 400])) for _ in range(60)]
    texts += ["ab " * 45] * 40
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, start int")
    rows = packing.pack_documents(docs.repartition(3), path, capacity=128).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.id == i), key=lambda r: r.start)
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(r.tokens for r in pieces), "<u4").tolist() == want
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
    sequences: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 128 and n & n - 1 == 0 for n in sequences.values())


def test_packing_needs_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), "unused", capacity=1000)


# ---- toxicity

def test_chain_on_held_out_texts(spark):
    """Made-up marker words stand for insults; threats occur only in insulting texts."""
    rng = random.Random(10)

    def example(i: int) -> tuple:
        insult, threat = i % 3 == 0, i % 6 == 0
        words = sentence(rng, 60).split() + ["zorgish"] * insult + ["vexatol", "vexation"][i % 2:][:1] * threat
        rng.shuffle(words)
        return i, " ".join(words), int(insult), int(threat)

    schema = "doc_id bigint, text string, insult int, threat int"
    chain = toxicity.fit_chain(spark.createDataFrame([example(i) for i in range(600)], schema), ["insult", "threat"])
    held_out = [example(i) for i in range(1000, 1200)]
    p = np.array([chain.probabilities(chain.active(text)) for _, text, *_ in held_out]) >= 0.5
    assert (p == np.array([row[2:] for row in held_out], bool)).mean() > 0.98


def test_chain_without_labels(spark):
    schema = "doc_id bigint, text string, toxic int"
    for rows in ([], [(1, "a", None)], [(1, None, 0), (2, "", 0)]):
        chain = toxicity.fit_chain(spark.createDataFrame(rows, schema), ["toxic"])
        assert chain.probabilities(chain.active("any text"))[0] < 0.5


# ---- language model

def test_windows_never_reach_into_the_next_text():
    codes = language_model.windows([b"ab", b"", b"c"])
    assert [int(c).to_bytes(5, "big") for c in codes] == [b"\0\0b\0a", b"\0a\0\0b", b"\0\0\0\0c"]


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(0)
    network = language_model.WindowNetwork()
    codes = language_model.windows([b"some text to learn"])
    share = np.full(len(codes), 1 / len(codes))
    slope = network._slope(codes, share)
    for i in rng.choice(np.flatnonzero(np.abs(slope) > 1e-3), 10, replace=False):
        values = []
        for step in (1e-2, -1e-2):
            moved = network.weights.copy()
            moved[i] += step
            values.append(-language_model.WindowNetwork(moved).log_probabilities(codes).mean())
        assert (values[0] - values[1]) / 2e-2 == pytest.approx(slope[i], abs=2e-3)


def test_training_prefers_text_like_the_corpus(spark):
    rng = random.Random(12)
    words = ["the", "lamp", "stands", "near", "window", "and", "shines"]
    corpus = [" ".join(rng.choices(words, k=40)) for _ in range(300)] + [None, ""]
    # so few distinct windows are one small step per round
    network = language_model.train_network(spark.createDataFrame([(t,) for t in corpus], "text string"), rounds=40)
    like, noise = (language_model.windows([t.encode()]) for t in ("near the window", "qxz vvk jjwqp"))
    assert network.log_probabilities(like).mean() > network.log_probabilities(noise).mean() + 1
    empty = language_model.train_network(spark.createDataFrame([], "text string"))
    assert (empty.weights == language_model.WindowNetwork().weights).all()
