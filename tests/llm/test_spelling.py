"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from leadcast.llm import spelling


def edits(word: str, alphabet: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
            | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def plain_variants(texts: list[str | None]) -> dict[str, tuple]:
    counts = Counter(w for t in texts for w in re.findall(spelling.LETTERS, re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    alphabet, rows = "".join(set("".join(counts))), {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in edits(word, alphabet) if w in counts)
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[word] = [form, word, n, len(near), counts[form] if form else None]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {w: tuple(r) for w, r in rows.items()}


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 60])
def test_variants_equal_all_pairs(spark, cell_words):
    """Also with cells so small that the tree is cut over several levels."""
    rng = random.Random(7)
    stems = ["".join(rng.choices("abcé", k=rng.randint(4, 8))) for _ in range(150)]
    texts: list[str | None] = [None, "", "12 !?", "ÀÉ " * 3 + "ÀÉÎÕÜ àéîõü " * 4, "aaaaaaaaaa " * 5 + "aaaaaaaaa " * 3]
    for _ in range(400):
        words = [rng.choice(stems[:1 + int(150 * rng.random() ** 2)]) for _ in range(40)]
        for i in range(0, 40, 9):
            at = rng.randrange(len(words[i]))
            words[i] = words[i][:at] + rng.choice(["", "b", "bc"]) + words[i][at + 1:]
        texts.append(rng.choice([" ", ", ", "-1-"]).join(w.upper() if rng.random() < 0.1 else w for w in words))
    texts += ["x" * 300 + " long " * 20_000] * 3
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(rows, cell_words=cell_words).collect()}
    assert got == plain_variants(texts)


def test_tree_finds_every_near_word():
    rng = np.random.default_rng(2)
    short, long = rng.integers(97, 100, (6, 500), np.uint8), rng.integers(97, 100, (7, 700), np.uint8)
    for asked, stored, longer in ((short, short, False), (short, long, True)):
        found = {(int(a), int(b)) for x, y in spelling.near_pairs(stored, asked, longer) for a, b in zip(x, y)}
        words = [bytes(w).decode() for w in stored.T]
        want = {(i, j) for i, w in enumerate(bytes(w).decode() for w in asked.T)
                for near in [edits(w, "abc")] for j, other in enumerate(words) if other in near}
        assert found == want


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
