"""The conversation trie against a plain one in memory. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from leadcast.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth int"


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(path))))
        rows.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block", [1, 3, 4])
def test_trie_equals_plain_one(spark, block):
    rng = random.Random(block)
    talks: dict[int, list[tuple[str, str]]] = {}
    for conv in rng.sample(range(10_000), 120):
        old = rng.choice([*talks.values(), []])
        start = old[:rng.randint(0, len(old))]
        talks[conv] = start + [(rng.choice(["user", "bot"]), rng.choice("ab") * rng.randint(0, 2)) for _ in range(rng.randint(0, 5))]
    for i in range(12):  # each hangs on the one before
        talks[20_000 - i] = [("user", "chain")] * i + [("bot", str(i))]
    talks[5] = [("user", "long")] * 60
    rows = [(c, t, role or None, text or None, 1) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", 1))
    rng.shuffle(rows)
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3),
                            spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id bigint"), block).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_trie(talks)


def test_order_of_turns_and_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, "user", "a", 0), (1, 7, "bot", "b", 0), (1, -2, "bot", "c", 0), (2, 0, "user", "a", 0), (2, 1, "bot", "c", 0)]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == plain_trie({1: [("user", "a"), ("bot", "c"), ("bot", "b")], 2: [("user", "a"), ("bot", "c")]})
    copies = [(c, 1, "user", "same", 0) for c in (3, 4, 4)]
    got = conversation_trie(spark.createDataFrame(copies, SCHEMA)).collect()
    assert {tuple(r) for r in got} == plain_trie({3: [("user", "same")], 4: [("user", "same")] * 2})
