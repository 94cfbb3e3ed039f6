"""Sharding against a search over all contiguous cuts. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from leadcast.llm import sharding


def smallest_largest_run(sizes: tuple[int, ...], shards: int) -> int:
    """By trying every first cut."""

    @lru_cache(None)
    def best(start: int, left: int) -> int:
        if left == 1:
            return sum(sizes[start:])
        return min(max(sum(sizes[start:cut]), best(cut, left - 1)) for cut in range(start, len(sizes) + 1))

    return best(0, shards)


@pytest.mark.parametrize("summary", [sharding.SUMMARY, 40])
def test_capacity_is_the_smallest(spark, monkeypatch, summary):
    """Also with a summary so coarse that it must be refined."""
    monkeypatch.setattr(sharding, "SUMMARY", summary)
    rng = random.Random(summary)
    for shards, largest in ((5, 9), (4, 300), (3, 2000)):
        sizes = tuple(rng.randint(1, largest) for _ in range(120))
        ends = [(sum(sizes[:i + 1]),) for i in range(len(sizes))]
        cuts = sharding.shard_ends(spark.createDataFrame(ends, "end bigint").cache(), sum(sizes), shards)
        assert cuts[-1] == sum(sizes) and set(cuts) <= {0} | {e for e, in ends}
        assert max(b - a for a, b in zip([0, *cuts], cuts)) == smallest_largest_run(sizes, shards)


def test_shards_of_odd_rows(spark):
    rng = random.Random(3)
    texts = ["é" * rng.randint(0, 60) + str(i) for i in range(400)] + ["copy " * 30] * 90 + [None, "", "x" * 5000]
    rows = [(i if i % 50 else None, t, "taken", 7) for i, t in enumerate(texts)]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string, size int").repartition(5)
    got = sharding.shard_texts(docs, 8).collect()
    assert len(got) == len(rows)
    want = sorted((r[0] if r[0] is not None else -1, len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert sorted((r.id if r.id is not None else -1, r.size, r.text_crc32) for r in got) == want
    shard_of: dict[int, set] = {}
    for r in got:
        shard_of.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(s) == 1 for s in shard_of.values())
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(8)]
    for s in range(8):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    copies = 90 * 158
    assert max(sizes) == copies  # the copies fill one shard, and the others share the rest evenly
    rest = sorted(sizes)[:-1]
    assert rest[-1] - rest[0] <= 5008 and min(rest) > 0


def test_few_or_no_texts(spark):
    schema = "doc_id bigint, text string"
    assert sharding.shard_texts(spark.createDataFrame([], schema)).count() == 0
    got = sharding.shard_texts(spark.createDataFrame([(1, "a"), (2, "bb"), (3, "a")], schema), 6)
    assert got.groupBy("shard").agg(F.collect_set("id").alias("ids")).count() == 2
