"""Shards of nearly equal size that keep equal texts together.

Texts that are equal form one group, and a group is never split. The groups stand in a fixed
order, and shards are runs of that order. A binary search finds the smallest capacity with which
the runs suffice: each try fills shard after shard as far as it goes.

Each try only asks how far a shard reaches, which is the last group that ends within a number of
bytes. The driver holds a summary of at most :data:`SUMMARY` ranges of these ends. Where that
leaves the answer open, one more aggregate looks closer at the few ranges concerned, until the
capacity is exact.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.functions.ranking import running_totals
from leadcast.session import materialize

SHARDS = 24
#: Bytes that a document takes besides its text.
OVERHEAD = 8
#: Ranges that the driver's summary of the group ends has at most, per look.
SUMMARY = 20_000
#: Groups above this part of an even share come first, so that small ones can even out the rest.
LARGE_SHARE = 8


class _Ends:
    """What is known of the positions at which groups end: ranges (first end, last end, number of ends)."""

    def __init__(self, groups: DataFrame, total: int):
        self.groups, self.total, self.ranges = groups, total, []
        self._look([(1, total)])

    def _look(self, spans: list[tuple[int, int]]) -> None:
        """Replace the ranges inside each span by finer ones."""
        width = max(1, -(-sum(hi - lo + 1 for lo, hi in spans) // (SUMMARY - len(spans))))
        end, part = F.col("end"), F.lit(None).cast("string")
        for i, (lo, hi) in enumerate(spans):
            place = F.concat_ws(":", F.lit(i), F.floor((end - lo) / F.lit(width)))
            part = F.when(end.between(lo, hi), place).otherwise(part)
        finer = (self.groups.withColumn("part", part).where("part is not null").groupBy("part")
                 .agg(F.min("end").alias("a"), F.max("end").alias("b"), F.count("*").alias("n")).collect())
        kept = [r for r in self.ranges if not any(lo <= r[0] <= hi for lo, hi in spans)]
        self.ranges = sorted(kept + [(r.a, r.b, r.n) for r in finer])
        self.firsts = [r[0] for r in self.ranges]

    def last_within(self, limit: int, hopeful: bool) -> int:
        """The last end up to ``limit``, or 0. Where it is not known, a bound from below, or from above if hopeful."""
        i = bisect_right(self.firsts, limit) - 1
        if i < 0:
            return 0
        first, last, n = self.ranges[i]
        if limit >= last:
            return last
        return limit if hopeful and n > 2 else first

    def cuts(self, capacity: int, shards: int, hopeful: bool = False) -> list[int]:
        """Where each shard ends if it is filled as far as the capacity goes."""
        out = [0]
        for _ in range(shards):
            out.append(max(out[-1], self.last_within(out[-1] + capacity, hopeful)))
        return out[1:]

    def smallest_capacity(self, shards: int) -> int:
        while True:
            low, high = (self._search(shards, hopeful) for hopeful in (True, False))
            if low == high:
                return low
            # where a shard may end with any capacity between the two
            starts = zip([0, *self.cuts(low, shards)], [0, *self.cuts(high, shards, True)])
            spans: list[tuple[int, int]] = []
            for lo, hi in sorted((a + low, b + high) for a, b in starts):
                i, j = bisect_right(self.firsts, lo) - 1, bisect_right(self.firsts, hi) - 1
                a, b = self.ranges[max(i, 0)][0], self.ranges[j][1]
                if spans and a <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], max(b, spans[-1][1]))
                else:
                    spans.append((a, b))
            self._look(spans)

    def _search(self, shards: int, hopeful: bool) -> int:
        low, high = 0, self.total
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, shards, hopeful)[-1] >= self.total:
                high = middle
            else:
                low = middle + 1
        return low

    def even_cuts(self, capacity: int, shards: int) -> list[int]:
        """Ends near even shares of what is left, within the capacity."""
        out = [0]
        for left in range(shards, 0, -1):
            share = out[-1] + (self.total - out[-1]) // left
            i = max(0, bisect_right(self.firsts, share) - 1)
            known = [e for r in self.ranges[i:i + 2] for e in r[:2] if out[-1] <= e <= out[-1] + capacity]
            out.append(self.total if left == 1 else min(known, key=lambda e: abs(e - share), default=out[-1]))
        return out[1:]


def shard_ends(groups: DataFrame, total: int, shards: int) -> list[int]:
    """Where each shard ends, from groups with their ``end`` in the order: the largest shard is as small as can be."""
    ends = _Ends(groups, total)
    capacity = ends.smallest_capacity(shards)
    even = ends.even_cuts(capacity, shards)
    largest = max(b - a for a, b in zip([0, *even], even))
    return even if largest <= capacity else ends.cuts(capacity, shards)


def text_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def shard_texts(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row: its shard from 0, and its place there without gaps.

    Shards are nearly equal in bytes: no way to cut the ordered groups gives a smaller largest
    shard. Equal texts share a shard, however many there are; null counts as an empty text.
    A text larger than an even share gets a shard of its own, and the others share the rest.
    With fewer groups than shards, some shards stay empty. Rows with a null or repeated id each
    get a slot. Other columns are ignored. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(F.col(id_col).alias("id"), text_size(text).alias("size"),
                                   F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                                   F.xxhash64(text).alias("hash"), F.xxhash64(F.lit(1), text).alias("hash2")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    if not total:
        return rows.select("id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    groups = rows.groupBy("hash", "hash2").agg(F.sum("size").alias("size"), F.min("id").alias("first"))
    large = F.when(F.col("size") > total // (shards * LARGE_SHARE), F.col("size")).otherwise(F.lit(0))
    order = [F.col("large").desc(), F.col("first"), F.col("hash"), F.col("hash2")]
    placed = running_totals(groups.withColumn("large", large), [], order, ["size"])
    placed = materialize(placed.select("hash", "hash2", F.col("cum_size").alias("end")))
    cuts = F.array(*[F.lit(c).cast("long") for c in shard_ends(placed, total, shards)])
    shard = F.size(F.filter(cuts, lambda c: c < F.col("end")))
    sharded = rows.join(placed.select("hash", "hash2", shard.alias("shard")), ["hash", "hash2"])
    numbered = running_totals(sharded.withColumn("row", F.lit(1)), ["shard"],
                              [F.col("id"), F.col("hash"), F.col("hash2")], ["row"])
    return numbered.select("id", "size", "text_crc32", "shard", (F.col("cum_row") - 1).alias("slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shard_texts(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
