"""Near-duplicate texts by SimHash fingerprints, joined with themselves through a binary trie.

A fingerprint has 64 bits; each is the majority of that bit in the hashes of the text's
shingles. Texts link if their fingerprints differ in a few bits at most. Equal fingerprints
are one trie leaf, so copies never form pairs.

Sorted fingerprints are a binary trie: a node is a run that shares its leading bits. The join
walks pairs of nodes down from the root, adds up the bits in which they differ and drops a
pair as soon as there are too many. To share this work among tasks, the bits are cut into
``max_bits + 3`` blocks. Two fingerprints within ``max_bits`` agree on at least three blocks,
so one small trie for each choice of three blocks and their values finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.llm.batches import bounded_batches
from leadcast.llm.components import connected_components, spanning_links
from leadcast.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

#: Fingerprints of one trie that a task joins at once. Larger tries are cut into parts, and
#: each pair of parts is joined.
TRIE_PART = 1024
#: Bound on the pairs that one step of the walk may hold.
PAIRS_AT_ONCE = 2_000_000


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text; a text without words (or null) has fingerprint 0.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text shorter
    than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:n].tolist(), ends[-n:].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(n, 64)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint (signed 64-bit integer) of a text column."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return simhash(text)


def trie_links(prints: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints. ``prints`` (unsigned) are sorted within each group.

    Returns enough links to connect all that belong together, not every pair: where two
    nodes are so close that all below them links, each member links to the first.
    """
    edges = np.flatnonzero(np.diff(group)) + 1
    low, high = np.concatenate([[0], edges]), np.concatenate([edges, [len(group)]])
    wide = high - low > 1
    # pairs of nodes: runs [a, b) and [c, d), and the bits in which they differ so far
    a, b = low[wide], high[wide]
    c, d, off = a, b, np.zeros(len(a), np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for bit in range(63, -1, -1):
        near = off + bit + 1 <= max_bits
        for lo, hi in ((a[near], b[near]), (c[near], d[near])):
            size = hi - lo
            member = np.repeat(lo - np.cumsum(size) + size, size) + np.arange(size.sum())
            found.append((member, np.repeat(a[near], size)))
        a, b, c, d, off = (x[~near] for x in (a, b, c, d, off))
        if not len(a):
            break
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)])
        m, n = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])  # where the ones begin
        other = a != c  # a node met with itself needs one of the two mixed pairs
        parts = [(a, m, c, n, off), (m, b, n, d, off), (a, m, n, d, off + 1),
                 tuple(x[other] for x in (m, b, c, n, off + 1))]
        a, b, c, d, off = (np.concatenate(x) for x in zip(*parts))
        keep = (b > a) & (d > c) & (off <= max_bits) & ((a != c) | (b - a > 1))
        a, b, c, d, off = (x[keep] for x in (a, b, c, d, off))
    else:
        found.append((a, c))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _join_tries(max_bits: int):
    """Task that joins tries streamed in order, each with itself; a trie may span batches."""

    def links(tries: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        group = np.cumsum(np.concatenate([[0], (np.diff(tries, axis=1) != 0).any(axis=0)]))
        size = np.bincount(group)
        shared = size[group] > 1
        prints, group = prints[shared], group[shared]
        if not len(prints):
            return
        work = np.cumsum(np.where(size > 1, size, 0).astype(np.int64) ** 2)
        step = (work // PAIRS_AT_ONCE)[group]
        for part in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(step)) + 1):
            order = np.lexsort((prints[part].view(np.uint64), group[part]))
            own = prints[part][order]
            a, b = spanning_links(len(own), *trie_links(own.view(np.uint64), group[part][order], max_bits))
            differ = own[a] != own[b]
            yield pa.RecordBatch.from_arrays([pa.array(own[a][differ]), pa.array(own[b][differ])], ["a", "b"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((4, 0), np.int64)
        for batch in batches:
            rows = np.stack([np.asarray(batch.column(i)) for i in range(4)])
            rows = np.concatenate([kept, rows], axis=1)
            if not rows.shape[1]:
                continue
            last = np.flatnonzero((rows[:3] != rows[:3, -1:]).any(axis=0))
            cut = last[-1] + 1 if len(last) else 0
            kept = rows[:, cut:]
            if cut:
                yield from links(rows[:3, :cut], np.ascontiguousarray(rows[3, :cut]))
        if kept.shape[1]:
            yield from links(kept[:3], np.ascontiguousarray(kept[3]))

    return task


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one distinct, non-null column, ``fp``.
    """
    blocks = max_bits + 3
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << bounds[i + 1]) - (1 << bounds[i]) for i in chosen) for chosen in combinations(range(blocks), 3)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    tries = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias(
        "choice", "value"))
    tries = tries.select(F.col("choice").cast("long").alias("choice"), "value", "fp")
    large = (tries.groupBy("choice", "value").count().where(F.col("count") > TRIE_PART)
             .withColumn("parts", F.ceil(F.col("count") / TRIE_PART)).drop("count"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), parts)
    others = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.least(i, own) * parts + F.greatest(i, own))
    pairs = F.when(parts == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(others, lambda p: p != own * parts + own))
    cut = tries.join(large, ["choice", "value"], "left").select("choice", "value", F.explode(pairs).alias("pair"), "fp")
    ordered = cut.repartition("choice", "value", "pair").sortWithinPartitions("choice", "value", "pair")
    return ordered.mapInArrow(_join_tries(max_bits), "a bigint, b bigint")


def near_duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fp, component) of every row: the text's fingerprint and the smallest id it is linked with.

    Links are transitive. Other columns of ``docs`` are ignored. Rows with a repeated id each
    get a row. A row whose id is null gets the component of its group, null if no member has an id.
    """
    bounded_batches(docs.sparkSession)
    prints = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    classes = materialize(prints.groupBy("fp").agg(F.min("id").alias("first")))
    linked = materialize(connected_components(fingerprint_links(classes.select("fp"), max_bits)))
    # components are named by a fingerprint; rename them by the smallest id inside
    members = linked.select(F.col("id").alias("fp"), "component").join(classes, "fp")
    names = members.groupBy("component").agg(F.min("first").alias("smallest"))
    renamed = members.join(names, "component").select("fp", "smallest")
    named = classes.join(renamed, "fp", "left").select("fp", F.coalesce("smallest", "first").alias("component"))
    return prints.join(named, "fp").select("id", "fp", "component")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_texts(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
