"""The trie of conversation prefixes: which conversations begin alike, and what sharing them saves.

Conversations are cut into blocks of a few turns. Conversations whose blocks so far are equal are
grouped by the digests of whole blocks, so a long shared beginning is followed in few steps.
Only where the next blocks of a group differ are its turns compared one by one.

The digest of a prefix is the sum of the hashes of its turns, each hashed with its place. Such
sums come from running totals, so a conversation of any length is spread over many tasks.

Each node of the trie belongs to its smallest conversation. The nodes of one conversation form a
path, and paths hang on each other. Totals over subtrees add up whole paths first, doubling the
steps between them each round, and then run along each path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast.functions.ranking import running_totals
from leadcast.session import materialize

BLOCK_TURNS = 4
#: Conversation ids that are joined into one string at once.
IDS_AT_ONCE = 10_000
#: A node: its number of turns, and the two halves of its digest.
NODE = ["depth", "key1", "key2"]
NUMBER = "decimal(38,0)"


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their ``place`` in the conversation, from 1.

    A null turn number comes first. Turns with the same number are ordered by a hash of what
    they say. A null role or text becomes empty. Turns without a conversation id are left out.
    """
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("row"))
    numbered = running_totals(said.withColumn("said", F.xxhash64("role", "text")), ["conv_id"],
                              [F.col("turn").asc_nulls_first(), F.col("said")], ["row"])
    return numbered.select("conv_id", F.col("cum_row").alias("place"), "role", "text")


def _sum_to(turns: Column, i: Column, key: str, before: str) -> Column:
    """The digest of the prefix that ends with turn ``i`` of a block."""
    return F.aggregate(F.slice(turns, F.lit(1), i + 1), F.col(before).cast(NUMBER),
                       lambda total, t: (total + t[key]).cast(NUMBER))


def _prefixes(blocks: DataFrame) -> DataFrame:
    """One row per turn of each block: its node, its parent's digest, and the text's length."""
    def node(t: Column, i: Column) -> Column:
        k1, k2 = _sum_to(F.col("turns"), i, "hash1", "before1"), _sum_to(F.col("turns"), i, "hash2", "before2")
        return F.struct(t["place"].alias("depth"), k1.alias("key1"), k2.alias("key2"), t["length"].alias("length"),
                        (k1 - t["hash1"]).cast(NUMBER).alias("parent1"), (k2 - t["hash2"]).cast(NUMBER).alias("parent2"))

    return blocks.select("n_convs", "conv_id", F.explode(F.transform("turns", node)).alias("t")).select(
        "t.*", "n_convs", "conv_id")


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """Every node below the root: its digest, its parent's, its members' number and smallest id."""
    alike = materialize(blocks.groupBy("block", "before1", "before2", "sum1", "sum2").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("turns").alias("turns")))
    group = ["block", "before1", "before2"]
    parted = alike.groupBy(*group).agg((F.count("*") > 1).alias("parted"))
    alike = alike.join(parted, group)
    refined = _prefixes(alike.where("parted")).groupBy(*NODE, "parent1", "parent2", "length").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return refined.unionByName(_prefixes(alike.where("not parted")))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with the same node become one row, with the ids joined by commas."""
    for batch in batches:
        nodes, ids = list(zip(*(batch.column(c).to_pylist() for c in range(3)))), batch.column(3).to_pylist()
        edges = [i for i in range(len(ids)) if i % IDS_AT_ONCE == 0 or nodes[i] != nodes[i - 1]] + [len(ids)]
        runs = [(*nodes[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(edges, edges[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*runs), [
            pa.int64(), pa.decimal128(38), pa.decimal128(38), pa.int64(), pa.string()])] if runs else [
            pa.array([], k) for k in (pa.int64(), pa.decimal128(38), pa.decimal128(38), pa.int64(), pa.string())],
            [*NODE, "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, fed piece by piece."""
    node, digest = None, None

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(
            [*node, digest.hexdigest()], [pa.int64(), pa.decimal128(38), pa.decimal128(38), pa.string()])], [*NODE, "ends_sha256"])

    for batch in batches:
        for *here, ids in zip(*(batch.column(c).to_pylist() for c in (0, 1, 2, 4))):
            if here != node:
                if node:
                    yield out()
                node, digest = here, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if node:
        yield out()


def ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order and joined by commas.

    The ids of one node are sorted and joined by many tasks. One task then reads the joined
    pieces in order, holding one piece at a time.
    """
    schema = f"depth bigint, key1 {NUMBER}, key2 {NUMBER}"
    pieces = (ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").select(*NODE, "conv_id")
              .mapInArrow(_joined_ids, f"{schema}, first bigint, ids string"))
    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(_hashed_ids, f"{schema}, ends_sha256 string"))


def _path_totals(paths: DataFrame) -> DataFrame:
    """Sums over each path (conv_id, up, leaves, saved) and all that hang on it, directly or not."""
    while True:
        paths = materialize(paths)
        hanging = paths.where("up is not null")
        if hanging.isEmpty():
            return paths.drop("up")
        added = hanging.groupBy(F.col("up").alias("conv_id")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = paths.select(F.col("conv_id").alias("up"), F.col("up").alias("next"))
        paths = (paths.join(added, "conv_id", "left").join(further, "up", "left").select(
            "conv_id", F.col("next").alias("up"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct prefix of the conversations (conv_id, turn, role, text), from the empty one.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns and
    ``parent_conv_id`` the parent's ``conv_id``. ``n_convs``, ``n_children`` and ``n_leaves`` count
    conversations, next nodes and childless nodes below. ``saved_chars`` adds up, over the node and
    all below, the length of the last text for each conversation but one. ``ends_sha256`` is the
    hash of the ids of the conversations that end here.

    ``conversations`` may name further conversations (conv_id) that have no turns. For order, null
    values and missing ids, see :func:`number_turns`. Repeated rows are turns of their own, very
    long texts count by their hash, and other columns are ignored. Without conversations the
    result is empty.
    """
    hashes = [F.xxhash64(F.lit(i), "place", "role", "text").cast(NUMBER).alias(f"hash{i}") for i in (1, 2)]
    turn = F.struct("place", F.length("text").alias("length"), *hashes)
    grouped = number_turns(turns).select("conv_id", F.floor((F.col("place") - 1) / block_turns).alias("block"),
                                         turn.alias("turn")).groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), *[F.sum(f"turn.hash{i}").cast(NUMBER).alias(f"sum{i}") for i in (1, 2)])
    summed = running_totals(grouped, ["conv_id"], [F.col("block")], ["sum1", "sum2"])
    blocks = materialize(summed.select("*", *[(F.col(f"cum_sum{i}") - F.col(f"sum{i}")).cast(NUMBER).alias(f"before{i}") for i in (1, 2)]))

    last = blocks.groupBy("conv_id").agg(F.max(F.struct(
        "block", F.element_at("turns", -1)["place"].alias("depth"), F.col("cum_sum1").cast(NUMBER).alias("key1"),
        F.col("cum_sum2").cast(NUMBER).alias("key2"))).alias("end")).select("conv_id", *[f"end.{c}" for c in NODE])
    zero = [F.lit(0).cast("long").alias("depth"), F.lit(0).cast(NUMBER).alias("key1"), F.lit(0).cast(NUMBER).alias("key2")]
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        last = last.union(silent.join(last, "conv_id", "left_anti").select("conv_id", *zero))
    ends = materialize(last)

    none = F.lit(None).cast(NUMBER)
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        *zero, F.lit(0).alias("length"), none.alias("parent1"), none.alias("parent2"), "n_convs", "conv_id")
    nodes = materialize(trie_nodes(blocks).unionByName(root))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent1"), F.col("key2").alias("parent2"),
                           F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent1").alias("key1"),
                                                F.col("parent2").alias("key2")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(parents, ["depth", "parent1", "parent2"], "left").join(children, NODE, "left").select(
        *NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("length")).cast("long").alias("saved")))

    tops = nodes.where("parent_conv_id != conv_id").select("conv_id", F.col("parent_conv_id").alias("up"), "depth")
    own = nodes.groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    totals = _path_totals(own.join(tops.drop("depth"), "conv_id", "left").select("conv_id", "up", "leaves", "saved"))
    hanging = tops.join(totals, "conv_id").groupBy(F.col("up").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    here = nodes.join(hanging, ["conv_id", "depth"], "left").withColumns({
        c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("leaves", "saved")}).drop("more_leaves", "more_saved")
    below = running_totals(here, ["conv_id"], [F.col("depth").desc()], ["leaves", "saved"])
    return below.join(ends_digest(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("cum_leaves").alias("n_leaves"),
        F.col("cum_saved").alias("saved_chars"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
