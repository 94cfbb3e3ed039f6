"""Near-duplicate vectors by sorted projection passes.

In each pass, every vector gets a key of random-hyperplane bits. Close vectors share most bits,
so in key order they tend to stand close together, and each vector is compared with a bounded
window of neighbours. A pass misses pairs that an early bit separates; other passes use other
hyperplanes. Verified pairs of all passes are united into groups.

The more vectors there are, the more bits two of them must share to stand in one window. So the
number of passes grows with the number of vectors, and the share of pairs found stays the same.
Vectors of one model often lean one way, so that even unrelated ones share many bits. Keys are
therefore taken from the vectors less their mean, and the passes grow with the lean too.
Equal vectors take one place in the order, so that many copies do not part their neighbours.

Passes send vectors in half precision. Pairs too close to the threshold to tell are then compared
in full, unless clearer links connect them already.

Windows connect a large group without comparing all its members. Its links are then counted
exactly: vectors within half the allowed angle of one member all link with each other, so only
the few that lie further out are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.functions.ranking import running_totals
from leadcast.llm.batches import list_array
from leadcast.llm.components import connected_components, spanning_links
from leadcast.session import materialize

THRESHOLD = 0.9
#: Share of pairs right at the threshold that some pass brings together, among vectors that are spread out evenly.
RECALL = 0.99
#: Passes at least, however few vectors there are.
MIN_PASSES = 12
#: Neighbours in key order that each vector is compared with, per pass. At most BLOCK.
WINDOW = 512
#: Cosine at the threshold, less the mean, is taken for no lower than this. Where vectors lean so far that it is,
#: nearly all of them link, and chains of links replace the pairs that no window holds.
LEAST_CENTRED = 0.5
#: More than half precision can change a cosine.
HALF_ERROR = 0.0015
#: Vectors that one task compares at once.
BLOCK = 2048
SEED = 7


def passes_needed(vectors: int, threshold: float, window: int, lean: float = 0.0) -> int:
    """Passes that find :data:`RECALL` of the pairs at the threshold.

    ``lean`` is the mean cosine of two vectors. Without their mean, pairs at the threshold have a
    lower cosine. A window spans the vectors that share their first log2(vectors / window) bits,
    and a hyperplane separates two vectors with a probability of their angle over pi.
    """
    centred = max(LEAST_CENTRED, (threshold - lean) / (1 - lean) if lean < threshold else 0.0)
    bits = max(0.0, np.log2(max(vectors, 1) / window))
    together = (1 - np.arccos(centred) / np.pi) ** bits
    return MIN_PASSES if together >= RECALL else max(MIN_PASSES, int(np.ceil(np.log(1 - RECALL) / np.log1p(-together))))


def mean_vectors(units: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Number and mean of the vectors in the column ``unit``, for each length of vector."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            sizes = np.asarray(batch.column(0).value_lengths())
            for size in np.unique(sizes):
                x = _matrix(pa.chunked_array([batch.column(0).filter(pa.array(sizes == size))]))
                n, total = totals.get(int(size), (0, 0.0))
                totals[int(size)] = n + len(x), total + x.sum(axis=0)
        yield pa.RecordBatch.from_pylist(
            [{"size": size, "n": n, "total": total.tolist()} for size, (n, total) in totals.items()],
            pa.schema([("size", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.float64()))]))

    parts = units.select("unit").mapInArrow(sums, "size int, n bigint, total array<double>")
    found = (parts.select("size", "n", F.posexplode("total").alias("i", "x")).groupBy("size", "i")
             .agg(F.sum("n").alias("n"), F.sum("x").alias("x")).orderBy("size", "i").collect())
    return {size: (found_n, np.array([r["x"] for r in found if r["size"] == size]) / found_n)
            for size, found_n in {r["size"]: r["n"] for r in found}.items()}


def mean_cosine(n: int, mean: np.ndarray) -> float:
    """Mean cosine of two different ones among ``n`` vectors with this mean; at least 0."""
    return max(0.0, float(n * (mean @ mean) - 1) / (n - 1)) if n > 1 else 0.0


@lru_cache(maxsize=8)
def _hyperplanes(dimensions: int, passes: int) -> np.ndarray:
    return np.random.default_rng([SEED, dimensions]).standard_normal((dimensions, passes * 64))


def unit_vector(vector: Column) -> Column:
    """The vector at length 1, in double precision; null if it is null, zero or not finite everywhere."""

    @F.arrow_udf("array<double>")
    def normalise(vectors: pa.Array) -> pa.Array:
        out = []
        for v in vectors:
            x = np.array(v.as_py() or [], np.float64)  # null components become NaN
            peak = np.abs(x).max(initial=0.0)
            usable = peak > 0 and np.isfinite(peak)
            x = x / peak if usable else x
            out.append(x / np.sqrt(x @ x) if usable else None)
        return pa.array(out, pa.list_(pa.float64()))

    return normalise(vector)


def projection_keys(unit: Column, passes: int, means: dict[int, tuple[int, np.ndarray]]) -> Column:
    """One 64-bit key per pass, whose order as a signed integer is the order of its bits."""
    middles = {size: mean @ _hyperplanes(size, passes) for size, (_, mean) in means.items()}

    @F.arrow_udf("array<bigint>")
    def project(units: pa.Array) -> pa.Array:
        keys = []
        for u in units:
            x = np.asarray(u.values)
            bits = x @ _hyperplanes(len(x), passes) > middles[len(x)]
            keys.append(np.packbits(bits).view(">i8").astype(np.int64))
        return list_array(keys, pa.int64())

    return project(unit)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return np.asarray(flat.flatten()).reshape(len(flat), -1)


def half_precision(unit: Column) -> Column:
    """The vector as bytes of 16-bit numbers."""

    @F.arrow_udf("binary")
    def halve(units: pa.Array) -> pa.Array:
        return pa.array([np.asarray(u.values).astype("<f2").tobytes() for u in units], pa.binary())

    return halve(unit)


def _compare_windows(threshold: float, window: int):
    """Links of one block of neighbours: each row with the ``window`` rows after it.

    Pairs that half precision cannot tell are marked as not ``sure``, if no sure links connect them.
    """

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        ids = np.asarray(block["id"])
        x = np.frombuffer(b"".join(block["half"].to_pylist()), "<f2").astype(np.float32).reshape(len(ids), -1)
        found = []
        for at in range(0, len(x), 256):
            cosine = x[at:at + 256] @ x[at:at + 256 + window].T
            a, b = np.nonzero(cosine >= threshold - HALF_ERROR)
            ahead = (b > a) & (b - a <= window)
            a, b = a[ahead], b[ahead]
            found.append((a + at, b + at, cosine[a, b] >= threshold + HALF_ERROR))
        a, b, sure = (np.concatenate(f) for f in zip(*found))
        members, roots = spanning_links(len(x), a[sure], b[sure])
        root = np.arange(len(x))
        root[members] = roots
        a, b = a[~sure], b[~sure]
        open_ = root[a] != root[b]
        return pa.table({"a": ids[np.concatenate([members, a[open_]])], "b": ids[np.concatenate([roots, b[open_]])],
                         "sure": np.arange(len(members) + open_.sum()) < len(members)})

    return compare


def _cosine(x: str, y: str) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda total, c: total + c)


def window_links(units: DataFrame, threshold: float, passes: int | None, window: int) -> DataFrame:
    """Links (a, b) between vectors (id, unit) that stand close together in some pass."""
    means = mean_vectors(units)
    passes = passes or max((passes_needed(n, threshold, window, mean_cosine(n, mean)) for n, mean in means.values()),
                           default=MIN_PASSES)
    keyed = units.select("id", F.size("unit").alias("dimensions"), F.posexplode(
        projection_keys(F.col("unit"), passes, means)).alias("pass", "key"))
    ordered = running_totals(keyed.withColumn("row", F.lit(1)), ["pass", "dimensions"], [F.col("key"), F.col("id")],
                             ["row"]).withColumn("position", F.col("cum_row") - 1)
    # the first rows of a block are also the last neighbours of the block before
    own = F.floor(F.col("position") / BLOCK)
    blocks = F.when((F.col("position") % BLOCK < window) & (own > 0), F.array(own, own - 1)).otherwise(F.array(own))
    placed = ordered.select("pass", "dimensions", F.explode(blocks).alias("block"), "position", "id")
    found = materialize(placed.join(units.select("id", half_precision(F.col("unit")).alias("half")), "id")
                        .groupBy("pass", "dimensions", "block")
                        .applyInArrow(_compare_windows(threshold, window), "a bigint, b bigint, sure boolean"))
    open_ = found.where("not sure").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    compared = (open_.join(units.select(F.col("id").alias("a"), F.col("unit").alias("x")), "a")
                .join(units.select(F.col("id").alias("b"), F.col("unit").alias("y")), "b").where(_cosine("x", "y") >= threshold))
    return found.where("sure").select("a", "b").union(compared.select("a", "b"))


def _count_links(threshold: float):
    """Links between the outer members in one part of a group and all members in another."""

    def count(part: pa.Table) -> pa.Table:
        x, ids = _matrix(part["unit"]), np.asarray(part["id"])
        outer, asked, inner = (np.asarray(part[c]) for c in ("outer", "asked", "inner"))
        rows, others = np.flatnonzero(asked), np.flatnonzero(inner)
        linked = (x[rows] @ x[others].T >= threshold) & (ids[rows][:, None] != ids[others])
        core = ~outer[others]
        return pa.table({"id": np.concatenate([ids[rows], ids[others][core]]),
                         "n": np.concatenate([linked.sum(axis=1), linked.sum(axis=0)[core]]).astype(np.int64)})

    return count


def group_link_counts(units: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(id, n_links): the exact number of links of each member of the groups (id, component)."""
    members = groups.join(units, "id")
    centres = members.where("id = component").select("component", F.col("unit").alias("centre"))
    # two vectors within half the angle of a third are within the whole angle of each other
    half_angle = float(np.sqrt((1 + threshold) / 2)) + 1e-9
    members = materialize(members.join(centres, "component").select(
        "component", "id", "unit", (_cosine("unit", "centre") < half_angle).alias("outer")))
    sizes = members.groupBy("component").agg(
        F.count("*").alias("size"), F.sum(F.col("outer").cast("long")).alias("n_outer"))
    core = (members.where("not outer").select("component", "id").join(sizes, "component")
            .select("id", (F.col("size") - F.col("n_outer") - 1).alias("n")))

    mixed = members.join(sizes.where("n_outer > 0"), "component").withColumns({
        "row_parts": F.ceil(F.col("n_outer") / BLOCK), "parts": F.ceil(F.col("size") / BLOCK)})
    place = F.xxhash64("id")
    asked = mixed.where("outer").select("component", F.pmod(place, "row_parts").alias("row_part"), F.explode(
        F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "unit", "outer",
        F.lit(True).alias("asked"), F.lit(False).alias("inner"))
    inner = mixed.select("component", F.explode(F.sequence(F.lit(0), F.col("row_parts") - 1)).alias("row_part"),
                         F.pmod(place, "parts").alias("part"), "id", "unit", "outer",
                         F.lit(False).alias("asked"), F.lit(True).alias("inner"))
    compared = (asked.union(inner).groupBy("component", "row_part", "part")
                .applyInArrow(_count_links(threshold), "id bigint, n bigint"))
    return core.union(compared).groupBy("id").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = THRESHOLD, passes: int | None = None, window: int = WINDOW) -> DataFrame:
    """(id, n_links, component) per distinct id: linked vectors, and the smallest id reachable by links.

    No pair below ``threshold`` links. A pair above it is missed only if it shares no window in
    any pass and no chain of links connects it. Unless ``passes`` is given, it follows from the
    number of distinct vectors and from how far they lean one way, see :func:`passes_needed`.
    Vectors that are null, zero, or hold null or non-finite components link with nothing, and
    vectors of different lengths never link. Of rows that repeat an id, the one with the
    smallest vector counts. A null id gets a row without links. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    units = materialize(rows.groupBy("id").agg(F.min("vector").alias("vector")).select(
        "id", unit_vector(F.col("vector")).alias("unit")))
    usable = units.where("id is not null and unit is not null")
    # 128 bits of hash stand for the vector, so that copies are matched without sending vectors again
    value = [F.xxhash64("unit").alias("hash"), F.xxhash64(F.lit(SEED), "unit").alias("hash2")]
    distinct = materialize(usable.groupBy(*value).agg(F.min(F.struct("id", "unit")).alias("first"), F.count("*").alias(
        "copies")).select("hash", "hash2", "copies", "first.*"))
    linked = connected_components(window_links(distinct.select("id", "unit"), threshold, passes, window))
    grouped = (distinct.join(linked, "id", "left").where("component is not null or copies > 1")
               .select("hash", "hash2", F.coalesce("component", "id").alias("component")))
    groups = materialize(usable.select("id", *value).join(grouped, ["hash", "hash2"]).select("id", "component"))
    counts = group_link_counts(usable, groups, threshold)
    return (units.select("id").join(groups, "id", "left").join(counts, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component")))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, whatever its label."""
    found = near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
