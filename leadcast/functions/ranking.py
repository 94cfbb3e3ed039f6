"""Running totals and ranks that never put a whole group, or the whole table, in one task.

A window ``partitionBy(group).orderBy(score)`` sends every row of a group to one task,
and an unpartitioned window sends the whole table to one.  Here rows are instead
range-partitioned on (group, order) so a large group spans many partitions; each
partition's per-group totals (at most partitions + groups rows) give the offsets,
and the window then runs within (partition, group) only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadcast.session import materialize


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; the key columns appear once."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    other = [c for c in right.columns if c not in keys]
    return l.join(r, cond, how).select("_l.*", *[F.col(f"_r.{c}") for c in other])


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[Column], value_cols: list[str],
                   num_partitions: int | None = None, prefix: str = "cum_", materialize_input: bool = True) -> DataFrame:
    """Add ``prefix + v`` = sum of ``v`` over rows of the same group ordered at or before this row.

    ``order_cols`` are sort orders (e.g. ``F.col("score").desc()``) that must be unique
    within a group for the totals to be well defined; aggregate to distinct keys first.

    Range boundaries come from sampling, so two executions of the same exchange may cut
    the key range differently.  The partition id is therefore written into the rows and
    checkpointed once; totals, offsets and the within-partition sums all read that one
    assignment, however often the result is recomputed.  The input is also materialised
    first (it is read by the sampling job and the shuffle) unless the caller already did.
    """
    spark = df.sparkSession
    if materialize_input:
        df = materialize(df)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in group_cols], *order_cols)
    tagged = materialize(ranged.withColumn("_pid", F.spark_partition_id()))
    totals = tagged.groupBy("_pid", *group_cols).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group_cols,
                            *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
                              for v in value_cols])
    within = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = tagged.select("*", *[F.sum(v).over(within).alias(f"_w_{v}") for v in value_cols])
    joined = null_safe_join(local, offsets, ["_pid", *group_cols])
    out = joined.select(*df.columns, *[(F.col(f"_o_{v}") + F.col(f"_w_{v}")).alias(f"{prefix}{v}")
                                       for v in value_cols])
    return out


def descending_rank(df: DataFrame, group_cols: list[str], score_col: str, rank_col: str = "rank",
                    num_partitions: int | None = None) -> DataFrame:
    """SQL ``RANK() OVER (PARTITION BY group ORDER BY score DESC)``: ties share a rank, gaps follow.

    The rank of a row is one plus the rows of its group with a strictly higher score,
    computed on distinct (group, score) keys so repeated scores cost nothing extra.
    NULL group values form one group.  Scores must not be NULL.  ``df`` is read twice
    (counts and the join back), so pass a materialised frame when it is expensive.
    """
    counts = df.groupBy(*group_cols, score_col).agg(F.count(F.lit(1)).alias("_n"))
    cum = running_totals(counts, group_cols, [F.col(score_col).desc()], ["_n"], num_partitions,
                         materialize_input=False)
    ranks = cum.select(*group_cols, score_col, (F.col("cum__n") - F.col("_n") + 1).cast("int").alias(rank_col))
    return null_safe_join(df, ranks, [*group_cols, score_col])
