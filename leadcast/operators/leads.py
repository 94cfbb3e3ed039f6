"""The day's scoring population, read from one daily snapshot of ``dim_leads``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.functions.columns import DateLike, as_date

#: Lead statuses that close a lead for outbound contact (compared exactly).
CLOSED_STATUSES = ("DISQUALIFIED", "CONVERTED", "OPTED_OUT")


def snapshot(dim_leads: DataFrame, as_of: DateLike) -> DataFrame:
    """The ``dim_leads`` snapshot the jobs of ``as_of`` read: the one dated the day before.

    A literal date on the partition column lets Spark prune partitions and push the filter to the scan.
    """
    return dim_leads.where(F.col("partition_date") == F.date_sub(F.lit(as_date(as_of)), 1))


def active_leads(dim_leads: DataFrame, as_of: DateLike) -> DataFrame:
    """Leads of the previous-day snapshot whose status is not closed; a NULL status is not active."""
    snap = snapshot(dim_leads, as_of)
    active = snap.where(F.col("status").isNotNull() & ~F.col("status").isin(*CLOSED_STATUSES))
    return active.groupBy("lead_id").agg(F.min("status").alias("status"))


def active_leads_by_date(dim_leads: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """``active_leads`` for every score date from ``start`` to ``end``, keyed by (score_date, lead_id)."""
    lo, hi = as_date(start, "start"), as_date(end, "end")
    snap = dim_leads.where(F.col("partition_date").between(F.date_sub(F.lit(lo), 1), F.date_sub(F.lit(hi), 1)))
    active = snap.where(F.col("status").isNotNull() & ~F.col("status").isin(*CLOSED_STATUSES))
    return (active.select(F.date_add("partition_date", 1).alias("score_date"), "lead_id")
            .dropDuplicates(["score_date", "lead_id"]))
