"""Column expressions shared by the feature, staging and mart builders.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | _dt.date


def as_date(value: DateLike | None, name: str = "as_of") -> _dt.date:
    """Normalise a date parameter; ``None`` is refused so no job silently reads the clock."""
    if value is None:
        raise ValueError(f"{name} is required")
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def clip(col: Column, lo: float | int, hi: float | int) -> Column:
    """Clamp to [lo, hi] keeping NULL as NULL (``least``/``greatest`` would skip NULLs)."""
    return F.when(col.isNull(), None).when(col < lo, F.lit(lo)).when(col > hi, F.lit(hi)).otherwise(col)


def right_closed_bins(col: Column, edges: list[float], labels: list[float]) -> Column:
    """Label of the interval (edges[i], edges[i+1]] holding ``col``; NULL outside every interval."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > lo) & (col <= hi)
        expr = F.when(cond, F.lit(float(label))) if expr is None else expr.when(cond, F.lit(float(label)))
    return expr


def left_closed_bins(col: Column, edges: list[float], labels: list[float]) -> Column:
    """Label of the interval [edges[i], edges[i+1]) holding ``col``; NULL outside every interval."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col >= lo) & (col < hi)
        expr = F.when(cond, F.lit(float(label))) if expr is None else expr.when(cond, F.lit(float(label)))
    return expr


def tier(score: Column, hot: float | Column, warm: float | Column) -> Column:
    """HOT at or above ``hot``, else WARM at or above ``warm``, else COLD."""
    return F.when(score >= hot, "HOT").when(score >= warm, "WARM").otherwise("COLD")


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a BIGINT (NULL conditions do not count)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
