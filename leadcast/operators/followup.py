"""What became of published call lists, and what changes from one list to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.functions.columns import DateLike, as_date
from leadcast.operators.mart import MART_COLUMNS

CALL_TYPES = ("CALL_ANSWERED", "CALL_MISSED")
#: Columns of the call list that the CRM holds per lead.
CONTENT_COLUMNS = [c for c in MART_COLUMNS if c not in ("lead_id", "score_date")]


def call_outcomes(calls: DataFrame, raw_events: DataFrame, dim_leads: DataFrame, start: DateLike,
                  end: DateLike) -> DataFrame:
    """Each lead listed from ``start`` to ``end``: whether it was called that day, answered, and when it converted.

    A conversion is the first snapshot from the list's date on with the status CONVERTED. It does
    not count if the lead had that status the day before. Missing snapshots are no conversions.
    """
    first_day, last = F.lit(as_date(start, "start")), F.lit(as_date(end, "end"))
    called = (raw_events.where(F.col("event_type").isin(*CALL_TYPES) & F.col("event_date").between(first_day, last))
              .groupBy("lead_id", F.col("event_date").alias("score_date"))
              .agg(F.bool_or(F.col("event_type") == "CALL_ANSWERED").alias("answered")))
    converted = (dim_leads.where((F.col("status") == "CONVERTED") & F.col("partition_date").between(F.date_sub(first_day, 1), last))
                 .groupBy("lead_id").agg(F.collect_set("partition_date").alias("days")))
    first = F.array_min(F.filter("days", lambda d: d >= F.col("score_date")))
    before = F.coalesce(F.array_contains("days", F.date_sub("score_date", 1)), F.lit(False))
    return (calls.select("score_date", "lead_id", "broker_id", "lead_tier", "propensity_score", "broker_priority_rank")
            .join(called, ["score_date", "lead_id"], "left").join(converted, "lead_id", "left")
            .select("score_date", "lead_id", "broker_id", "lead_tier", "propensity_score", "broker_priority_rank",
                    F.col("answered").isNotNull().alias("called"), F.coalesce("answered", F.lit(False)).alias("answered"),
                    F.when(~before, first).alias("converted_on")))


def call_list_changes(today: DataFrame, before: DataFrame, day: DateLike) -> DataFrame:
    """The leads to add, change or remove to turn the list ``before`` into today's. Null equals null."""
    new = today.select("lead_id", F.struct(*CONTENT_COLUMNS).alias("new"))
    old = before.select("lead_id", F.struct(*CONTENT_COLUMNS).alias("old"))
    action = F.when(F.col("old").isNull(), "ADD").when(F.col("new").isNull(), "REMOVE").when(
        ~F.col("new").eqNullSafe(F.col("old")), "CHANGE")
    return (new.join(old, "lead_id", "full").withColumn("action", action).where("action is not null")
            .select("lead_id", "action", *[F.col(f"new.{c}").alias(c) for c in CONTENT_COLUMNS],
                    F.lit(as_date(day)).alias("score_date")))


def apply_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """The list that ``changes`` make of ``before``, without its date."""
    kept = before.join(changes.select("lead_id"), "lead_id", "left_anti")
    return kept.select("lead_id", *CONTENT_COLUMNS).unionByName(
        changes.where("action != 'REMOVE'").select("lead_id", *CONTENT_COLUMNS))
