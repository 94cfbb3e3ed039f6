"""Property tests on generated inputs: windows nest, results ignore row order and partitioning,
one call-list row per tax id, reruns change nothing, and plans stay on the JVM."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadcast.functions.ranking import descending_rank
from leadcast.operators import behavior, metrics
from leadcast.plans import warehouse as w

from comparison import rows_of

DAY = dt.date(2024, 6, 30)
TYPES = ["CALL_ANSWERED", "CALL_MISSED", "QUOTE_VIEWED", "PROPOSAL_SENT", "EMAIL_OPENED", "EMAIL_CLICKED",
         "PORTAL_LOGIN", "call_answered", None]
CHANNELS = ["PHONE", "EMAIL", "PORTAL", "WHATSAPP", "phone", None]

event = st.tuples(st.sampled_from(["L1", "L2", "L3", "L4"]), st.integers(-3, 120), st.sampled_from(TYPES),
                  st.sampled_from(CHANNELS))
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _events(spark, rows):
    # made-up interaction events
    data = [(lead, DAY - dt.timedelta(days=ago), etype, channel) for lead, ago, etype, channel in rows]
    return spark.createDataFrame(data, "lead_id string, event_date date, event_type string, channel string")


@SLOW
@given(st.lists(event, min_size=1, max_size=40))
def test_training_windows_nest_and_ignore_order(spark, rows):
    df = _events(spark, rows)
    a = rows_of(behavior.training_behavior(df, DAY))
    b = rows_of(behavior.training_behavior(df.repartition(3).orderBy("channel"), DAY))
    assert a == b
    for r in behavior.training_behavior(df, DAY).collect():
        assert r["w7d_n_events"] <= r["w30d_n_events"] <= r["w90d_n_events"]
        assert r["w7d_channel_diversity"] <= r["w30d_channel_diversity"] <= r["w90d_channel_diversity"]
        assert 0.0 <= r["answer_rate_all_time"] <= 1.0


@SLOW
@given(st.lists(event, min_size=1, max_size=40))
def test_daily_windows_nest(spark, rows):
    for r in behavior.daily_window_aggregates(_events(spark, rows), DAY).collect():
        assert r["w7d_n_events"] <= r["w30d_n_events"] <= r["w90d_n_events"]
        assert r["days_since_last_engagement"] is None or 0 <= r["days_since_last_engagement"] <= 90


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["B1", "B2", None]), st.sampled_from([0.1, 0.5, 0.5, 0.9, 1.0])),
                min_size=1, max_size=30))
def test_rank_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(f"L{i}", b, s) for i, (b, s) in enumerate(rows)],
                               "lead_id string, broker_id string, score double")
    got = {r["lead_id"]: r["rank"] for r in descending_rank(df, ["broker_id"], "score").collect()}
    for i, (b, s) in enumerate(rows):
        assert got[f"L{i}"] == 1 + sum(1 for b2, s2 in rows if b2 == b and s2 > s)


@SLOW
@given(st.lists(st.tuples(st.sampled_from([0.05, 0.2, 0.2, 0.4, 0.7, 0.9]), st.integers(0, 1)),
                min_size=2, max_size=30))
def test_curve_is_monotone(spark, rows):
    df = spark.createDataFrame([(f"L{i}", s, y) for i, (s, y) in enumerate(rows)],
                               "lead_id string, score double, label int")
    curve = sorted(metrics.capture_curve(df).collect(), key=lambda r: -r["propensity_score"])
    assert curve[-1]["cum_leads"] == len(rows)
    assert all(a["cum_leads"] < b["cum_leads"] for a, b in zip(curve, curve[1:]))


def test_one_call_list_row_per_tax_id_and_rerun(spark, odd, scratch):
    calls = w.build_call_list(spark, odd, "2024-06-30")
    assert calls.count() == calls.select("lead_id").distinct().count()
    table = f"{scratch}/calls_rerun"
    first = rows_of(w.publish_call_list(spark, odd, "2024-06-30", table))
    assert rows_of(w.publish_call_list(spark, odd, "2024-06-30", table)) == first


def test_plans_have_no_python_udfs(spark, sf01):
    from leadcast.plans import training

    for df in (w.build_call_list(spark, sf01, "2024-06-30"), training.training_feature_matrix(spark, sf01),
               w.build_feat_behavioral(spark, sf01, "2024-06-21", "2024-06-30")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_long_backfill_equals_single_days(spark):
    """Made-up events of a few leads over half a year, with long gaps and one very busy lead."""
    rng = random.Random(11)
    first = dt.date(2024, 1, 1)
    rows = [(f"L{min(rng.randrange(12), 6)}", first + dt.timedelta(days=rng.choice([rng.randrange(200), 40])),
             rng.choice(["CALL_ANSWERED", "CALL_MISSED", "PORTAL_LOGIN", "OTHER", None]), rng.choice(["PHONE", "EMAIL", None]))
            for _ in range(300)] + [("L9", first, "CALL_ANSWERED", "PHONE")]
    events = spark.createDataFrame(rows, "lead_id string, event_date date, event_type string, channel string")
    lo, hi = dt.date(2024, 2, 20), dt.date(2024, 6, 10)
    leads = spark.createDataFrame([(f"L{i}", lo + dt.timedelta(days=d - 1), "OPEN") for i in range(10) for d in range(112)],
                                  "lead_id string, partition_date date, status string").cache()
    long = {}
    for r in behavior.feat_behavioral(events, leads, lo, hi).collect():
        long.setdefault(r["score_date"], set()).add(tuple(r))
    assert len(long) == 112
    for day in (lo, dt.date(2024, 3, 31), dt.date(2024, 4, 1), dt.date(2024, 5, 11), hi):
        assert {tuple(r) for r in behavior.feat_behavioral(events, leads, day).collect()} == long[day]


def test_events_of_a_lead_meet_before_they_are_counted(spark):
    # in order of time each part of the log names every lead
    log = spark.range(0, 3000, 1, 10).select(
        F.concat(F.lit("L"), F.col("id") % 50).alias("lead_id"), F.date_add(F.lit(DAY), -(F.col("id") / 50).cast("int")).alias("event_date"),
        F.lit("CALL_ANSWERED").alias("event_type"), F.lit("PHONE").alias("channel"))
    plan = behavior.training_behavior(log, DAY)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")  # the lowest step is printed last
