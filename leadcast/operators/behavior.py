"""Behavioural features from the lead interaction log.

Two definitions are offered on one aggregate builder:

* the daily feature table (``feat_behavioral``): events of the last 90 days up to the
  score date, for the active leads of that day, with an engagement score;
* the training features (``behavioral_features``): all of a lead's events, windows
  bounded below only (so future-dated rows count unless ``past_only``), answer rate
  and last engagement over all history.

Both aggregate in two stages: first per (lead, channel), then per lead.  Each stage
is a hash aggregate with a map-side partial step, so a lead that holds a large share
of all events never lands whole in one task, and channel diversity needs no
collected set.

Many score dates are built in one pass. Events are first counted per lead, channel and day.
Each such count enters a window on its day (or once it is known) and leaves it some days later, so running totals of
these few marks give every score date, however long the range is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadcast.functions.columns import DateLike, as_date, count_where
from leadcast.operators.leads import active_leads, active_leads_by_date

#: Event types that count as an engagement for "days since last engagement".
ENGAGEMENT_TYPES = ("CALL_ANSWERED", "QUOTE_VIEWED", "EMAIL_CLICKED", "PORTAL_LOGIN")

#: Daily table: per-type counts of the 7- and 30-day windows (column suffix, event type).
DAILY_TYPE_COLUMNS = [
    ("calls_answered", "CALL_ANSWERED"), ("calls_missed", "CALL_MISSED"), ("quotes_viewed", "QUOTE_VIEWED"),
    ("proposals_sent", "PROPOSAL_SENT"), ("email_opens", "EMAIL_OPENED"), ("email_clicks", "EMAIL_CLICKED"),
]
#: Daily table: per-type counts of the 90-day window.
DAILY_90D_TYPE_COLUMNS = [("calls_answered", "CALL_ANSWERED"), ("calls_missed", "CALL_MISSED")]
#: Training features: per-type counts of every window (column suffix, event type).
TRAINING_TYPE_COLUMNS = [
    ("n_calls_answered", "CALL_ANSWERED"), ("n_calls_missed", "CALL_MISSED"), ("n_quotes_viewed", "QUOTE_VIEWED"),
    ("n_proposals", "PROPOSAL_SENT"), ("n_email_open", "EMAIL_OPENED"), ("n_email_click", "EMAIL_CLICKED"),
    ("n_portal_login", "PORTAL_LOGIN"),
]
#: Numbers that stand for the event types of the training features.
TYPE_CODES = {etype: code for code, (_, etype) in enumerate(TRAINING_TYPE_COLUMNS)}
#: Tasks that share the events of one lead before they are counted.
TASKS_PER_LEAD = 4
#: Engagement score weights: min(100, sum of weight * count); NULL counts as 0.
ENGAGEMENT_WEIGHTS = [("w30d_n_events", 2), ("w30d_calls_answered", 5), ("w30d_quotes_viewed", 8),
                      ("w30d_email_clicks", 4), ("w7d_n_events", 3)]
ENGAGEMENT_CAP = 100

SCOPE_DAYS = 90
WINDOWS = (7, 30, 90)

FEAT_BEHAVIORAL_COLUMNS = (
    ["lead_id", "score_date"]
    + [f"w{n}d_{name}" for n in (7, 30) for name in
       ["n_events"] + [c for c, _ in DAILY_TYPE_COLUMNS] + ["channel_diversity"]]
    + ["w90d_n_events"] + [f"w90d_{c}" for c, _ in DAILY_90D_TYPE_COLUMNS] + ["w90d_channel_diversity"]
    + ["answer_rate_90d", "days_since_last_engagement", "engagement_score"]
)
TRAINING_BEHAVIOR_COLUMNS = (
    ["lead_id"]
    + [f"w{n}d_{name}" for n in WINDOWS for name in
       ["n_events"] + [c for c, _ in TRAINING_TYPE_COLUMNS] + ["channel_diversity"]]
    + ["answer_rate_all_time", "days_since_last_engagement"]
)


def _two_stage(events: DataFrame, keys: list[str], counts: dict[str, Column], windows: dict[str, Column | None],
               extra_max: dict[str, Column]) -> DataFrame:
    """Aggregate per keys + channel, then per keys.

    ``counts``: name -> condition counted per row.  ``windows``: diversity column name ->
    lower date bound (or None for every row).  ``extra_max``: name -> expression maximised.
    """
    stage1 = events.groupBy(*keys, "channel").agg(
        *[count_where(cond).alias(name) for name, cond in counts.items()],
        F.max("event_date").alias("_last_date"),
        *[F.max(expr).alias(name) for name, expr in extra_max.items()],
    )
    diversity = []
    for name, lower in windows.items():
        present = F.col("channel").isNotNull()
        if lower is not None:
            present = present & (F.col("_last_date") >= lower)
        diversity.append(count_where(present).alias(name))
    return stage1.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in counts],
        *diversity,
        *[F.max(name).alias(name) for name in extra_max],
    )


def in_scope(events: DataFrame, start: DateLike, end: DateLike, scope_days: int = SCOPE_DAYS,
             more: tuple[str, ...] = ()) -> DataFrame:
    """Events that some score date from ``start`` to ``end`` looks back on."""
    lo, hi = as_date(start, "start"), as_date(end, "end")
    if lo > hi:
        raise ValueError("start must not be after end")
    return events.select("lead_id", "event_date", "event_type", "channel", *more).where(
        F.col("event_date").between(F.date_sub(F.lit(lo), scope_days), F.lit(hi)))


def _daily_spec(d: Column) -> tuple[dict[str, Column], dict[str, Column | None], dict[str, Column]]:
    counts: dict[str, Column] = {}
    for n in (7, 30):
        inside = F.col("event_date") >= F.date_sub(d, n)
        counts[f"w{n}d_n_events"] = inside
        for name, etype in DAILY_TYPE_COLUMNS:
            counts[f"w{n}d_{name}"] = inside & (F.col("event_type") == etype)
    counts["w90d_n_events"] = F.lit(True)
    for name, etype in DAILY_90D_TYPE_COLUMNS:
        counts[f"w90d_{name}"] = F.col("event_type") == etype
    windows = {"w7d_channel_diversity": F.date_sub(d, 7), "w30d_channel_diversity": F.date_sub(d, 30),
               "w90d_channel_diversity": None}
    engaged = F.when(F.col("event_type").isin(*ENGAGEMENT_TYPES), F.col("event_date"))
    return counts, windows, {"_last_engagement": engaged}


def _finish_daily(agg: DataFrame) -> DataFrame:
    answered, missed = F.col("w90d_calls_answered"), F.col("w90d_calls_missed")
    return (agg.withColumn("answer_rate_90d", F.try_divide(answered.cast("double"), (answered + missed).cast("double")))
            .withColumn("days_since_last_engagement",
                        F.datediff(F.col("score_date"), F.col("_last_engagement")).cast("int"))
            .drop("_last_engagement"))


def daily_window_aggregates(events: DataFrame, as_of: DateLike) -> DataFrame:
    """Per lead: the daily table's window counts, diversity, rate and last engagement on one score date."""
    day = F.lit(as_date(as_of))
    agg = _two_stage(in_scope(events, as_of, as_of), ["lead_id"], *_daily_spec(day))
    return _finish_daily(agg.withColumn("score_date", day))


def window_aggregates_by_date(events: DataFrame, spine: DataFrame, start: DateLike, end: DateLike,
                              known_from: str | None = None) -> DataFrame:
    """The same for each (score_date, lead_id) in ``spine``, all score dates at once.

    With a column ``known_from``, an event counts only on score dates from that date on.
    A lead has few counts per channel and day, and one mark per date and window, so even
    one that holds a large share of all events is a small group.
    """
    lo, hi = as_date(start, "start"), as_date(end, "end")
    engaged = F.when(F.col("event_type").isin(*ENGAGEMENT_TYPES), F.col("event_date"))
    scoped = in_scope(events, lo, hi, more=(known_from,) if known_from else ())
    enters = F.greatest("event_date", known_from) if known_from else F.col("event_date")
    per_day = (scoped.groupBy("lead_id", "channel", "event_date", enters.alias("_enters"))
               .agg(F.count("*").alias("n_events"), F.max(engaged).alias("_last_engagement"),
                    *[count_where(F.col("event_type") == etype).alias(name) for name, etype in DAILY_TYPE_COLUMNS])
               .repartition("lead_id"))
    # the latest event of the channel that was known before: the channel counts as present until that one leaves
    earlier = Window.partitionBy("lead_id", "channel").orderBy("_enters", "event_date").rowsBetween(
        Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_earlier", F.max("event_date").over(earlier))

    def mark(date: Column, counts: dict[int, int], channels: dict[int, Column]) -> Column:
        return F.struct(date.alias("date"), *[F.lit(counts.get(n, 0)).alias(f"count{n}") for n in WINDOWS],
                        *[channels.get(n, F.lit(0)).alias(f"channel{n}") for n in WINDOWS])

    marks = [mark(F.col("_enters"), dict.fromkeys(WINDOWS, 1), {})]
    for n in WINDOWS:
        leaves = F.date_add("event_date", n + 1)
        appears = F.greatest("_enters", F.date_add("_earlier", n + 1))
        prolongs = F.when(appears < leaves, 1).otherwise(0)
        marks += [mark(F.greatest(leaves, "_enters"), {n: -1}, {n: -prolongs}), mark(appears, {}, {n: prolongs})]
    names = {7: DAILY_TYPE_COLUMNS, 30: DAILY_TYPE_COLUMNS, 90: DAILY_90D_TYPE_COLUMNS}
    changes = {f"w{n}d_{name}": F.col(name) * F.col(f"m.count{n}") for n in WINDOWS
               for name in ["n_events", *[c for c, _ in names[n]]]}
    changes |= {f"w{n}d_channel_diversity": F.when(F.col("channel").isNotNull(), F.col(f"m.channel{n}")).otherwise(0)
                for n in WINDOWS}
    marked = (per_day.withColumn("m", F.explode(F.array(*marks))).where(F.col("m.date") <= F.lit(hi))
              .groupBy("lead_id", F.greatest("m.date", F.lit(lo)).alias("score_date"))
              .agg(*[F.sum(change).alias(name) for name, change in changes.items()],
                   F.max("_last_engagement").alias("_last_engagement")))
    so_far = Window.partitionBy("lead_id").orderBy("score_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = marked.unionByName(spine.select("lead_id", "score_date", F.lit(True).alias("asked")), allowMissingColumns=True)
    totals = both.select("lead_id", "score_date", "asked", F.max("_last_engagement").over(so_far).alias("_last"),
                         *[F.sum(name).over(so_far).alias(name) for name in changes]).where("asked")
    some = F.col("w90d_n_events") > 0
    recent = F.col("_last") >= F.date_sub("score_date", SCOPE_DAYS)
    return _finish_daily(totals.select("lead_id", "score_date", *[F.when(some, F.col(name)).alias(name) for name in changes],
                                       F.when(some & recent, F.col("_last")).alias("_last_engagement")))


def lead_state(events: DataFrame, as_of: DateLike) -> DataFrame:
    """The aggregates of one score date in one stage per lead, usable as streaming state.

    Channels are kept as small sets, since a stream can be grouped only once.
    """
    day = F.lit(as_date(as_of))
    counts, windows, extra = _daily_spec(day)
    inside = {name: F.lit(True) if lower is None else F.col("event_date") >= lower for name, lower in windows.items()}
    state = in_scope(events, as_of, as_of).groupBy("lead_id").agg(
        *[count_where(cond).alias(name) for name, cond in counts.items()],
        *[F.max(expr).alias(name) for name, expr in extra.items()],
        *[F.collect_set(F.when(cond, F.col("channel"))).alias(name) for name, cond in inside.items()])
    return state.withColumns({name: F.size(name).cast("long") for name in windows})


def features_of(state: DataFrame, dim_leads: DataFrame, as_of: DateLike) -> DataFrame:
    """Rows of the daily table for the active leads in ``state``."""
    aggs = _finish_daily(state.withColumn("score_date", F.lit(as_date(as_of))))
    return _derived(aggs.join(active_leads(dim_leads, as_of).select("lead_id"), "lead_id", "left_semi"))


def engagement_score(weights=ENGAGEMENT_WEIGHTS, cap: int = ENGAGEMENT_CAP) -> Column:
    total = None
    for name, weight in weights:
        term = F.coalesce(F.col(name), F.lit(0)) * weight
        total = term if total is None else total + term
    return F.round(F.least(F.lit(cap).cast("bigint"), total).cast("double"), 2)


def _with_spine(aggs: DataFrame, dim_leads: DataFrame, as_of: DateLike) -> DataFrame:
    """The aggregates of one score date for every active lead of that day."""
    spine = active_leads(dim_leads, as_of).select("lead_id")
    return _derived(spine.join(aggs.drop("score_date"), "lead_id", "left").withColumn("score_date", F.lit(as_date(as_of))))


def _derived(joined: DataFrame) -> DataFrame:
    return (joined.withColumn("answer_rate_90d", F.coalesce(F.col("answer_rate_90d"), F.lit(0.0)))
            .withColumn("engagement_score", engagement_score())).select(*FEAT_BEHAVIORAL_COLUMNS)


def feat_behavioral(raw_events: DataFrame, dim_leads: DataFrame, start: DateLike,
                    end: DateLike | None = None) -> DataFrame:
    """The daily behavioural feature table for every score date from ``start`` to ``end``.

    One row per active lead and score date, leads without events included (their
    window columns are NULL, the answer rate 0 and the engagement score 0).
    """
    if end is None or as_date(start) == as_date(end):
        return _with_spine(daily_window_aggregates(raw_events, start), dim_leads, start)
    return _derived(window_aggregates_by_date(raw_events, active_leads_by_date(dim_leads, start, end), start, end))


def freshness(raw_events: DataFrame, dim_leads: DataFrame, scope_days: int = SCOPE_DAYS) -> DataFrame:
    """Per event date: rows, rows that arrived after the day, active leads, and those whose features late rows changed.

    The features of a day count every row of its scope. So those of a lead have changed exactly if
    some row in their scope arrived after that day, and no features need to be computed.
    """
    # a row is missing from the features of every day up to the one before its arrival
    missing_until = F.date_sub(F.to_date(F.col("ingested_at") - F.expr("interval 1 microsecond")), 1)
    rows = raw_events.select("lead_id", "event_date", missing_until.alias("missing_until"))
    late = F.col("missing_until") >= F.col("event_date")
    by_day = rows.groupBy("event_date").agg(F.count("*").alias("n_rows"), count_where(late).alias("n_late"))
    days = dim_leads.agg(F.min("partition_date"), F.max("partition_date")).first()
    if days[0] is None:
        return by_day.withColumns({"n_active_leads": F.lit(0).cast("long"), "n_leads_changed": F.lit(0).cast("long")})
    lo, hi = (d + _dt.timedelta(days=1) for d in days)
    first = F.greatest("event_date", F.lit(lo))
    last = F.least("missing_until", F.date_add("event_date", scope_days), F.lit(hi))
    reached = rows.where(late & (first <= last)).select("lead_id", F.explode(F.sequence(first, last)).alias("score_date")).distinct()
    active = active_leads_by_date(dim_leads, lo, hi)
    leads = (active.join(reached.withColumn("changed", F.lit(True)), ["score_date", "lead_id"], "left")
             .groupBy(F.col("score_date").alias("event_date"))
             .agg(F.count("*").alias("n_active_leads"), F.count("changed").alias("n_leads_changed")))
    return by_day.join(leads, "event_date", "left").fillna(0, ["n_active_leads", "n_leads_changed"])


def _coded(events: DataFrame, day: Column) -> DataFrame:
    """Events with the smallest window that holds them and a number for their type, which many counts compare faster."""
    age, code = F.lit(WINDOWS[-1] + 1), F.lit(-1)
    for n in reversed(WINDOWS):
        age = F.when(F.col("event_date") >= F.date_sub(day, n), n).otherwise(age)
    for etype, number in TYPE_CODES.items():
        code = F.when(F.col("event_type") == etype, number).otherwise(code)
    return events.select("lead_id", "channel", "event_date", age.alias("_age"), code.alias("_type"))


def _spread_by_lead(events: DataFrame) -> DataFrame:
    """Bring the events of a lead into few tasks, so that none has to hold counts for nearly all leads.

    An event log is in order of time, so each part of it names most leads. A lead with a large
    share of all events still spreads over several tasks, by date.
    """
    return events.repartition("lead_id", F.pmod(F.hash("event_date"), F.lit(TASKS_PER_LEAD)))


def training_behavior(raw_events: DataFrame, as_of: DateLike, past_only: bool = False) -> DataFrame:
    """Training-time behaviour features per lead over all of its events.

    Window N holds events with ``as_of - event_date <= N``; future-dated events count
    unless ``past_only`` removes rows dated after ``as_of`` first.
    """
    day = F.lit(as_date(as_of))
    ev = _spread_by_lead(_coded(raw_events.where(F.col("event_date") <= day) if past_only else raw_events, day))
    counts: dict[str, Column] = {}
    windows: dict[str, Column | None] = {}
    for n in WINDOWS:
        inside = F.col("_age") <= n
        counts[f"w{n}d_n_events"] = inside
        for name, etype in TRAINING_TYPE_COLUMNS:
            counts[f"w{n}d_{name}"] = inside & (F.col("_type") == TYPE_CODES[etype])
        windows[f"w{n}d_channel_diversity"] = F.date_sub(day, n)
    counts["_answered"] = F.col("_type") == TYPE_CODES["CALL_ANSWERED"]
    counts["_missed"] = F.col("_type") == TYPE_CODES["CALL_MISSED"]
    engaged = F.when(F.col("_type").isin(*[TYPE_CODES[etype] for etype in ENGAGEMENT_TYPES]), F.col("event_date"))
    agg = _two_stage(ev, ["lead_id"], counts, windows, {"_last_engagement": engaged})
    rate = F.try_divide(F.col("_answered").cast("double"), (F.col("_answered") + F.col("_missed")).cast("double"))
    out = (agg.withColumn("answer_rate_all_time", F.coalesce(rate, F.lit(0.0)))
           .withColumn("days_since_last_engagement",
                       F.coalesce(F.datediff(day, F.col("_last_engagement")), F.lit(999)).cast("int")))
    return out.select(*TRAINING_BEHAVIOR_COLUMNS)


def known_that_morning(raw_events: DataFrame, dim_leads: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """The daily feature table as it could be built at 00:00 UTC of each score date, from the events that had arrived."""
    arrived = raw_events.withColumn("_known_from", F.date_add(F.to_date("ingested_at"), 1))
    spine = active_leads_by_date(dim_leads, start, end)
    return _derived(window_aggregates_by_date(arrived, spine, start, end, "_known_from"))


def answer_patterns(raw_events: DataFrame, dim_leads: DataFrame, as_of: DateLike, scope_days: int = SCOPE_DAYS,
                    utc_offset_hours: int = -3) -> DataFrame:
    """Calls and answer rate of each active lead before and after noon, local time, and the better half of the day.

    An event has no time of its own, so its arrival stands for it. Rows that arrived on another
    day (UTC) than the call's are left out.
    """
    day = F.lit(as_date(as_of))
    calls = raw_events.where(F.col("event_type").isin("CALL_ANSWERED", "CALL_MISSED")
                             & F.col("event_date").between(F.date_sub(day, scope_days), day)
                             & (F.to_date("ingested_at") == F.col("event_date")))
    morning = F.hour(F.col("ingested_at") + F.expr(f"INTERVAL '{utc_offset_hours}' HOUR")) < 12
    answered = F.col("event_type") == "CALL_ANSWERED"
    counted = calls.groupBy("lead_id").agg(
        count_where(morning).alias("n_morning_calls"), count_where(morning & answered).alias("_morning"),
        count_where(~morning).alias("n_afternoon_calls"), count_where(~morning & answered).alias("_afternoon"))
    halves = ("morning", "afternoon")
    rates = (active_leads(dim_leads, as_of).select("lead_id").join(counted, "lead_id", "left")
             .fillna(0, [f"n_{half}_calls" for half in halves])
             .withColumns({f"{half}_answer_rate": F.try_divide(f"_{half}", f"n_{half}_calls") for half in halves}))
    better = (F.when(F.col("morning_answer_rate") > F.col("afternoon_answer_rate"), "MORNING")
              .when(F.col("afternoon_answer_rate") > F.col("morning_answer_rate"), "AFTERNOON").otherwise("ANY"))
    return rates.select("lead_id", *[c for half in halves for c in (f"n_{half}_calls", f"{half}_answer_rate")],
                        better.alias("suggested_call_window"))
