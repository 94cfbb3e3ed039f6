"""Daily warehouse jobs: behaviour features, staging, the call list, backfills and retention.

Each job reads the input tables under ``tables_dir`` and publishes to tables under a
store folder.  A store folder passed in is reused; when none is given the job takes a new folder under the session's store
root, so one run never sees another run's partitions.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.functions.columns import DateLike, as_date
from leadcast.operators import behavior, customers, followup, leads, mart, staging
from leadcast.session import fresh_store, materialize, prepare_session
from leadcast.sources import store
from leadcast.sources.cutoffs import read_cutoffs
from leadcast.sources.outputs import FEAT_BEHAVIORAL_SCHEMA, MART_SCHEMA, QUARANTINE_SCHEMA
from leadcast.sources.tables import Tables

#: Run date used by the daily jobs when they are called without one.
DEFAULT_RUN_DATE = _dt.date(2024, 6, 30)
#: The call list keeps this many days before the run date (eight score dates in all).
RETENTION_DAYS = 7
#: Clustering of the stored call list within each date. The lead splits a large tier and product among tasks.
CALL_LIST_CLUSTER = ["lead_tier", "product_target", "lead_id"]
#: Dates computed per Spark job in a backfill; progress is saved after each group.
DATES_PER_JOB = 10


def _dates(start: DateLike, end: DateLike) -> list[_dt.date]:
    lo, hi = as_date(start, "start"), as_date(end, "end")
    return [lo + _dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def _runs(days: list[_dt.date], size: int) -> list[tuple[_dt.date, _dt.date]]:
    """Split sorted dates into runs of consecutive days, at most ``size`` long."""
    runs: list[list[_dt.date]] = []
    for d in days:
        if runs and (d - runs[-1][-1]).days == 1 and len(runs[-1]) < size:
            runs[-1].append(d)
        else:
            runs.append([d])
    return [(r[0], r[-1]) for r in runs]


def _backfill(spark: SparkSession, build: Callable[[_dt.date, _dt.date], DataFrame], path: str, days: list[_dt.date],
              dates_per_job: int, run: str | None, cluster_cols: list[str] | None = None) -> None:
    """Replace the stored ``days`` group by group, except those that the named run has finished."""
    done = store.finished_dates(spark, path, run) if run else set()
    for lo, hi in _runs([d for d in days if d not in done], dates_per_job):
        group = _dates(lo, hi)
        store.write_partitions(build(lo, hi), path, cluster_cols=cluster_cols, dates=group)
        if run:
            store.finish_dates(spark, path, run, group)


# ---------------------------------------------------------------- populations and staging

def active_leads(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """The day's scoring population: leads whose previous-day snapshot status is not closed."""
    prepare_session(spark)
    return leads.active_leads(Tables(spark, tables_dir).dim_leads, as_of)


def stg_propensity_scores(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_RUN_DATE,
                          view_name: str = "stg_propensity_scores", cutoffs_table: str | None = None,
                          cutoffs_version: int | None = None) -> DataFrame:
    """Parse, validate, clamp and tier the day's prediction documents; publish them as a view.

    The tiers follow the fixed cut-offs, or those that a training run has stored in ``cutoffs_table``.
    """
    prepare_session(spark)
    hot, warm = staging.HOT_CUTOFF, staging.WARM_CUTOFF
    if cutoffs_table is not None:
        stored = read_cutoffs(spark, cutoffs_table, cutoffs_version)
        hot, warm = stored.hot, stored.warm
    staged = staging.stage_scores(Tables(spark, tables_dir).propensity_predictions, as_of, hot=hot, warm=warm)
    staged.createOrReplaceTempView(view_name)
    return staged


def rejected_predictions(spark: SparkSession, tables_dir: str, quarantine_table: str | None = None) -> DataFrame:
    """Write every prediction document that can never pass staging, verbatim with a reason, to a quarantine."""
    prepare_session(spark)
    path = quarantine_table or fresh_store(spark, "rejected_predictions")
    rejected = staging.rejected_predictions(Tables(spark, tables_dir).propensity_predictions)
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def top_arguments_daily(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """Per lead, the day's three most relevant sales-argument codes in order, and the highest relevance."""
    prepare_session(spark)
    top = mart.top_arguments(Tables(spark, tables_dir).stg_lead_arguments, as_of)
    return top.select("lead_id", "top_arguments", "max_argument_relevance")


def customer_dedup_winners(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """One winning scored lead per customer tax id for the day, before the tier filter."""
    prepare_session(spark)
    t = Tables(spark, tables_dir)
    staged = staging.stage_scores(t.propensity_predictions, as_of)
    winners = mart.dedup_by_customer(mart.scored_candidates(staged, t.dim_leads, t.dim_customers, as_of))
    return winners.select(*mart.DEDUP_COLUMNS)


# ---------------------------------------------------------------- behaviour feature table

def build_feat_behavioral(spark: SparkSession, tables_dir: str, start: DateLike,
                          end: DateLike | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return behavior.feat_behavioral(t.raw_events, t.dim_leads, start, end)


def publish_feat_behavioral(spark: SparkSession, tables_dir: str, as_of: DateLike, feature_table: str) -> DataFrame:
    """Write the ``score_date = as_of`` partition of the feature table (replacing it) and return its rows."""
    day = as_date(as_of)
    store.write_partitions(build_feat_behavioral(spark, tables_dir, day), feature_table, dates=[day])
    return store.read_partition(spark, feature_table, FEAT_BEHAVIORAL_SCHEMA, day)


def feat_behavioral_daily(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_RUN_DATE,
                          feature_table: str | None = None) -> DataFrame:
    """Daily behavioural features for every active lead, stored in a table partitioned by score_date."""
    prepare_session(spark)
    return publish_feat_behavioral(spark, tables_dir, as_of, feature_table or fresh_store(spark, "feat_behavioral"))


def feat_behavioral_backfill(spark: SparkSession, tables_dir: str, start: DateLike = _dt.date(2024, 6, 21),
                             end: DateLike = DEFAULT_RUN_DATE, feature_table: str | None = None,
                             dates_per_job: int = DATES_PER_JOB, run: str | None = None) -> DataFrame:
    """Rebuild the feature table for a range of dates, replacing what is stored.

    A restart under the same ``run`` name computes only the dates which that run has not finished.
    Dates are computed in groups of consecutive days, one Spark job per group
    (each event is expanded to the dates of the group whose 90-day scope holds it).
    """
    prepare_session(spark)
    path = feature_table or fresh_store(spark, "feat_behavioral")
    _backfill(spark, lambda lo, hi: build_feat_behavioral(spark, tables_dir, lo, hi), path, _dates(start, end),
              dates_per_job, run)
    return store.read_range(spark, path, FEAT_BEHAVIORAL_SCHEMA, start, end)


# ---------------------------------------------------------------- call list

def build_call_list(spark: SparkSession, tables_dir: str, start: DateLike, end: DateLike | None = None,
                    behaviour: DataFrame | None = None, staged: DataFrame | None = None) -> DataFrame:
    """Call-list rows for each score date in range, from the raw inputs or given staged scores and features."""
    t = Tables(spark, tables_dir)
    lo = as_date(start)
    hi = lo if end is None else as_date(end, "end")
    if staged is None:
        staged = staging.stage_scores(t.propensity_predictions, lo, hi)
    if behaviour is None:
        behaviour = behavior.feat_behavioral(t.raw_events, t.dim_leads, lo, hi)
    return mart.build_call_list(staged, t.dim_leads, t.dim_customers, t.stg_lead_arguments, behaviour, lo, hi)


def publish_call_list(spark: SparkSession, tables_dir: str, as_of: DateLike | None, call_list_table: str,
                      retention_days: int = RETENTION_DAYS, behaviour: DataFrame | None = None,
                      staged: DataFrame | None = None) -> DataFrame:
    """Overwrite the ``score_date = as_of`` partition of the call list, then purge dates before as_of - retention.

    Refuses to run without ``as_of``.  Returns the stored rows of the day, highest score first.
    """
    if as_of is None:
        raise ValueError("as_of is required: the call list is published for one explicit date")
    day = as_date(as_of)
    rows = build_call_list(spark, tables_dir, day, behaviour=behaviour, staged=staged)
    store.write_partitions(rows, call_list_table, cluster_cols=CALL_LIST_CLUSTER, dates=[day])
    store.purge_before(spark, call_list_table, day - _dt.timedelta(days=retention_days))
    return read_call_list(spark, call_list_table, day)


def read_call_list(spark: SparkSession, call_list_table: str, score_date: DateLike | None) -> DataFrame:
    """One stored day of the call list, highest score first; refuses a read without a date."""
    if score_date is None:
        raise ValueError("score_date is required to read the call list")
    rows = store.read_partition(spark, call_list_table, MART_SCHEMA, score_date)
    return rows.orderBy(F.col("propensity_score").desc(), F.col("lead_id"))


def mart_lead_scoring(spark: SparkSession, tables_dir: str, as_of: DateLike | None,
                      call_list_table: str | None = None, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Daily call list: best HOT or WARM lead per tax id with CRM context, arguments and behaviour."""
    prepare_session(spark)
    path = call_list_table or fresh_store(spark, "mart_lead_scoring")
    return publish_call_list(spark, tables_dir, as_of, path, retention_days)


def broker_call_list_summary(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """Per-broker summary of the day's call list for broker dashboards."""
    prepare_session(spark)
    return mart.broker_summary(build_call_list(spark, tables_dir, as_of))


def broker_capacity_call_list(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_RUN_DATE,
                              cut_list_table: str | None = None) -> DataFrame:
    """The day's call list with each broker's daily capacity: who gets called, and the conversions lost by the cut.

    The leads to call are published alone as the day's cut call list, in a table of its own.
    """
    prepare_session(spark)
    day = as_date(as_of)
    fitted = mart.fit_to_capacity(build_call_list(spark, tables_dir, day), Tables(spark, tables_dir).broker_capacity)
    store.write_partitions(fitted.where("to_call").select(*mart.MART_COLUMNS),
                           cut_list_table or fresh_store(spark, "broker_capacity_call_list"),
                           cluster_cols=CALL_LIST_CLUSTER, dates=[day])
    return fitted


def overflow_lead_reassignment(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """Leads beyond their broker's daily capacity, each with the broker whose free call it gets, best leads first."""
    prepare_session(spark)
    capacity = Tables(spark, tables_dir).broker_capacity
    return mart.reassign_overflow(mart.fit_to_capacity(build_call_list(spark, tables_dir, as_of), capacity), capacity)


def mart_backfill(spark: SparkSession, tables_dir: str, start: DateLike = _dt.date(2024, 6, 23),
                  end: DateLike = DEFAULT_RUN_DATE, call_list_table: str | None = None,
                  dates_per_job: int = DATES_PER_JOB, run: str | None = None) -> DataFrame:
    """Rebuild the stored call list for a range of dates, replacing what is stored.

    A restart under the same ``run`` name computes only the dates which that run has not finished.
    Partitions outside the range are never touched.
    """
    prepare_session(spark)
    path = call_list_table or fresh_store(spark, "mart_lead_scoring")
    _backfill(spark, lambda lo, hi: build_call_list(spark, tables_dir, lo, hi), path, _dates(start, end),
              dates_per_job, run, CALL_LIST_CLUSTER)
    return store.read_range(spark, path, MART_SCHEMA, start, end)


def daily_call_list_refresh(spark: SparkSession, tables_dir: str, as_of: DateLike | None,
                            feature_table: str | None = None, call_list_table: str | None = None,
                            staged_view: str = "stg_propensity_scores",
                            retention_days: int = RETENTION_DAYS) -> DataFrame:
    """The warehouse layer's daily run: features, staging, call list, purge.  Refuses to run without as_of."""
    if as_of is None:
        raise ValueError("as_of is required: the refresh runs for one explicit date")
    prepare_session(spark)
    day = as_date(as_of)
    features = feature_table or fresh_store(spark, "feat_behavioral")
    calls = call_list_table or fresh_store(spark, "mart_lead_scoring")
    behaviour = publish_feat_behavioral(spark, tables_dir, day, features)
    stg_propensity_scores(spark, tables_dir, day, staged_view)
    return publish_call_list(spark, tables_dir, day, calls, retention_days, behaviour=behaviour,
                             staged=spark.table(staged_view))


# ---------------------------------------------------------------- follow-up

def call_list_outcomes(spark: SparkSession, tables_dir: str, start: DateLike = _dt.date(2024, 6, 23),
                       end: DateLike = DEFAULT_RUN_DATE, call_list_table: str | None = None) -> DataFrame:
    """Whether each lead of the call lists was called that day, answered, and later converted.

    The lists are those stored in ``call_list_table``, or else built anew for the dates.
    """
    prepare_session(spark)
    t = Tables(spark, tables_dir)
    calls = (build_call_list(spark, tables_dir, start, end) if call_list_table is None
             else store.read_range(spark, call_list_table, MART_SCHEMA, start, end))
    return followup.call_outcomes(calls, t.raw_events, t.dim_leads, start, end)


def crm_sync_delta(spark: SparkSession, call_list_table: str, as_of: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """What the CRM must add, change or remove to hold the stored list of ``as_of`` instead of the one before."""
    prepare_session(spark)
    day = as_date(as_of)
    earlier = [d for d in store.stored_dates(spark, call_list_table) if d < day]
    today = store.read_partition(spark, call_list_table, MART_SCHEMA, day)
    before = (store.read_partition(spark, call_list_table, MART_SCHEMA, earlier[-1]) if earlier
              else spark.createDataFrame([], MART_SCHEMA))
    return followup.call_list_changes(today, before, day)


def feature_freshness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the event log: the share of rows that arrived late, and the leads whose features they changed."""
    prepare_session(spark)
    t = Tables(spark, tables_dir)
    return behavior.freshness(t.raw_events, t.dim_leads).select(
        F.lit("raw_events").alias("table_name"), "event_date", "n_rows", "n_late",
        (F.col("n_late") / F.col("n_rows")).alias("late_share"), "n_active_leads", "n_leads_changed")


def customer_identity_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which customer records are the same person or company, however the tax id was typed."""
    prepare_session(spark)
    return customers.identity_map(Tables(spark, tables_dir).dim_customers)


def answer_pattern_call_windows(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """The half of the day in which each active lead has answered more of its calls."""
    prepare_session(spark)
    t = Tables(spark, tables_dir)
    return behavior.answer_patterns(t.raw_events, t.dim_leads, as_of)


def opt_out_erasure(spark: SparkSession, tables_dir: str, call_list_table: str, feature_table: str,
                    as_of: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    """Delete people who opted out from both stored tables, with all their leads; rows erased and kept per date.

    The rows that stay are unchanged, and so are their broker ranks. Running it again erases nothing more.
    """
    prepare_session(spark)
    t = Tables(spark, tables_dir)
    gone = materialize(customers.opted_out_leads(t.dim_leads, t.dim_customers, as_of))
    counts = [("mart_lead_scoring", *c) for c in store.erase_keys(
        gone, call_list_table, MART_SCHEMA, "lead_id", cluster_cols=CALL_LIST_CLUSTER)]
    counts += [("feat_behavioral", *c) for c in store.erase_keys(gone, feature_table, FEAT_BEHAVIORAL_SCHEMA, "lead_id")]
    return spark.createDataFrame(counts, "table_name string, score_date date, n_erased bigint, n_kept bigint")
