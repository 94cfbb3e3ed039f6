"""Structured Streaming versions of the daily jobs.

* ``start_feat_behavioral``: events arrive in any order and any delay; the aggregate of each
  lead is streaming state.  A batch gives the leads that it changed, and only the buckets of the
  stored day that hold them are rewritten.  Writing a batch twice changes nothing, so a restart
  from the checkpoint neither loses nor double-counts events.  Late events inside the 90-day
  scope count; future-dated ones never do; no watermark drops anything, as the state is
  bounded by the leads.
* ``start_staging``: each document is staged on the UTC date of its own timestamp to a
  file sink, and documents that can never pass go to a quarantine file sink; file
  sinks with checkpoints are exactly once.
* ``start_call_list_upsert``: the per-tax-id winner of the day is streaming state (a
  minimum over an ordering struct); every batch republishes the day's call list from
  it with the static inputs (snapshot, customers, arguments, behaviour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leadcast.functions.columns import DateLike, as_date
from leadcast.functions.ranking import descending_rank
from leadcast.operators import behavior, mart, staging
from leadcast.plans.warehouse import CALL_LIST_CLUSTER
from leadcast.sources import store
from leadcast.sources.outputs import FEAT_BEHAVIORAL_SCHEMA
from leadcast.sources.tables import SCHEMAS

#: Parts of a stored day that the streaming features rewrite on their own.
FEATURE_BUCKETS = 64
#: Keeps streaming state in RocksDB, with so much memory for all of an executor's state.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}


def start_feat_behavioral(events: DataFrame, dim_leads: DataFrame, as_of: DateLike, feature_table: str,
                          checkpoint: str, available_now: bool = True, buckets: int = FEATURE_BUCKETS) -> StreamingQuery:
    """Keep the ``score_date = as_of`` partition of the feature table current as events arrive.

    The table is laid out by buckets of leads, so it should not be one that the daily batch job writes.
    A new checkpoint begins with a row without events for each active lead.
    """
    day = as_date(as_of)
    spark = events.sparkSession

    def upsert(rows: DataFrame) -> None:
        store.upsert_rows(rows, feature_table, FEAT_BEHAVIORAL_SCHEMA, "lead_id", buckets)

    if not store.path_exists(spark, f"{checkpoint}/commits/0"):
        no_events = spark.createDataFrame([], SCHEMAS["raw_events"])
        upsert(behavior.feat_behavioral(no_events, dim_leads, day))

    def publish(batch: DataFrame, batch_id: int) -> None:
        upsert(behavior.features_of(batch, dim_leads, day))

    writer = (behavior.lead_state(events, day).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return _start_with_state_on_disk(spark, writer.trigger(availableNow=True) if available_now else writer)


def _start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state has a row per lead, so it must not have to fit the executors' memory.

    A query takes its settings over as it starts, so the session gets its own back.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_staging(predictions: DataFrame, staged_table: str, quarantine_table: str, checkpoint: str,
                  available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Stage documents as they arrive, each on its own UTC score date; quarantine the rest."""
    staged = staging.stage_all_days(predictions)
    rejected = staging.rejected_predictions(predictions)
    w1 = (staged.writeStream.format("parquet").option("path", staged_table).partitionBy("score_date")
          .option("checkpointLocation", f"{checkpoint}/staged").outputMode("append"))
    w2 = (rejected.writeStream.format("parquet").option("path", quarantine_table)
          .option("checkpointLocation", f"{checkpoint}/rejected").outputMode("append"))
    if available_now:
        w1, w2 = w1.trigger(availableNow=True), w2.trigger(availableNow=True)
    return w1.start(), w2.start()


def start_call_list_upsert(predictions: DataFrame, dim_leads: DataFrame, dim_customers: DataFrame,
                           arguments: DataFrame, behaviour: DataFrame, as_of: DateLike, call_list_table: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the day's call list current as prediction documents arrive."""
    day = as_date(as_of)
    staged = staging.stage_scores(predictions, day)
    winners = mart.dedup_by_customer(mart.scored_candidates(staged, dim_leads, dim_customers, day))
    args = mart.top_arguments(arguments, day)
    behav = behaviour.select("score_date", "lead_id", "engagement_score", "days_since_last_engagement",
                             "answer_rate_90d", "w30d_n_events")

    def publish(batch: DataFrame, batch_id: int) -> None:
        exported = batch.where(F.col("lead_tier").isin(*mart.EXPORTED_TIERS))
        enriched = (exported.join(args, ["score_date", "lead_id"], "left")
                    .join(behav, ["score_date", "lead_id"], "left")
                    .withColumn("top_arguments", F.coalesce("top_arguments", F.array().cast("array<string>")))
                    .withColumn("max_argument_relevance", F.coalesce("max_argument_relevance", F.lit(0.0))))
        ranked = descending_rank(enriched, ["score_date", "broker_id"], "propensity_score", "broker_priority_rank")
        rows = ranked.withColumn("suggested_call_window",
                                 mart.call_window(F.col("answer_rate_90d"), F.col("days_since_last_engagement")))
        store.write_partitions(rows.select(*mart.MART_COLUMNS), call_list_table, cluster_cols=CALL_LIST_CLUSTER)

    writer = (winners.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
