"""Spark session helpers and shared storage locations.

The library never invents machine-local scratch space: stored tables go under
the folder named by ``leadcast.store.root`` (or Spark's warehouse folder), and
lineage cuts go to the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_ROOT_CONF = "leadcast.store.root"


def build_session(master: str = "local[*]", app_name: str = "leadcast", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way every job here expects: UTC, ANSI on, AQE on, no UI.

    Without ``shuffle_partitions`` the cluster's own setting holds.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on for a session created elsewhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def store_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs publish (feature table, call list, quarantine, models)."""
    root = spark.conf.get(STORE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_store(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the store root for one run of a job."""
    return f"{store_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one intermediate result feeds several branches of a plan (sampling,
    totals and the join back of a running total), so the upstream work runs once.
    The checkpoint goes to ``spark.checkpoint.dir``; when the session has none, a
    folder under the shared store root is set.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{store_root(spark)}/_checkpoints")
    return df.checkpoint(eager=True)
