"""Date-partitioned Parquet tables: the feature table, the call list and the quarantine.

* Writes replace the partitions present in the output (dynamic partition overwrite)
  and empty the written dates that have no rows now, so rerunning a day never
  duplicates rows, keeps stale ones or touches other days.
* Readers must name a partition; the filter on the partition column prunes every
  other folder before any file is opened.
* Partition listing and the retention purge use the Hadoop file system of the
  table, so they cost one directory listing, not a scan.  The purge deletes whole
  ``<column>=<date>`` folders, and only inside a table folder this library created
  (it carries a marker file written on first use).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadcast.functions.columns import DateLike, as_date
from leadcast.session import materialize

TABLE_MARKER = "_leadcast_table"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def _mark_table(spark: SparkSession, path: str) -> None:
    jpath, fs = _fs(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath, TABLE_MARKER)
    if not fs.exists(marker):
        fs.mkdirs(jpath)
        fs.create(marker, True).close()


def is_table(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath, TABLE_MARKER)))


def write_partitions(df: DataFrame, path: str, partition_col: str = "score_date",
                     cluster_cols: list[str] | None = None, dates: list[_dt.date] | None = None) -> None:
    """Overwrite the partitions present in ``df`` and leave every other partition as it is.

    ``dates`` are those that ``df`` was computed for: a stored one without rows in ``df`` is emptied.
    With clustering columns, tasks take ranges of them, so each file covers few of their values
    and readers can skip the others by Parquet's min/max statistics.
    """
    spark = df.sparkSession
    _mark_table(spark, path)
    stored = set(stored_dates(spark, path, partition_col)) & set(dates or [])
    before = {d: _files(spark, f"{path}/{partition_col}={d}") for d in stored}
    if cluster_cols:
        df = df.repartitionByRange(partition_col, *cluster_cols)
    ordered = df.sortWithinPartitions(partition_col, *(cluster_cols or []))
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    for day, files in before.items():
        folder = f"{path}/{partition_col}={day}"
        if _files(spark, folder) == files:  # not replaced, so the day has no rows now
            spark.createDataFrame([], df.drop(partition_col).schema).write.mode("overwrite").parquet(folder)


def upsert_rows(changed: DataFrame, path: str, schema: T.StructType, key: str, buckets: int,
                partition_col: str = "score_date") -> None:
    """Replace or add the rows of the changed keys, in a table laid out by date and bucket of keys.

    Only the buckets that hold a changed key are read and written. Running it again changes nothing.
    """
    spark = changed.sparkSession
    _mark_table(spark, path)
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    changed = materialize(changed.withColumn("bucket", bucket))
    touched = [(r[0], r[1]) for r in changed.select(partition_col, "bucket").distinct().collect()]
    stored = [d for d in {t[0] for t in touched} if d in stored_dates(spark, path, partition_col)]
    rows = changed
    if stored:
        old = spark.read.schema(T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)
        old = old.where(F.col(partition_col).isin(stored) & F.col("bucket").isin([b for _, b in touched]))
        old = old.join(changed.select(partition_col, "bucket").distinct(), [partition_col, "bucket"], "left_semi")
        kept = old.join(changed.select(partition_col, key), [partition_col, key], "left_anti")
        rows = materialize(kept.select(*changed.columns).unionByName(changed))  # read before it is replaced
    (rows.repartition(partition_col, "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col, "bucket").parquet(path))


def erase_keys(keys: DataFrame, path: str, schema: T.StructType, key: str, partition_col: str = "score_date",
               cluster_cols: list[str] | None = None) -> list[tuple[_dt.date, int, int]]:
    """Delete all stored rows with a key in ``keys``; returns (date, rows erased, rows kept) of each stored date.

    Only dates with such rows are rewritten, with their layout by bucket if they have one. All
    other rows stay as they are. Running it again erases what a stopped run has left.
    """
    spark = keys.sparkSession
    days = stored_dates(spark, path, partition_col)
    if not days:
        return []
    bucketed = any(name.startswith("bucket=") for name in _files(spark, f"{path}/{partition_col}={days[0]}"))
    layout = [partition_col, *(["bucket"] if bucketed else [])]
    rows = spark.read.schema(T.StructType([*schema.fields, *([T.StructField("bucket", T.IntegerType())] if bucketed else [])])).parquet(path)
    marked = rows.join(keys.select(key, F.lit(True).alias("_erased")).distinct(), key, "left")
    counts = sorted(tuple(r) for r in marked.groupBy(partition_col).agg(F.count("_erased"), F.count_if(F.col("_erased").isNull())).collect())
    touched = [day for day, erased, _ in counts if erased]
    if touched:
        kept = materialize(marked.where(F.col(partition_col).isin(touched) & F.col("_erased").isNull())
                           .select(*schema.fieldNames(), *layout[1:]))  # read before it is replaced
        if bucketed:
            emptied = marked.where(F.col("_erased")).select(*layout).distinct().join(kept, layout, "left_anti").collect()
            (kept.repartition(*layout).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*layout).parquet(path))
            for day, bucket in emptied:
                spark.createDataFrame([], kept.drop(*layout).schema).write.mode("overwrite").parquet(
                    f"{path}/{partition_col}={day}/bucket={bucket}")
        else:
            write_partitions(kept, path, partition_col, cluster_cols, touched)
    return counts


def _files(spark: SparkSession, folder: str) -> set[str]:
    jpath, fs = _fs(spark, folder)
    return {status.getPath().getName() for status in fs.listStatus(jpath)}


def finished_dates(spark: SparkSession, path: str, run: str) -> set[_dt.date]:
    """Dates that the backfill named ``run`` has written to a table so far."""
    jpath, fs = _fs(spark, f"{path}/_backfills/{run}")
    return {_dt.date.fromisoformat(name) for name in _files(spark, f"{path}/_backfills/{run}")} if fs.exists(jpath) else set()


def finish_dates(spark: SparkSession, path: str, run: str, dates: list[_dt.date]) -> None:
    """Note that the backfill named ``run`` has written these dates."""
    for day in dates:
        jpath, fs = _fs(spark, f"{path}/_backfills/{run}/{day}")
        fs.create(jpath, True).close()


def stored_dates(spark: SparkSession, path: str, partition_col: str = "score_date") -> list[_dt.date]:
    """Dates of the partitions currently stored (one directory listing)."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    dates = []
    prefix = f"{partition_col}="
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            try:
                dates.append(_dt.date.fromisoformat(name[len(prefix):]))
            except ValueError:
                continue
    return sorted(dates)


def read_partition(spark: SparkSession, path: str, schema: T.StructType, day: DateLike | None,
                   partition_col: str = "score_date") -> DataFrame:
    """Rows of one stored date; a call without a date fails before anything is read.

    A date never written gives an empty frame with the table's schema.
    """
    if day is None:
        raise ValueError(f"{partition_col} is required to read a stored partition")
    wanted = as_date(day, partition_col)
    if wanted not in stored_dates(spark, path, partition_col):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path).where(F.col(partition_col) == F.lit(wanted))
    return df.select(*schema.fieldNames())


def read_range(spark: SparkSession, path: str, schema: T.StructType, start: DateLike, end: DateLike,
               partition_col: str = "score_date") -> DataFrame:
    """Rows of the stored dates from ``start`` to ``end``."""
    lo, hi = as_date(start, "start"), as_date(end, "end")
    if not any(lo <= d <= hi for d in stored_dates(spark, path, partition_col)):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path).where(F.col(partition_col).between(F.lit(lo), F.lit(hi)))
    return df.select(*schema.fieldNames())


def purge_before(spark: SparkSession, path: str, cutoff: DateLike, partition_col: str = "score_date") -> list[_dt.date]:
    """Delete whole partitions dated before ``cutoff``; returns the dates removed.

    Only folders named ``<partition_col>=<date>`` inside a table written by this library are removed.
    """
    limit = as_date(cutoff, "cutoff")
    if not is_table(spark, path):
        return []
    jpath, fs = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    removed = []
    for day in stored_dates(spark, path, partition_col):
        if day < limit:
            fs.delete(jvm.org.apache.hadoop.fs.Path(jpath, f"{partition_col}={day.isoformat()}"), True)
            removed.append(day)
    return removed


def partition_counts(spark: SparkSession, path: str, schema: T.StructType,
                     partition_col: str = "score_date") -> DataFrame:
    """Row count of every stored partition."""
    if not stored_dates(spark, path, partition_col):
        return spark.createDataFrame([], f"{partition_col} date, n_rows bigint")
    return (spark.read.schema(schema).parquet(path).groupBy(partition_col)
            .agg(F.count(F.lit(1)).alias("n_rows")))
