"""Training-side jobs: per-lead features, the category vocabulary and the feature matrices."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.functions.columns import DateLike, as_date
from leadcast.operators import behavior, features, leads
from leadcast.session import fresh_store, prepare_session
from leadcast.sources.store import path_exists
from leadcast.sources.tables import Tables

#: Reference date of the training features when none is given.
DEFAULT_REFERENCE_DATE = _dt.date(2024, 6, 30)


def rfm_features(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and monetary features per lead, with a premium tier and an RFM composite."""
    prepare_session(spark)
    return features.rfm_features(Tables(spark, tables_dir).leads, as_of)


def behavioral_features(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE) -> DataFrame:
    """Training behaviour features per lead over all of its events (future-dated events included)."""
    prepare_session(spark)
    return behavior.training_behavior(Tables(spark, tables_dir).raw_events, as_of)


def behavioral_features_past_only(spark: SparkSession, tables_dir: str,
                                  as_of: DateLike = DEFAULT_REFERENCE_DATE) -> DataFrame:
    """Training behaviour features ignoring events dated after ``as_of``, so nothing leaks from the future."""
    prepare_session(spark)
    return behavior.training_behavior(Tables(spark, tables_dir).raw_events, as_of, past_only=True)


def point_in_time_training_set(spark: SparkSession, tables_dir: str, start: DateLike = _dt.date(2024, 6, 21),
                               end: DateLike = DEFAULT_REFERENCE_DATE, horizon: int = 7) -> DataFrame:
    """Behaviour of each active lead as known on the morning of each date, and whether it converted from then on.

    ``converted`` is 1 if a snapshot of the ``horizon`` days from that date on has the status
    CONVERTED. Dates whose horizon the snapshots do not cover yet give no rows.
    """
    prepare_session(spark)
    t = Tables(spark, tables_dir)
    first, last = as_date(start, "start"), as_date(end, "end")
    newest = t.dim_leads.agg(F.max("partition_date")).first()[0]
    covered = min(last, newest - _dt.timedelta(days=horizon - 1)) if newest else first
    known = behavior.known_that_morning(t.raw_events, t.dim_leads, first, max(covered, first))
    if newest is None or covered < first:
        known = known.where(F.lit(False))
    conversions = (t.dim_leads.where((F.col("status") == "CONVERTED") & (F.col("partition_date") >= F.lit(first)))
                   .groupBy("lead_id").agg(F.collect_set("partition_date").alias("_days")))
    converted = F.exists("_days", lambda d: d.between(F.col("score_date"), F.date_add("score_date", horizon - 1)))
    return known.join(conversions, "lead_id", "left").select(
        *known.columns, F.coalesce(converted, F.lit(False)).cast("int").alias("converted"))


def product_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active product portfolio per lead: one flag per product code and the number of active products."""
    prepare_session(spark)
    return features.product_features(Tables(spark, tables_dir).lead_products)


def crm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded CRM attributes per lead: income band, age group, one-hot segment and source."""
    prepare_session(spark)
    return features.crm_features(Tables(spark, tables_dir).crm_profiles)


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category vocabularies behind the matrix's map features, one row per kind and value."""
    prepare_session(spark)
    t = Tables(spark, tables_dir)
    return features.derive_vocabulary(t.lead_products, t.crm_profiles).to_frame(spark)


def validate_lead_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, repeated and unknown lead ids per feature input table."""
    prepare_session(spark)
    t = Tables(spark, tables_dir)
    return features.lead_key_checks(t.leads, {"raw_events": t.raw_events, "lead_products": t.lead_products,
                                              "crm_profiles": t.crm_profiles})


def build_training_matrix(spark: SparkSession, tables: Tables, as_of: DateLike = DEFAULT_REFERENCE_DATE,
                          vocabulary: features.Vocabulary | None = None):
    """The labelled training matrix and the vocabulary it was built with.  Fails on invalid lead keys."""
    features.require_valid_leads(tables.leads)
    vocab = vocabulary or features.derive_vocabulary(tables.lead_products, tables.crm_profiles)
    matrix = features.feature_matrix(tables.leads, tables.raw_events, tables.lead_products, tables.crm_profiles,
                                     as_of, vocab)
    return matrix, vocab


def build_scoring_matrix(spark: SparkSession, tables: Tables, vocabulary: features.Vocabulary,
                         as_of: DateLike = DEFAULT_REFERENCE_DATE) -> DataFrame:
    """The unlabelled matrix of the day's active leads, with map keys frozen to ``vocabulary``."""
    population = leads.active_leads(tables.dim_leads, as_of)
    return features.feature_matrix(tables.leads, tables.raw_events, tables.lead_products, tables.crm_profiles,
                                   as_of, vocabulary, with_label=False, population=population)


def training_feature_matrix(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE,
                            fmt: str = "parquet", vocabulary_path: str | None = None) -> DataFrame:
    """The flat numeric training matrix: one row per lead, gaps filled, label attached.

    The category vocabulary it was built with is saved to ``vocabulary_path`` (or a new
    folder under the store root), where scoring jobs load it.
    """
    prepare_session(spark)
    matrix, vocab = build_training_matrix(spark, Tables(spark, tables_dir, fmt), as_of)
    save_vocabulary(spark, vocab, vocabulary_path or fresh_store(spark, "category_vocabulary"))
    return matrix


def save_vocabulary(spark: SparkSession, vocabulary: features.Vocabulary, path: str) -> None:
    vocabulary.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)


def load_vocabulary(spark: SparkSession, path: str) -> features.Vocabulary:
    return features.Vocabulary.from_frame(spark.read.parquet(path))


def scoring_feature_matrix(spark: SparkSession, tables_dir: str, vocabulary_path: str,
                           as_of: DateLike = DEFAULT_REFERENCE_DATE) -> DataFrame:
    """The day's scoring matrix for active leads, with the vocabulary that the training run saved.

    Fails where no vocabulary is saved: one derived from the day's data would shift the features.
    """
    prepare_session(spark)
    if not path_exists(spark, vocabulary_path):
        raise FileNotFoundError(f"no saved vocabulary in {vocabulary_path}: build the training matrix first")
    return build_scoring_matrix(spark, Tables(spark, tables_dir), load_vocabulary(spark, vocabulary_path), as_of)
