"""Evaluation jobs over stored scores: curves, cut-offs, metrics, tiers and calibration maps.

The scored set is the day's staged scores of one model version joined to the lead
outcomes; every joined row counts, repeats included.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.functions.columns import DateLike, as_date, tier
from leadcast.model.isotonic import isotonic_map
from leadcast.operators import metrics, staging
from leadcast.session import materialize, prepare_session
from leadcast.sources.tables import Tables

DEFAULT_SCORE_DATE = _dt.date(2024, 6, 30)
#: Model version evaluated when none is named.
DEFAULT_MODEL_VERSION = "gbt-2024.06.1"


def scored_set(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_SCORE_DATE,
               version: str | None = DEFAULT_MODEL_VERSION, all_versions: bool = False) -> DataFrame:
    """Staged scores of ``as_of`` (one model version, or all) joined to outcomes: lead_id, score, label."""
    t = Tables(spark, tables_dir)
    staged = staging.stage_scores(t.propensity_predictions, as_of)
    if not all_versions:
        staged = staged.where(F.col("model_version") == F.lit(version))
    outcomes = t.leads.select("lead_id", F.col("converted").alias("label"))
    return staged.join(outcomes, "lead_id", "inner").select(
        "lead_id", F.col("propensity_score").alias("score"), "label", "model_version", "lead_tier", "score_date")


def capture_curve(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_SCORE_DATE,
                  version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Cumulative share of converters and of leads at or above each distinct score."""
    prepare_session(spark)
    return metrics.capture_curve(scored_set(spark, tables_dir, as_of, version))


def capture_thresholds(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_SCORE_DATE,
                       version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Cut-offs capturing 50, 90 and 95% of converters, the share of leads each takes, and the base rate."""
    prepare_session(spark)
    values = metrics.thresholds_or_fail(scored_set(spark, tables_dir, as_of, version))
    return spark.createDataFrame([tuple(values[c] for c in metrics.THRESHOLD_COLUMNS)],
                                 ", ".join(f"{c} double" for c in metrics.THRESHOLD_COLUMNS))


def evaluate_scores(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_SCORE_DATE,
                    version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """AUROC, average precision, base rate and top-decile lift of stored scores."""
    prepare_session(spark)
    return metrics.evaluate(scored_set(spark, tables_dir, as_of, version)).select(*metrics.METRIC_COLUMNS)


def evaluate_by_model_version(spark: SparkSession, tables_dir: str,
                              as_of: DateLike = DEFAULT_SCORE_DATE) -> DataFrame:
    """The same metrics per model version on one day, champion against challenger."""
    prepare_session(spark)
    scored = scored_set(spark, tables_dir, as_of, all_versions=True)
    return metrics.evaluate(scored, ["model_version"]).select("model_version", "n_rows", *metrics.METRIC_COLUMNS)


def tier_by_capture_thresholds(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_SCORE_DATE,
                               version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Tier scored leads with their own capture cut-offs: HOT holds half the converters, HOT+WARM 90%."""
    prepare_session(spark)
    scored = scored_set(spark, tables_dir, as_of, version)
    cuts = metrics.thresholds_or_fail(scored)
    return scored.select("lead_id", F.bround("score", 6).alias("propensity_score"),
                         tier(F.col("score"), cuts["t50"], cuts["t90"]).alias("lead_tier"),
                         F.lit(as_date(as_of)).alias("score_date"))


def tier_conversion_summary(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_SCORE_DATE,
                            version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Leads, converters and capture per staging tier, to assess how efficient the cut-offs are."""
    prepare_session(spark)
    return metrics.tier_summary(scored_set(spark, tables_dir, as_of, version))


def isotonic_calibration_map(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_SCORE_DATE,
                             version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Isotonic calibration of stored scores against outcomes: one row per distinct score."""
    prepare_session(spark)
    counts = materialize(metrics.score_counts(scored_set(spark, tables_dir, as_of, version), []))
    return isotonic_map(counts).select(F.col("score").alias("propensity_score"), F.col("n").alias("n_leads"),
                                       F.col("p").alias("n_converters"), "calibrated_score")


def approx_capture_thresholds(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_SCORE_DATE,
                              version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Capture thresholds from approximate converter-score quantiles, for scored sets too large to sort."""
    prepare_session(spark)
    values = metrics.approx_capture_thresholds(scored_set(spark, tables_dir, as_of, version))
    return spark.createDataFrame([tuple(float(values[c]) for c in metrics.THRESHOLD_COLUMNS)],
                                 ", ".join(f"{c} double" for c in metrics.THRESHOLD_COLUMNS))


def approx_lift_top10(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_SCORE_DATE,
                      version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Top-decile lift of stored scores using an approximate 90th percentile."""
    prepare_session(spark)
    values = metrics.approx_lift(scored_set(spark, tables_dir, as_of, version))
    return spark.createDataFrame([(float(values["p90"]), float(values["lift_top10"]), float(values["base_rate"]))],
                                 "p90 double, lift_top10 double, base_rate double")


def lead_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day score drift (population stability index) of every model version's staged scores.

    A sudden jump flags a broken prediction batch before its call list is published.
    """
    prepare_session(spark)
    staged = staging.stage_all_days(Tables(spark, tables_dir).propensity_predictions)
    return metrics.score_drift(staged)
