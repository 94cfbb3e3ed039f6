"""Staging of raw batch-prediction documents: parse, validate, clamp and tier.

Each prediction is one JSON document.  It is parsed once with ``from_json`` into
string fields, as the only element of an array, since the parser ignores text after
the first value.  A missing key, a JSON null or a truncated document gives NULL, a
quoted number still reads as a number, and nothing raises: bad documents are
excluded (and can be quarantined) instead of failing the run.  Parsing is a pure
projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadcast.functions.columns import DateLike, as_date, tier

#: Top-level keys read from every prediction document.
PREDICTION_KEYS = ("lead_id", "score", "model_version", "score_timestamp")
PREDICTION_SCHEMA = T.StructType([T.StructField(k, T.StringType(), True) for k in PREDICTION_KEYS])

#: Text accepted as a score: a JSON number, bare or quoted (surrounding spaces allowed).
JSON_NUMBER = r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
#: Text accepted as a time: an ISO-8601 date, with or without a time of day, seconds and an offset.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
#: Raw scores outside this range are treated as corrupt and rejected.
VALID_SCORE_RANGE = (-0.01, 1.01)
#: Default staging cut-offs on the raw score.
HOT_CUTOFF, WARM_CUTOFF = 0.42, 0.18



def parse_predictions(predictions: DataFrame) -> DataFrame:
    """Add lead_id, raw score, model_version, the score instant and its UTC date to each document."""
    docs = F.from_json(F.concat(F.lit("["), "prediction", F.lit("]")), T.ArrayType(PREDICTION_SCHEMA),
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    whole = F.col("prediction").rlike(r"(?s)^\s*\{.*\}\s*$") & (F.size("_docs") == 1)
    parsed = predictions.select("prediction", docs.alias("_docs")).select(
        "prediction", F.when(whole, F.get("_docs", F.lit(0))).alias("_doc"))
    time_text = F.col("_doc.score_timestamp")
    with_seconds = F.regexp_replace(time_text, r"^(.{10}[T ]\d{2}:\d{2})(Z|[+-].*)?$", "$1:00$2")
    ts = F.when(time_text.rlike(ISO_TIME), with_seconds.try_cast("timestamp"))
    score_text = F.col("_doc.score")
    score = F.when(score_text.rlike(JSON_NUMBER), score_text.try_cast("double"))
    return parsed.select(
        "prediction",
        F.col("_doc.lead_id").alias("lead_id"),
        score.alias("raw_score"),
        F.col("_doc.model_version").alias("model_version"),
        ts.alias("scored_at"),
        F.to_date(ts).alias("scored_on"),
    )


def _score_checks():
    lo, hi = VALID_SCORE_RANGE
    return [
        ("missing lead_id", F.col("lead_id").isNull()),
        ("missing or non-numeric score", F.col("raw_score").isNull()),
        ("score outside [-0.01, 1.01]", ~F.col("raw_score").between(F.lit(lo), F.lit(hi))),
    ]


def _validated(parsed: DataFrame, hot: float, warm: float) -> DataFrame:
    cond = None
    for _, failed in _score_checks():
        cond = ~failed if cond is None else cond & ~failed
    valid = parsed.where(cond)
    return valid.select(
        "lead_id",
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("raw_score"))).alias("propensity_score"),
        "model_version",
        F.col("scored_on").alias("score_date"),
        tier(F.col("raw_score"), hot, warm).alias("lead_tier"),
    )


def stage_scores(predictions: DataFrame, as_of: DateLike, end: DateLike | None = None,
                 hot: float = HOT_CUTOFF, warm: float = WARM_CUTOFF) -> DataFrame:
    """Valid documents scored (in UTC) on ``as_of`` (or any day up to ``end``), clamped to [0, 1] and tiered.

    Repeated documents give repeated rows; a lead scored by two model versions gives two rows.
    """
    lo = as_date(as_of)
    hi = lo if end is None else as_date(end, "end")
    parsed = parse_predictions(predictions).where(F.col("scored_on").between(F.lit(lo), F.lit(hi)))
    return _validated(parsed, hot, warm)


def stage_all_days(predictions: DataFrame, hot: float = HOT_CUTOFF, warm: float = WARM_CUTOFF) -> DataFrame:
    """Every valid document on the UTC date of its own timestamp (the streaming form of staging)."""
    parsed = parse_predictions(predictions).where(F.col("scored_on").isNotNull())
    return _validated(parsed, hot, warm)


def rejected_predictions(predictions: DataFrame) -> DataFrame:
    """Documents that can never pass staging, verbatim, with the first check each one fails."""
    parsed = parse_predictions(predictions)
    checks = _score_checks() + [("missing or unparseable score_timestamp", F.col("scored_at").isNull())]
    reason = None
    for text, failed in checks:
        reason = F.when(failed, F.lit(text)) if reason is None else reason.when(failed, F.lit(text))
    return parsed.select("prediction", reason.alias("reason")).where(F.col("reason").isNotNull())
