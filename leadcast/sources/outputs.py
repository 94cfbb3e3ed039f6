"""Schemas of the tables the daily jobs publish."""

from __future__ import annotations

from pyspark.sql import types as T

from leadcast.operators.behavior import FEAT_BEHAVIORAL_COLUMNS
from leadcast.operators.mart import MART_COLUMNS

S, D, L, I, DT = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.DateType()


def _types_for(columns: list[str], special: dict[str, T.DataType], default: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(c, special.get(c, default), True) for c in columns])


FEAT_BEHAVIORAL_SCHEMA = _types_for(
    FEAT_BEHAVIORAL_COLUMNS,
    {"lead_id": S, "score_date": DT, "answer_rate_90d": D, "days_since_last_engagement": I, "engagement_score": D},
    L)

MART_SCHEMA = _types_for(
    MART_COLUMNS,
    {"propensity_score": D, "top_arguments": T.ArrayType(S, True), "max_argument_relevance": D,
     "engagement_score": D, "days_since_last_engagement": I, "answer_rate_90d": D, "w30d_n_events": L,
     "broker_priority_rank": I, "score_date": DT},
    S)

STAGED_SCHEMA = T.StructType([
    T.StructField("lead_id", S), T.StructField("propensity_score", D), T.StructField("model_version", S),
    T.StructField("score_date", DT), T.StructField("lead_tier", S)])

QUARANTINE_SCHEMA = T.StructType([T.StructField("prediction", S), T.StructField("reason", S)])
