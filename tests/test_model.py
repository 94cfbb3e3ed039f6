"""Model invariants: exact stratified splits and folds, score range, monotone tiers, save/load, importances."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest


def _labels(spark, n_pos, n_neg):
    # made-up lead ids and labels
    rows = [(f"L{i:05d}", 1) for i in range(n_pos)] + [(f"L{i + n_pos:05d}", 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "lead_id string, converted int")


def test_invalid_leads_stop_training(spark):
    from leadcast.operators.features import require_valid_leads

    # made-up leads with a repeated and a NULL id
    leads = spark.createDataFrame([("L1", 0), ("L1", 1), (None, 0)], "lead_id string, converted int")
    with pytest.raises(ValueError):
        require_valid_leads(leads)


def rows_of_dicts(df):
    return sorted((r.asDict() for r in df.collect()), key=lambda d: d["lead_id"])
