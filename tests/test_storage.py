"""Stored tables: backfills match the daily runs, restarts resume, reruns replace, purges keep whole dates."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from leadcast.plans import warehouse as w
from leadcast.sources import store
from leadcast.sources.outputs import MART_SCHEMA

from comparison import assert_same_rows, rows_of


def _new_dir(scratch):
    return tempfile.mkdtemp(prefix="run-", dir=scratch)


def test_feature_backfill_resumes_and_reruns(spark, sf01, scratch):
    table = _new_dir(scratch) + "/feat"
    w.feat_behavioral_backfill(spark, sf01, "2024-06-27", "2024-06-28", table)
    assert store.stored_dates(spark, table) == [dt.date(2024, 6, 27), dt.date(2024, 6, 28)]
    full = rows_of(w.feat_behavioral_backfill(spark, sf01, "2024-06-27", "2024-06-30", table))
    assert rows_of(w.feat_behavioral_backfill(spark, sf01, "2024-06-27", "2024-06-30", table)) == full
    day29 = [r for r in full if r[1] == "2024-06-29"]
    assert rows_of(w.feat_behavioral_daily(spark, sf01, "2024-06-29", table)) == day29
    assert rows_of(w.feat_behavioral_backfill(spark, sf01, "2024-06-27", "2024-06-30", table)) == full


def test_mart_backfill_equals_daily_runs(spark, sf01, scratch):
    table = _new_dir(scratch) + "/calls"
    backfill = rows_of(w.mart_backfill(spark, sf01, "2024-06-28", "2024-06-30", table))
    for day in ("2024-06-28", "2024-06-29", "2024-06-30"):
        single = rows_of(w.build_call_list(spark, sf01, day))
        assert [r for r in backfill if r[-1] == day] == single


def test_publish_refuses_without_date_and_purges(spark, sf01, scratch):
    table = _new_dir(scratch) + "/calls"
    with pytest.raises(ValueError):
        w.publish_call_list(spark, sf01, None, table)
    with pytest.raises(ValueError):
        w.read_call_list(spark, table, None)
    w.mart_backfill(spark, sf01, "2024-06-21", "2024-06-29", table)
    kept_before = rows_of(w.read_call_list(spark, table, "2024-06-25"))
    out = w.publish_call_list(spark, sf01, "2024-06-30", table)
    assert rows_of(out) == rows_of(w.build_call_list(spark, sf01, "2024-06-30"))
    assert store.stored_dates(spark, table) == [dt.date(2024, 6, d) for d in range(23, 31)]
    assert rows_of(w.read_call_list(spark, table, "2024-06-25")) == kept_before
    assert store.purge_before(spark, table, "2024-06-23") == []
    assert w.read_call_list(spark, table, "2024-06-01").count() == 0


def test_rerun_replaces_partition(spark, sf01, scratch):
    table = _new_dir(scratch) + "/calls"
    first = rows_of(w.publish_call_list(spark, sf01, "2024-06-30", table))
    second = rows_of(w.publish_call_list(spark, sf01, "2024-06-30", table))
    assert first == second
    assert store.partition_counts(spark, table, MART_SCHEMA).collect()[0]["n_rows"] == len(first)


def test_rejected_and_staged_partition_the_documents(spark, odd):
    from leadcast.operators import staging
    from leadcast.sources.tables import Tables

    preds = Tables(spark, odd).propensity_predictions
    rejected = staging.rejected_predictions(preds).count()
    staged = staging.stage_all_days(preds).count()
    assert rejected + staged == preds.count()
