"""Stored dates that are replaced, vocabularies of any size, strict parsing, and the patience rule.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from leadcast.operators import features, metrics, staging
from leadcast.plans import warehouse
from leadcast.sources import store
from leadcast.sources.outputs import FEAT_BEHAVIORAL_SCHEMA

from comparison import rows_of

DAY = dt.date(2024, 6, 29)


def test_an_empty_rerun_empties_its_date(spark, scratch):
    table = tempfile.mkdtemp(prefix="run-", dir=scratch) + "/table"
    rows = spark.createDataFrame([("a", DAY), ("b", DAY + dt.timedelta(days=1))], "lead_id string, score_date date")
    store.write_partitions(rows, table, dates=[DAY])
    store.write_partitions(rows.where("lead_id = 'none'"), table, dates=[DAY])
    left = spark.read.schema(rows.schema).parquet(table)
    assert [r.lead_id for r in left.collect()] == ["b"]


def test_backfill_replaces_faulty_rows_and_resumes_by_name(spark, sf01, scratch):
    table = tempfile.mkdtemp(prefix="run-", dir=scratch) + "/features"
    right = rows_of(warehouse.feat_behavioral_backfill(spark, sf01, DAY, DAY, table, run="first"))
    faulty = store.read_partition(spark, table, FEAT_BEHAVIORAL_SCHEMA, DAY).limit(1).checkpoint()
    store.write_partitions(faulty, table)
    resumed = warehouse.feat_behavioral_backfill(spark, sf01, DAY, DAY, table, run="first")
    assert resumed.count() == 1  # this run had finished the date
    assert rows_of(warehouse.feat_behavioral_backfill(spark, sf01, DAY, DAY, table)) == right


def test_product_features_take_more_than_ten_thousand_codes(spark):
    n = 10_001
    products = spark.range(n).selectExpr("concat('L', id % 7) lead_id", "concat('P', id) product_code", "1 is_active")
    found = features.product_features(products).collect()
    assert sum(r.n_active_products for r in found) == n
    assert all(len(r.has_product) == n for r in found)


@pytest.mark.parametrize("document, staged", [
    ('{"lead_id":"L1","score":0.5,"score_timestamp":"2024-06-29T01:00:00Z"}', True),
    ('{"lead_id":"L1","score":0.5,"score_timestamp":"2024-06-29T01:00Z"}', True),
    ('{"lead_id":"L1","score":0.5,"score_timestamp":"2024-06-29T01:00:00Z"} and more', False),
    ('{"lead_id":"L1","score":0.5,"score_timestamp":"2024-06-29T01:00:00Z"},{"lead_id":"L2"}', False),
    ("{'lead_id':'L1','score':0.5,'score_timestamp':'2024-06-29T01:00:00Z'}", False),
    ('{"lead_id":"L1","score":0.5,"score_timestamp":"10:00:00"}', False),
    ("", False), (None, False),
])
def test_only_whole_documents_with_a_full_date_are_staged(spark, document, staged):
    frame = spark.createDataFrame([(document,)], "prediction string")
    assert staging.stage_all_days(frame).count() == staged
    assert staging.rejected_predictions(frame).count() == (not staged)


def test_an_empty_scored_set_gives_one_row(spark):
    row, = metrics.evaluate(spark.createDataFrame([], "score double, label int")).collect()
    assert row.n_rows == 0 and row.auroc is None
