"""Changes between call lists, customer identities and stored cut-offs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadcast.operators import customers
from leadcast.plans import warehouse
from leadcast.sources import store
from leadcast.sources.tables import Tables

from comparison import assert_same_rows, rows_of


def test_identities_ignore_how_a_tax_id_is_typed(spark):
    # made-up tax ids
    rows = [(4, "123.456.789-01"), (2, " 12345678901"), (3, "12345678901x"), (7, "00000000000"), (6, "000.000.000-00"),
            (5, None), (8, "1234567890"), (9, "12.345.678/0001-99"), (1, "12345678000199")]
    got = {r.customer_id: (r.master_customer_id, r.n_records) for r in customers.identity_map(
        spark.createDataFrame(rows, "customer_id bigint, cpf_cnpj string")).collect()}
    assert got == {4: (2, 3), 2: (2, 3), 3: (2, 3), 7: (7, 1), 6: (6, 1), 5: (5, 1), 8: (8, 1), 9: (1, 2), 1: (1, 2)}


def test_erasure_keeps_the_layout_by_bucket(spark, scratch):
    path, schema = f"{scratch}/bucketed", "lead_id string, n int, score_date date"
    # made-up leads
    rows = spark.createDataFrame([(f"L{i}", i, dt.date(2024, 6, 29 + i % 2)) for i in range(12)], schema)
    store.upsert_rows(rows, path, rows.schema, "lead_id", 8)
    keys = spark.createDataFrame([("L1",), ("L1",), ("L3",), ("unknown",)], "lead_id string")
    assert store.erase_keys(keys, path, rows.schema, "lead_id") == [(dt.date(2024, 6, 29), 0, 6), (dt.date(2024, 6, 30), 2, 4)]
    store.upsert_rows(rows.where("lead_id = 'L5'").withColumn("n", F.lit(50)), path, rows.schema, "lead_id", 8)
    left = {r.lead_id: r.n for r in store.read_range(spark, path, rows.schema, "2024-06-29", "2024-06-30").collect()}
    assert left == {f"L{i}": 50 if i == 5 else i for i in range(12) if i not in (1, 3)}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_overflow_leads_go_to_free_brokers_best_first(spark, request, which):
    tables = request.getfixturevalue(which)
    t = Tables(spark, tables)
    fitted = warehouse.broker_capacity_call_list(spark, tables).collect()
    free = {r.broker_id: max(0, r.calls_per_day or 0) for r in t.broker_capacity.collect()}
    for r in fitted:
        if r.to_call and r.broker_id in free:
            free[r.broker_id] = max(0, free[r.broker_id] - 1)
    want = sorted((-r.propensity_score, r.lead_id) for r in fitted if not r.to_call)
    got = sorted(warehouse.overflow_lead_reassignment(spark, tables).collect(), key=lambda r: (-r.propensity_score, r.lead_id))
    assert [(-r.propensity_score, r.lead_id) for r in got] == want
    assert [r.reassigned for r in got] == [i < sum(free.values()) for i in range(len(got))]
    taken = Counter(r.to_broker_id for r in got if r.reassigned)
    assert all(n <= free[broker] for broker, n in taken.items())
    assert all(r.to_broker_id != r.from_broker_id and (r.to_broker_id is None) != r.reassigned for r in got)
