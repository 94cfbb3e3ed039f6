"""Helpers that compare query results with DuckDB, row by row."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["leads", "raw_events", "lead_products", "crm_profiles", "dim_leads", "dim_customers",
          "stg_lead_arguments", "propensity_predictions"]
#: Statements over published call lists.
FROM_CALL_LISTS = ["call_list_outcomes", "crm_sync_delta", "opt_out_erasure"]
SQL_DIR = Path(__file__).resolve().parents[1] / "leadcast" / "plans" / "sql"


def duck(tables_dir: str, sql: str, call_lists: str | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    if call_lists:
        con.execute(f"CREATE TABLE call_lists AS {call_lists}")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def assert_same_rows(spark_df, expected: list[tuple]):
    got = rows_of(spark_df)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got {g}\nwant {w}"
