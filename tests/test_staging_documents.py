"""Staging of generated prediction documents against DuckDB's JSON functions.

Every document is made up for the test: keys in any order, with or without spaces,
scores as numbers, exponents, quoted numbers, nulls, text or out of range, timestamps
with Z, +00:00 or -03:00, missing keys and truncated documents.
"""

from __future__ import annotations

import json
import tempfile

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leadcast.operators import staging

from comparison import SQL_DIR, assert_same_rows

ABSENT = object()
scores = st.one_of(
    st.floats(-1.0, 2.0, allow_nan=False).map(lambda x: round(x, 6)),
    st.sampled_from([0.42, 0.18, 1.005, -0.005, -0.01, 1.01, 1.5, -0.2, 0.0, 1.0]),
    st.floats(0, 1, allow_nan=False).map(lambda x: f"{x:.3e}").map(lambda t: ("raw", t)),
    st.floats(0, 1, allow_nan=False).map(lambda x: f"{x:.6f}"),
    st.sampled_from([None, "n/a", "", "1d", "NaN", True, ABSENT]),
)
stamps = st.one_of(
    st.tuples(st.integers(27, 30), st.integers(0, 23), st.sampled_from(["Z", "+00:00", "-03:00", ".123456+00:00"]))
    .map(lambda t: f"2024-06-{t[0]:02d}T{t[1]:02d}:15:00{t[2]}"),
    st.sampled_from([None, "not a time", ABSENT]),
)
documents = st.tuples(
    st.one_of(st.sampled_from(["L000000000001", "L000000000002", "L000000000003"]), st.sampled_from([None, ABSENT])),
    scores, st.sampled_from(["gbt-2024.06.1", "gbt-2024.06.2-challenger", None, ABSENT]), stamps,
    st.permutations(range(4)), st.booleans(), st.integers(0, 12),
)


def _render(doc) -> str:
    lead, score, version, stamp, order, spaced, cut = doc
    fields = [("lead_id", lead), ("score", score), ("model_version", version), ("score_timestamp", stamp)]
    parts = []
    for i in order:
        key, value = fields[i]
        if value is ABSENT:
            continue
        if isinstance(value, tuple):
            text = value[1]
        else:
            text = json.dumps(value)
        parts.append(f'"{key}":{" " if spaced else ""}{text}')
    text = "{" + (", " if spaced else ",").join(parts) + "}"
    return text[:-cut] if cut > 9 else text


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(documents, min_size=1, max_size=40))
def test_staging_matches_duckdb(spark, docs):
    texts = [_render(d) for d in docs]
    frame = spark.createDataFrame([(t,) for t in texts], "prediction string")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute("CREATE TABLE propensity_predictions (prediction VARCHAR)")
    con.executemany("INSERT INTO propensity_predictions VALUES (?)", [(t,) for t in texts])
    expected = con.execute((SQL_DIR / "stg_propensity_scores_all_days.sql").read_text()).fetchall()
    assert_same_rows(staging.stage_all_days(frame), expected)
    assert staging.rejected_predictions(frame).count() + len(expected) == len(texts)
