"""CSV sources, the NULL tax-id option, and hand-built edge cases of the feature builders."""

from __future__ import annotations

import datetime as dt
import tempfile

from leadcast.operators import behavior, features
from leadcast.plans import training
from leadcast.sources.tables import TABLES_FOR_TRAINING, Tables, write_csv

from comparison import rows_of


def test_training_matrix_from_csv_equals_parquet(spark, sf01, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    t = Tables(spark, sf01)
    for name in TABLES_FOR_TRAINING:
        write_csv(getattr(t, name), f"{folder}/{name}.csv")
    from_csv = training.training_feature_matrix(spark, folder, fmt="csv")
    from_parquet = training.training_feature_matrix(spark, sf01)
    assert rows_of(from_csv) == rows_of(from_parquet)


def test_rfm_edge_cases(spark):
    # made-up leads at the bin edges
    day = dt.date(2024, 6, 30)
    rows = [("A", day - dt.timedelta(days=7), 1, 499.99), ("B", day - dt.timedelta(days=8), 2, 500.0),
            ("C", day - dt.timedelta(days=900), 80, 15000.0), ("D", day + dt.timedelta(days=3), 5, 2000.0),
            ("E", day - dt.timedelta(days=30), 15, -10.0), ("F", None, None, None)]
    leads = spark.createDataFrame(rows, "lead_id string, last_contact_date date, n_contacts_total bigint, "
                                        "total_premium_brl double")
    got = {r["lead_id"]: r for r in features.rfm_features(leads, day).collect()}
    assert (got["A"]["recency_days"], got["A"]["monetary_tier"], got["A"]["rfm_composite"]) == (7, 0.0, 2.0)
    assert abs(got["B"]["rfm_composite"] - 7 / 3) < 1e-12
    assert (got["C"]["recency_days"], got["C"]["frequency_contacts"], got["C"]["monetary_tier"]) == (730, 50, 4.0)
    assert got["D"]["recency_days"] == 0 and got["D"]["rfm_composite"] is None
    assert got["E"]["monetary_tier"] is None and got["E"]["monetary_premium"] == 0.0
    assert all(got["F"][c] is None for c in ("recency_days", "frequency_contacts", "monetary_premium"))


def test_window_edges_both_variants(spark):
    # one made-up lead with events at -1 (future), 0, 7, 8, 30, 31, 90 and 91 days ago
    day = dt.date(2024, 6, 30)
    rows = [("L1", day - dt.timedelta(days=n), "QUOTE_VIEWED", "EMAIL") for n in (-1, 0, 7, 8, 30, 31, 90, 91)]
    events = spark.createDataFrame(rows, "lead_id string, event_date date, event_type string, channel string")
    train = behavior.training_behavior(events, day).first()
    assert (train["w7d_n_events"], train["w30d_n_events"], train["w90d_n_events"]) == (3, 5, 7)
    daily = behavior.daily_window_aggregates(events, day).first()
    assert (daily["w7d_n_events"], daily["w30d_n_events"], daily["w90d_n_events"]) == (2, 4, 6)
    past = behavior.training_behavior(events, day, past_only=True).first()
    assert past["days_since_last_engagement"] == 0 and past["w7d_n_events"] == 2


def test_engagement_score_caps(spark):
    day = dt.date(2024, 6, 30)
    dim = spark.createDataFrame([("L1", "OPEN", day - dt.timedelta(days=1)), ("L2", "OPEN", day - dt.timedelta(days=1)),
                                 ("L3", "OPEN", day - dt.timedelta(days=1))],
                                "lead_id string, status string, partition_date date")
    rows = [("L1", day, "QUOTE_VIEWED", "EMAIL")] + [("L2", day, "QUOTE_VIEWED", "EMAIL")] * 8
    events = spark.createDataFrame(rows, "lead_id string, event_date date, event_type string, channel string")
    got = {r["lead_id"]: r["engagement_score"] for r in behavior.feat_behavioral(events, dim, day).collect()}
    assert got == {"L1": 13.0, "L2": 100.0, "L3": 0.0}
