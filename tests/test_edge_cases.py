"""Hand-worked edge cases: staging values, deduplication, broker ranks, defaults and CRM encodings."""

from __future__ import annotations

import datetime as dt

from leadcast.operators import features, staging

DAY = dt.date(2024, 6, 30)


def _doc(lead, score, stamp="2024-06-30T06:00:00Z"):
    lead_text = "null" if lead is None else f'"{lead}"'
    return f'{{"lead_id":{lead_text},"score":{score},"model_version":"v1","score_timestamp":"{stamp}"}}'


def test_staging_values(spark):
    # made-up prediction documents around the validation and tier boundaries
    docs = [_doc("A", "1.005"), _doc("B", "0.42"), _doc("C", "0.18"), _doc("D", "-0.005"), _doc("E", "1.5"),
            _doc("F", "-0.02"), _doc("G", "null"), _doc(None, "0.5"), _doc("H", "0.5", "2024-06-29T06:00:00Z"),
            _doc("I", '"0.3"'), _doc("J", "0.5", "2024-06-30T21:00:00-03:00")]
    frame = spark.createDataFrame([(d,) for d in docs], "prediction string")
    got = {r["lead_id"]: (r["propensity_score"], r["lead_tier"]) for r in staging.stage_scores(frame, DAY).collect()}
    assert got == {"A": (1.0, "HOT"), "B": (0.42, "HOT"), "C": (0.18, "WARM"), "D": (0.0, "COLD"),
                   "I": (0.3, "WARM")}
    next_day = {r["lead_id"] for r in staging.stage_scores(frame, DAY + dt.timedelta(days=1)).collect()}
    assert next_day == {"J"}
    reasons = {r["prediction"]: r["reason"] for r in staging.rejected_predictions(frame).collect()}
    assert set(reasons) == {docs[4], docs[5], docs[6], docs[7]}


def _candidates(spark, rows):
    schema = ("score_date date, lead_id string, cpf_cnpj string, propensity_score double, model_version string, "
              "lead_tier string, customer_id bigint, broker_id string, assigned_to string, product_target string, "
              "customer_name string, uf string, customer_segment string")
    return spark.createDataFrame([(DAY, *r, 1, r[0][:2], "a", "AUTO", "n", "SP", "s") for r in rows], schema)


def test_broker_ranks_share_ties_and_leave_gaps(spark):
    from leadcast.functions.ranking import descending_rank

    rows = [("A", "B1", 0.9), ("B", "B1", 0.9), ("C", "B1", 0.5), ("D", None, 0.4), ("E", None, 0.6)]
    df = spark.createDataFrame(rows, "lead_id string, broker_id string, score double")
    ranks = {r["lead_id"]: r["rank"] for r in descending_rank(df, ["broker_id"], "score").collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3, "E": 1, "D": 2}


def test_crm_encodings(spark):
    # made-up CRM rows at the age and income-band edges
    ages = [0, 25, 26, 60, 61, 120, 121, None]
    bands = ["A", "E", "X", None, " C", "b", "C", "B"]
    rows = [(f"L{i}", "SME", "RETENTION", a, b) for i, (a, b) in enumerate(zip(ages, bands))]
    df = spark.createDataFrame(rows, "lead_id string, broker_segment string, lead_source string, "
                                     "customer_age int, customer_income_band string")
    got = {r["lead_id"]: (r["age_group"], r["income_band"]) for r in features.crm_features(df).collect()}
    assert [got[f"L{i}"][0] for i in range(8)] == [None, 0.0, 1.0, 3.0, 4.0, 4.0, None, None]
    assert [got[f"L{i}"][1] for i in range(8)] == [4.0, 0.0, -1.0, -1.0, -1.0, -1.0, 2.0, 3.0]
