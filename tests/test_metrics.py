"""Score metrics: DuckDB SQL on the tables, a hand-worked ten-row case, brute force and bounds."""

from __future__ import annotations

import numpy as np
import pytest
from leadcast.operators import metrics
from leadcast.plans import evaluation as ev

from comparison import assert_same_rows

JOBS = ["capture_curve", "capture_thresholds", "evaluate_scores", "evaluate_by_model_version",
        "tier_conversion_summary", "tier_by_capture_thresholds", "isotonic_calibration_map"]

TEN_SCORES = [.9, .8, .7, .6, .5, .4, .3, .2, .1, .05]
TEN_LABELS = [1, 0, 1, 0, 0, 1, 0, 1, 0, 0]


def _scored(spark, scores, labels):
    # made-up scored leads
    return spark.createDataFrame([(f"L{i}", float(s), int(y)) for i, (s, y) in enumerate(zip(scores, labels))],
                                 "lead_id string, score double, label int")


def test_ten_row_case(spark):
    scored = _scored(spark, TEN_SCORES, TEN_LABELS)
    cuts = metrics.thresholds_or_fail(scored)
    assert cuts["t50"] == 0.7 and cuts["t90"] == 0.2 and cuts["t95"] == 0.2
    assert cuts["leads_at_t50"] == pytest.approx(0.3) and cuts["leads_at_t90"] == pytest.approx(0.8)
    assert cuts["base_rate"] == pytest.approx(0.4)
    row = metrics.evaluate(scored).first()
    assert row["auroc"] == pytest.approx(16 / 24)
    assert row["aucpr"] == pytest.approx(2 / 3)
    assert row["p90"] == pytest.approx(0.81)
    assert row["lift_top10"] == pytest.approx(2.5)


def _brute(scores, labels):
    s, y = np.asarray(scores), np.asarray(labels)
    pos, neg = s[y == 1], s[y == 0]
    auc = None
    if len(pos) and len(neg):
        auc = (np.sum(pos[:, None] > neg[None, :]) + 0.5 * np.sum(pos[:, None] == neg[None, :])) / (len(pos) * len(neg))
    ap = None
    if len(pos):
        ap = sum((np.sum(y[s == v]) / len(pos)) * (np.sum(y[s >= v]) / np.sum(s >= v)) for v in np.unique(s))
    p90 = np.quantile(s, 0.9)
    lift = (y[s >= p90].mean() / y.mean()) if len(pos) else 0.0
    return auc, ap, y.mean(), lift


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_metrics_match_brute_force_with_ties(spark, seed):
    rng = np.random.default_rng(seed)
    scores = np.round(rng.random(300), 2)          # two decimals: many ties
    labels = (rng.random(300) < scores * 0.4).astype(int)
    row = metrics.evaluate(_scored(spark, scores, labels)).first()
    auc, ap, base, lift = _brute(scores, labels)
    assert row["auroc"] == pytest.approx(auc)
    assert row["aucpr"] == pytest.approx(ap)
    assert row["base_rate"] == pytest.approx(base)
    assert row["lift_top10"] == pytest.approx(lift)


def test_no_converter_rules(spark):
    scored = _scored(spark, [0.3, 0.2, 0.2], [0, 0, 0])
    row = metrics.evaluate(scored).first()
    assert row["auroc"] is None and row["aucpr"] is None and row["lift_top10"] == 0.0
    with pytest.raises(ValueError):
        metrics.thresholds_or_fail(scored)
    with pytest.raises(ValueError):
        metrics.approx_capture_thresholds(scored)


def _pava(x, y):
    order = np.argsort(x, kind="stable")
    xs, ys = np.asarray(x)[order], np.asarray(y, dtype=float)[order]
    ux = np.unique(xs)
    blocks = [[float(ys[xs == v].sum()), float((xs == v).sum()), [v]] for v in ux]
    out = []
    for b in blocks:
        out.append(b)
        while len(out) > 1 and out[-2][0] / out[-2][1] >= out[-1][0] / out[-1][1]:
            s, w, v = out.pop()
            out[-1][0] += s
            out[-1][1] += w
            out[-1][2] += v
    return {v: s / w for s, w, vs in out for v in vs}


def test_approx_thresholds_within_bounds(spark, sf01):
    scored = ev.scored_set(spark, sf01)
    approx = metrics.approx_capture_thresholds(scored)
    curve = {r["propensity_score"]: r for r in metrics.capture_curve(scored).collect()}
    total_p = max(r["cum_converters"] for r in curve.values())

    def exact(share):
        return max(s for s, r in curve.items() if r["cum_converters"] >= share * total_p)

    for name, share in [("t50", 0.5), ("t90", 0.9), ("t95", 0.95)]:
        assert exact(share + 0.01) <= approx[name] <= exact(share - 0.01)


def test_approx_lift_rank_error(spark, sf01):
    scored = ev.scored_set(spark, sf01)
    out = metrics.approx_lift(scored)
    scores = np.array([r["score"] for r in scored.select("score").collect()])
    assert np.mean(scores < out["p90"]) <= 0.91 and np.mean(scores <= out["p90"]) >= 0.89


def test_score_drift_is_zero_for_identical_days(spark):
    import datetime as dt

    # made-up staged scores: the same distribution on two days, then a shifted one
    rows = [("v", dt.date(2024, 6, d), s) for d in (1, 2) for s in (0.05, 0.15, 0.15, 0.95)]
    rows += [("v", dt.date(2024, 6, 3), s) for s in (0.95, 0.95, 0.95, 0.95)]
    staged = spark.createDataFrame(rows, "model_version string, score_date date, propensity_score double")
    got = {r["score_date"].day: r["psi"] for r in metrics.score_drift(staged).collect()}
    assert got[1] is None and got[2] == pytest.approx(0.0) and got[3] > 1.0
