"""Score metrics against outcomes: capture curve, capture thresholds, AUROC, average precision, lift.

Everything is computed on one row per distinct score (optionally per group, such as
model version) with running totals from the top score down.  Those totals come from
the range-partitioned prefix sum, so no step sorts the whole scored set in one task.

Notation per distinct score s: ``n`` rows and ``p`` converters at s; ``cum_n`` and
``cum_p`` rows and converters with score >= s; ``tot_n`` and ``tot_p`` the group totals
(Spark column names ignore case, so the totals cannot be called N and P).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadcast.functions.ranking import null_safe_join, running_totals
from leadcast.session import materialize

#: Shares of converters the capture thresholds must hold.
CAPTURE_SHARES = (("t50", "leads_at_t50", Fraction(1, 2)), ("t90", "leads_at_t90", Fraction(9, 10)),
                  ("t95", "leads_at_t95", Fraction(19, 20)))
#: Percentile defining the top decile for lift.
LIFT_QUANTILE = 0.9

THRESHOLD_COLUMNS = ["t50", "t90", "t95", "base_rate", "leads_at_t50", "leads_at_t90", "leads_at_t95"]
METRIC_COLUMNS = ["auroc", "aucpr", "base_rate", "lift_top10"]


def _groups(scored: DataFrame, group_cols: list[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return scored, list(group_cols)
    return scored.withColumn("_all", F.lit(0)), ["_all"]


def score_counts(scored: DataFrame, group_cols: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Rows and converters per (group, distinct score); the only pass over the scored rows."""
    return scored.groupBy(*group_cols, score).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("bigint")).alias("p"))


def curve(scored: DataFrame, group_cols: list[str] | None = None, score: str = "score",
          label: str = "label") -> DataFrame:
    """Per group and distinct score: n, p, cum_n, cum_p and the group totals tot_n and tot_p."""
    scored, groups = _groups(scored, group_cols or [])
    counts = materialize(score_counts(scored, groups, score, label))
    cum = running_totals(counts, groups, [F.col(score).desc()], ["n", "p"], materialize_input=False)
    totals = counts.groupBy(*groups).agg(F.sum("n").alias("tot_n"), F.sum("p").alias("tot_p"))
    if groups == ["_all"]:
        totals = F.broadcast(totals)  # one row
    return null_safe_join(cum, totals, groups)


def capture_curve(scored: DataFrame) -> DataFrame:
    """Share of converters and of rows at or above each distinct score, from the top score down."""
    c = curve(scored)
    return c.select(
        F.col("score").alias("propensity_score"), F.col("n").alias("n_leads"), F.col("p").alias("n_converters"),
        F.col("cum_n").alias("cum_leads"), F.col("cum_p").alias("cum_converters"),
        F.when(F.col("tot_p") > 0, F.col("cum_p") / F.col("tot_p")).alias("capture_rate"),
        (F.col("cum_n") / F.col("tot_n")).alias("contact_rate"))


def _reaches(share: Fraction) -> Column:
    """cum_p / P >= share, in exact integer arithmetic."""
    return F.col("cum_p") * share.denominator >= F.col("tot_p") * share.numerator


def capture_thresholds(scored: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Highest cut-offs holding 50, 90 and 95% of converters (ties counted), with the share of rows each takes.

    Raises when the scored set has no converter.
    """
    c = curve(scored, group_cols)
    groups = list(group_cols or ["_all"])
    aggs = []
    for t_name, at_name, share in CAPTURE_SHARES:
        aggs.append(F.max(F.when(_reaches(share), F.col("score"))).alias(t_name))
        aggs.append((F.min(F.when(_reaches(share), F.col("cum_n"))) / F.first("tot_n")).alias(at_name))
    out = c.groupBy(*groups).agg(*aggs, (F.first("tot_p") / F.first("tot_n")).alias("base_rate"),
                                 F.first("tot_p").alias("_P"))
    return out.select(*([] if group_cols is None else groups), *THRESHOLD_COLUMNS, "_P")


def thresholds_or_fail(scored: DataFrame) -> dict:
    """The one-row capture thresholds of a scored set as a dict; raises without converters."""
    row = capture_thresholds(scored).first()
    if row is None or not row["_P"]:
        raise ValueError("the scored set has no converter: capture thresholds are undefined")
    return {k: row[k] for k in THRESHOLD_COLUMNS}


def evaluate(scored: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """AUROC (ties half), average precision, base rate and top-decile lift, per group.

    The 90th percentile interpolates linearly at ascending rank 0.9 * (N - 1); it is
    read off the curve, where rows at score s hold ascending ranks N - cum_n .. N - cum_n + n - 1.
    """
    groups = list(group_cols or ["_all"])
    c = curve(scored, group_cols)
    q, Q, cum_q = F.col("n") - F.col("p"), F.col("tot_n") - F.col("tot_p"), F.col("cum_n") - F.col("cum_p")
    h = F.lit(LIFT_QUANTILE) * (F.col("tot_n") - 1)
    lo_rank = F.col("tot_n") - F.col("cum_n")
    hi_rank = lo_rank + F.col("n") - 1

    def at_rank(k: Column) -> Column:
        return F.when((lo_rank <= k) & (k <= hi_rank), F.col("score"))

    first = c.groupBy(*groups).agg(
        F.sum(F.col("p") * (Q - cum_q + q / 2.0)).alias("_auc"),
        F.sum(F.when(F.col("tot_p") > 0, F.col("p") / F.col("tot_p") * (F.col("cum_p") / F.col("cum_n")))).alias("_ap"),
        F.max(at_rank(F.floor(h))).alias("_v_lo"), F.max(at_rank(F.ceil(h))).alias("_v_hi"),
        F.first("tot_n").alias("_N"), F.first("tot_p").alias("_P"))
    hh = F.lit(LIFT_QUANTILE) * (F.col("_N") - 1)
    first = first.withColumn("p90", F.col("_v_lo") + (hh - F.floor(hh)) * (F.col("_v_hi") - F.col("_v_lo")))
    top = null_safe_join(c, first.select(*groups, "p90"), groups).groupBy(*groups).agg(
        (F.sum(F.when(F.col("score") >= F.col("p90"), F.col("p")))
         / F.sum(F.when(F.col("score") >= F.col("p90"), F.col("n")))).alias("_top_rate"))
    out = null_safe_join(first, top, groups)
    neg = F.col("_N") - F.col("_P")
    base = F.col("_P") / F.col("_N")
    result = out.select(
        *([] if group_cols is None else groups),
        F.col("_N").alias("n_rows"),
        F.when((F.col("_P") > 0) & (neg > 0), F.col("_auc") / (F.col("_P") * neg)).alias("auroc"),
        F.when(F.col("_P") > 0, F.col("_ap")).alias("aucpr"),
        base.alias("base_rate"),
        F.when(F.col("_P") > 0, F.col("_top_rate") / base).otherwise(F.lit(0.0)).alias("lift_top10"),
        "p90")
    if group_cols is not None:
        return result
    # a set without rows still gives its one row
    one = result.agg(*[F.max(c).alias(c) for c in result.columns])
    return one.withColumn("n_rows", F.coalesce("n_rows", F.lit(0).cast("bigint")))


def tier_summary(scored: DataFrame, tier_col: str = "lead_tier") -> DataFrame:
    """Rows, converters and shares per tier (at most a handful of groups)."""
    per = scored.groupBy(tier_col).agg(F.count(F.lit(1)).alias("n_leads"),
                                       F.sum(F.col("label").cast("bigint")).alias("n_converters"))
    everything = Window.partitionBy()
    total_n, total_p = F.sum("n_leads").over(everything), F.sum("n_converters").over(everything)
    return per.select(
        tier_col, "n_leads", "n_converters", (F.col("n_converters") / F.col("n_leads")).alias("conversion_rate"),
        (F.col("n_leads") / total_n).alias("lead_share"),
        F.when(total_p > 0, F.col("n_converters") / total_p).alias("converter_share"))


def approx_capture_thresholds(scored: DataFrame, accuracy: int = 100_000) -> dict:
    """Capture thresholds from approximate quantiles of converter scores; shares and base rate exact.

    The cut-off for share r is the converter score at descending position ceil(r * P);
    ``percentile_approx`` finds it within P / accuracy positions without a global sort.
    """
    totals = scored.agg(F.count(F.lit(1)).alias("tot_n"), F.sum(F.col("label").cast("bigint")).alias("tot_p")).first()
    n_rows, n_conv = totals["tot_n"], totals["tot_p"] or 0
    if not n_conv:
        raise ValueError("the scored set has no converter: capture thresholds are undefined")
    quantiles = []
    for _, _, share in CAPTURE_SHARES:
        position = -((-share.numerator * n_conv) // share.denominator)  # ceil(r * P), descending, 1-based
        ascending = n_conv - position + 1
        quantiles.append(min(1.0, max(0.0, (ascending - 0.5) / n_conv)))
    cuts = (scored.where(F.col("label") == 1)
            .agg(F.percentile_approx("score", quantiles, accuracy).alias("q")).first()["q"])
    at = scored.agg(*[F.count_if(F.col("score") >= F.lit(t)).alias(f"a{i}") for i, t in enumerate(cuts)]).first()
    out = {"base_rate": n_conv / n_rows}
    for i, (t_name, at_name, _) in enumerate(CAPTURE_SHARES):
        out[t_name] = cuts[i]
        out[at_name] = at[f"a{i}"] / n_rows
    return out


def approx_lift(scored: DataFrame, accuracy: int = 100_000) -> dict:
    """Top-decile lift with an approximate 90th percentile; the mean labels are exact."""
    p90 = scored.agg(F.percentile_approx("score", LIFT_QUANTILE, accuracy).alias("p90")).first()["p90"]
    row = scored.agg(F.avg(F.col("label").cast("double")).alias("base"),
                     F.avg(F.when(F.col("score") >= F.lit(p90), F.col("label").cast("double"))).alias("top"),
                     F.sum(F.col("label").cast("bigint")).alias("tot_p")).first()
    lift = (row["top"] / row["base"]) if row["tot_p"] else 0.0
    return {"p90": p90, "lift_top10": lift, "base_rate": row["base"]}


def average_precision(scored: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Average precision per group: sum over distinct scores of (p / P) * (cum_p / cum_n); NULL without converters."""
    groups = list(group_cols or ["_all"])
    c = curve(scored, group_cols)
    return c.groupBy(*groups).agg(
        F.sum(F.when(F.col("tot_p") > 0, F.col("p") / F.col("tot_p") * (F.col("cum_p") / F.col("cum_n"))))
        .alias("aucpr"))


#: Score-drift bins: equal-width on [0, 1], a score of 1.0 in the last bin.
DRIFT_BINS = 10
#: Floor of a bin share in the stability index, so an empty bin does not make it infinite.
DRIFT_SHARE_FLOOR = 1e-4


def score_drift(staged: DataFrame, bins: int = DRIFT_BINS, floor: float = DRIFT_SHARE_FLOOR) -> DataFrame:
    """Population stability index of each (model_version, score_date) against that version's previous day.

    PSI = sum over bins of (s - s_prev) * ln(s / s_prev), shares floored at ``floor``.
    The first day of a version has no previous day and a NULL index.  Work is one
    aggregate per (version, date, bin); the per-version date sequence is tiny.
    """
    binned = staged.select("model_version", "score_date",
                           F.least(F.floor(F.col("propensity_score") * bins), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("model_version", "score_date", "bin").agg(F.count(F.lit(1)).alias("n"))
    days = counts.groupBy("model_version", "score_date").agg(F.sum("n").alias("n_rows"))
    by_version = Window.partitionBy("model_version").orderBy("score_date")
    days = days.withColumn("previous_date", F.lag("score_date").over(by_version))
    grid = days.select("model_version", "score_date", "previous_date", "n_rows",
                       F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    share = (null_safe_join(grid, counts, ["model_version", "score_date", "bin"], "left")
             .select("model_version", "score_date", "previous_date", "n_rows", "bin",
                     F.greatest(F.coalesce(F.col("n"), F.lit(0)) / F.col("n_rows"), F.lit(floor)).alias("s")))
    prev = share.select("model_version", F.col("score_date").alias("previous_date"), "bin",
                        F.col("s").alias("s_prev"))
    paired = null_safe_join(share, prev, ["model_version", "previous_date", "bin"], "left")
    term = (F.col("s") - F.col("s_prev")) * F.log(F.col("s") / F.col("s_prev"))
    return paired.groupBy("model_version", "score_date", "previous_date", "n_rows").agg(
        F.when(F.col("previous_date").isNotNull(), F.sum(term)).alias("psi"))
