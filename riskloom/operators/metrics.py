"""Classifier quality metrics, grouped by any key (model version, candidate).

All three work on ``(group, label, score)`` rows. ROC-AUC and average
precision first collapse rows to one row per (group, distinct score) with
positive and negative counts. The ordered pass that follows is cut into score
ranges, so a group's scores are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.expressions import round_half_even
from riskloom.operators.ordering import with_totals_before

THRESHOLD = 0.5


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _count(condition, weight: str | None):
    """Rows that meet the condition; with ``weight``, a column that says how many rows each row stands for."""
    if weight is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))


def threshold_metrics(
    df: DataFrame,
    group: list[str],
    label: str = "label",
    score: str = "score",
    threshold: float = THRESHOLD,
    weight: str | None = None,
) -> DataFrame:
    """labelled_rows, positives, precision, recall and F1 at ``score >= threshold`` (4 dp).

    A zero denominator gives 0.
    """
    pos = F.col(label) == 1
    pred = F.col(score) >= F.lit(threshold)
    counts = df.groupBy(*group).agg(
        _count(F.lit(True), weight).alias("labelled_rows"),
        _count(pos, weight).alias("positives"),
        _count(pos & pred, weight).alias("tp"),
        _count(~pos & pred, weight).alias("fp"),
        _count(pos & ~pred, weight).alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        *group,
        "labelled_rows",
        "positives",
        round_half_even(_ratio(tp, tp + fp), 4).alias("precision"),
        round_half_even(_ratio(tp, tp + fn), 4).alias("recall"),
        round_half_even(_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn), 4).alias("f1"),
    )


def _score_counts(df: DataFrame, group: list[str], label: str, score: str, weight: str | None) -> DataFrame:
    return df.groupBy(*group, F.col(score).alias("_s")).agg(
        _count(F.col(label) == 1, weight).alias("_pos"),
        _count(F.col(label) == 0, weight).alias("_neg"),
    )


def _score_range(score: str):
    """Number of a score's range, rising with the score.

    Ranges narrow towards 0 and 1, where probabilities crowd: each spans 1/500 of
    the distance to the nearer end.
    """
    s = F.col(score)
    inner = F.when(s <= 0.5, F.floor(500 * F.ln(2 * s))).otherwise(-F.floor(500 * F.ln(2 * (1 - s))))
    outer = F.when(s.isNull() | (s <= 0), F.lit(-1_000_000)).when(F.isnan(s) | (s >= 1), F.lit(1_000_000))
    return outer.otherwise(inner).cast("long")


def roc_auc(
    df: DataFrame, group: list[str], label: str = "label", score: str = "score", weight: str | None = None
) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting half (4 dp).

    Null when a group has no positive or no negative.
    """
    counts = _score_counts(df, group, label, score, weight)
    ranked = with_totals_before(counts, _score_range("_s"), F.col("_s").asc(), {"_neg_below": "_neg"}, group)
    pairs = F.col("_pos").cast("double") * (F.col("_neg_below").cast("double") + F.col("_neg").cast("double") / 2.0)
    agg = ranked.groupBy(*group).agg(
        F.sum(pairs).alias("_good"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    auc = F.when(
        (F.col("_p") > 0) & (F.col("_n") > 0),
        F.col("_good") / (F.col("_p").cast("double") * F.col("_n").cast("double")),
    )
    return agg.select(*group, round_half_even(auc, 4).alias("roc_auc"))


def average_precision(
    df: DataFrame, group: list[str], label: str = "label", score: str = "score", weight: str | None = None
) -> DataFrame:
    """Step-wise average precision: sum over distinct scores t (descending) of
    pos(t)/P * TP(t)/N(t), with TP and N counted over scores >= t (4 dp).

    Null when a group has no positive.
    """
    counts = _score_counts(df, group, label, score, weight)
    above = {"_pos_above": "_pos", "_neg_above": "_neg"}
    ranked = with_totals_before(counts, -_score_range("_s"), F.col("_s").desc(), above, group).withColumns(
        {
            "_tp": F.col("_pos_above") + F.col("_pos"),
            "_all": F.col("_pos_above") + F.col("_neg_above") + F.col("_pos") + F.col("_neg"),
        }
    )
    agg = ranked.groupBy(*group).agg(
        F.sum(F.col("_pos").cast("double") * F.col("_tp").cast("double") / F.col("_all").cast("double")).alias("_s"),
        F.sum("_pos").alias("_p"),
    )
    ap = F.when(F.col("_p") > 0, F.col("_s") / F.col("_p").cast("double"))
    return agg.select(*group, round_half_even(ap, 4).alias("pr_auc"))


def cutoffs(df: DataFrame, group: str, label: str = "label", score: str = "score", amount: str = "amount") -> DataFrame:
    """For each distinct score of a group as the threshold: events flagged (score >= threshold), fraud among
    them, precision, recall, and the fraud amount caught and missed (4 dp).

    Recall is null for a group without fraud. A null or NaN amount counts as 0.
    """
    fraud = F.col(label) == 1
    # Whole units in decimals: caught and missed add up to the same at every threshold.
    units = F.rint(F.nanvl(F.coalesce(F.col(amount).cast("double"), F.lit(0.0)), F.lit(0.0)) * 1e9).cast("decimal(28,0)")
    counts = df.groupBy(group, F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(fraud).alias("_pos"),
        F.sum(F.when(fraud, units).otherwise(F.lit(0))).alias("_units"),
    )
    above = {"_n_above": "_n", "_pos_above": "_pos", "_units_above": "_units"}
    ranked = with_totals_before(counts, -_score_range("threshold"), F.col("threshold").desc(), above, [group])
    totals = counts.groupBy(F.col(group).alias("_group")).agg(F.sum("_pos").alias("_all_pos"), F.sum("_units").alias("_all_units"))
    flagged, caught = F.col("_n_above") + F.col("_n"), F.col("_pos_above") + F.col("_pos")
    money = F.col("_units_above") + F.col("_units")
    return ranked.join(totals, F.col(group).eqNullSafe(F.col("_group"))).select(
        group,
        "threshold",
        flagged.alias("flagged_events"),
        caught.alias("flagged_fraud"),
        (caught / flagged).alias("precision"),
        F.try_divide(caught, F.col("_all_pos")).alias("recall"),
        round_half_even(money.cast("double") / 1e9, 4).alias("caught_amount"),
        round_half_even((F.col("_all_units") - money).cast("double") / 1e9, 4).alias("missed_amount"),
    )


def selection_score(pr_auc, f1, recall):
    """Weighted score used to pick a winning candidate; a missing metric counts 0."""
    z = F.lit(0.0)
    return (
        F.lit(0.5) * F.coalesce(pr_auc, z)
        + F.lit(0.3) * F.coalesce(f1, z)
        + F.lit(0.2) * F.coalesce(recall, z)
    )


def calibration(df: DataFrame, group: list[str], label: str = "label", score: str = "score", bins: int = 10) -> DataFrame:
    """Observed positive share against mean score in ``bins`` equal-width score bins.

    Bin i holds scores in [i/bins, (i+1)/bins), the last bin also holding 1.0.
    A plain grouped aggregate, combined map-side.
    """
    b = F.least(F.floor(F.col(score) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return (
        df.where(F.col(score).isNotNull() & ~F.isnan(score) & (F.col(score) >= 0) & (F.col(score) <= 1))
        .groupBy(*group, b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(score).alias("mean_probability"),
            F.avg(F.col(label).cast("double")).alias("observed_rate"),
        )
        .select(
            *group,
            "bin",
            (F.col("bin") / F.lit(float(bins))).alias("bin_low"),
            ((F.col("bin") + F.lit(1)) / F.lit(float(bins))).alias("bin_high"),
            "rows",
            "mean_probability",
            "observed_rate",
        )
    )
