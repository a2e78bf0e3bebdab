"""Hand-worked cases of the enrichment, the detector, the metrics and the decision rules."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions import risk_level
from riskloom.operators import enrichment as E
from riskloom.operators import metrics as M
from riskloom.plans.monitoring import ordered_alerts


def test_enrichment_worked_example(spark):
    rows = [
        (0, "A", "fuel", "asia", 0.0, 10.0, 0),
        (1, "A", "fuel", "asia", 60.0, 30.0, 0),
        (2, "A", "travel", "asia", 60.0, 0.0, 1),
        (3, "B", "fuel", "europe", 43200.0, 0.0, 0),
        (4, "B", "fuel", "europe", 82800.0, 60.0, 1),
    ]
    df = spark.createDataFrame(
        rows, "row_idx long, account_id string, merchant_category string, region string, Time double, Amount double, Class int"
    )
    profile = E.amount_profile(df)
    assert profile.amount_median == 10.0
    assert profile.amount_mean == 20.0
    assert math.isclose(profile.amount_std, math.sqrt(520.0))
    out = E.add_scores(E.account_history(df, profile.amount_median, slice_seconds=3600.0), profile)
    got = {r["row_idx"]: r for r in out.collect()}
    expected = {
        0: (0, 10.0, 0, 0.0, 120.0, 0.3333, -0.4385, 1.0, 5.3166),
        1: (1, 10.0, 1, 60.0, 60.0, 0.3333, 0.4385, 3.0, 4.1166),
        2: (2, 20.0, 0, 0.0, 120.0, 0.3333, -0.8771, 0.0, 4.8666),
        3: (0, 10.0, 0, 0.0, 120.0, 0.5, -0.8771, 0.0, 5.2),
        4: (1, 0.0, 1, 39600.0, 0.090909, 0.5, 1.7541, 3.0, 2.353182),
    }
    cols = [
        "previous_txn_count",
        "avg_spend_rolling",
        "merchant_txn_count",
        "time_delta_seconds",
        "txn_velocity_score",
        "region_risk_score",
        "amount_zscore",
        "amount_to_avg_ratio",
        "risk_aggregation_score",
    ]
    for idx, values in expected.items():
        for c, v in zip(cols, values):
            assert math.isclose(got[idx][c], v, abs_tol=1e-4), (idx, c, got[idx][c], v)


CUSUM_CASES = [
    ([104, 108, 135, 140], [(2, "positive", 41.0), (3, "positive", 38.0)]),
    ([96, 92, 65], [(2, "negative", 41.0)]),
    ([132], []),
    ([120, 120], [(1, "positive", 36.0)]),
]


def test_metric_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double").withColumn("g", F.lit("m"))
    t = M.threshold_metrics(df, ["g"]).first()
    assert (t["precision"], t["recall"], t["f1"]) == (1.0, 0.5, 0.6667)
    assert M.roc_auc(df, ["g"]).first()["roc_auc"] == 0.75
    assert M.average_precision(df, ["g"]).first()["pr_auc"] == 0.8333
    score = spark.range(1).select(M.selection_score(F.lit(0.8333), F.lit(0.6667), F.lit(0.5)).alias("s")).first()["s"]
    assert math.isclose(score, 0.71666, abs_tol=1e-9)


def test_metrics_without_both_classes(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4)], "label int, score double").withColumn("g", F.lit("m"))
    assert M.roc_auc(df, ["g"]).first()["roc_auc"] is None
    assert M.average_precision(df, ["g"]).first()["pr_auc"] is None
    assert M.threshold_metrics(df, ["g"]).first()["precision"] == 0.0


def test_risk_level_boundaries(spark):
    df = spark.createDataFrame([(0.4499,), (0.45,), (0.79996,), (0.8,), (1.0,), (0.0,)], "p double")
    assert [r[0] for r in df.select(risk_level("p")).collect()] == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "LOW"]


def test_retrain_trigger_every_third(spark):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    rows = [
        ("Amount", 1.0, 1.0, "positive", 1.0, base + dt.timedelta(minutes=i), "m", base + dt.timedelta(minutes=i))
        for i in range(7)
    ]
    alerts = spark.createDataFrame(
        rows,
        "feature_name string, drift_score double, threshold double, direction string, observed_value double, "
        "timestamp timestamp, message string, stored_at timestamp",
    )
    numbered = ordered_alerts(alerts)
    triggers = sorted(r["alert_ordinal"] for r in numbered.where(F.col("alert_ordinal") % 3 == 0).collect())
    assert triggers == [3, 6]
