import os

import pytest

from riskloom.plans import  monitoring
from riskloom.plans import monitoring_sql as Q
from tests.oracle import assert_match, duck, spark_pdf


@pytest.mark.parametrize("strict", [False, True])
def test_interval_lookup_matches_a_range_join(spark, odd_dir, strict):
    from pyspark.sql import functions as F

    from riskloom.operators import registry as R

    reg = monitoring.registry(spark, odd_dir)
    events = monitoring.scored_events(spark, odd_dir).select("transaction_id", "event_timestamp", "stored_at")
    cols = {"model_version": "active_version"}
    a = R.lookup_active(events, "event_timestamp", R.active_intervals(reg), cols, strict=strict)
    spans = R.active_intervals(reg).selectExpr("start", "end", "model_version as active_version")
    after, before = ("<", "<=") if strict else ("<=", "<")
    inside = F.expr(f"start {after} event_timestamp and (end is null or event_timestamp {before} end)")
    b = events.join(spans, inside, "left").drop("start", "end")
    key = ["transaction_id", "event_timestamp", "stored_at"]
    assert_match(spark_pdf(a), spark_pdf(b), key + ["active_version"])
    assert a.count() == events.count()


def test_latency_percentile_rank_error(spark, odd_dir):
    import bisect

    got = {r["model_version"]: r for r in monitoring.latency_percentiles(spark, odd_dir).collect()}
    values = duck(
        odd_dir,
        """SELECT model_version, list_sort(list(latency_ms)) AS v
           FROM (SELECT DISTINCT * FROM scored_event_log)
           WHERE latency_ms IS NOT NULL AND latency_ms >= 0 GROUP BY model_version""",
    )
    assert set(got) == set(values["model_version"])
    for _, row in values.iterrows():
        v = list(row["v"])
        r = got[row["model_version"]]
        assert r["events"] == len(v) and r["max_latency_ms"] == v[-1]
        for q, x in [(0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])]:
            lo, hi = bisect.bisect_left(v, x), bisect.bisect_right(v, x) - 1
            target = max(0, -(-int(q * len(v) * 1000) // 1000) - 1)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def test_monitoring_snapshot_agrees_with_its_parts(spark, odd_dir):
    snap = monitoring.monitoring_snapshot(spark, odd_dir).first()
    counters = monitoring.current_metrics(spark, odd_dir).first()
    for c in ["processed_events", "high_risk_events", "drift_alerts", "latest_model_version"]:
        assert snap[c] == counters[c]
    alerts = monitoring.recent_drift_alerts(spark, odd_dir, 20).orderBy("pos").collect()
    assert [(a["feature_name"], a["direction"], a["drift_score"], a["timestamp"]) for a in snap["alerts"]] == [
        (a["feature_name"], a["direction"], a["drift_score"], a["timestamp"]) for a in alerts
    ]
    events = monitoring.recent_scored_events(spark, odd_dir, 20).orderBy("pos").collect()
    assert [(e["transaction_id"], e["fraud_probability"], e["event_timestamp"]) for e in snap["events"]] == [
        (e["transaction_id"], e["fraud_probability"], e["event_timestamp"]) for e in events
    ]
    assert len(snap["alerts"]) == 20 and len(snap["events"]) == 20


def test_monitoring_snapshot_statement(spark, odd_dir):
    snap = monitoring.monitoring_snapshot(spark, odd_dir).first()
    want = duck(odd_dir, Q.MONITORING_SNAPSHOT_SQL).iloc[0]
    for c in ["processed_events", "high_risk_events", "drift_alerts", "latest_model_version"]:
        assert snap[c] == want[c]
    assert [a["drift_score"] for a in snap["alerts"]] == [a["drift_score"] for a in want["alerts"]]
    assert [e["transaction_id"] for e in snap["events"]] == [e["transaction_id"] for e in want["events"]]
