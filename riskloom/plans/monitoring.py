"""Monitoring jobs over the scored-event log, the drift-alert log and the registry."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import session
from riskloom.operators import metrics as M
from riskloom.operators import monitoring as Mon
from riskloom.operators import registry as R
from riskloom.operators.ordering import time_bucket, with_ordinal
from riskloom.schemas import (
    DRIFT_ALERT_SCHEMA,
    MODEL_REGISTRY_SCHEMA,
    MONITORED_FEATURES,
    SCORED_EVENT_SCHEMA,
)
from riskloom.sources.event_logs import append_to_log, distinct_rows, resets, scan_log, since_reset
from riskloom.sources.tables import read_typed, table_path

SCORED_LOG = "scored_event_log"
ALERT_LOG = "drift_alert_log"
REGISTRY = "model_registry"


def scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_typed(spark, data_dir, SCORED_LOG, SCORED_EVENT_SCHEMA)


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_typed(spark, data_dir, ALERT_LOG, DRIFT_ALERT_SCHEMA)


def registry(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The promotions in ``folder``, which may not exist yet, or else in the registry table."""
    session.prepare(spark)
    if folder is not None:
        return scan_log(spark, folder, MODEL_REGISTRY_SCHEMA)
    return read_typed(spark, data_dir, REGISTRY, MODEL_REGISTRY_SCHEMA)


def active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active promotion; an error when the registry is empty."""
    row = R.require_active(registry(spark, data_dir))
    pr_auc = (row["metrics"] or {}).get("pr_auc")
    return spark.createDataFrame(
        [
            (
                row["model_name"],
                row["model_version"],
                row["active_model_path"],
                row["selected_estimator"],
                row["registered_at"],
                pr_auc,
            )
        ],
        "model_name string, model_version string, active_model_path string, "
        "selected_estimator string, registered_at timestamp, pr_auc double",
    )


def current_metrics(spark: SparkSession, data_dir: str, reset_log: str | None = None) -> DataFrame:
    """Counters from the logs and the active model's version and quality, as one row.

    With ``reset_log``, what was stored before its last reset doesn't count.
    """
    moments = resets(spark, reset_log)
    events = Mon.event_counts(distinct_rows(since_reset(scored_events(spark, data_dir), moments)))
    alerts = Mon.alert_count(distinct_rows(since_reset(drift_alerts(spark, data_dir), moments)))
    active = Mon.active_summary(R.latest_promotion(registry(spark, data_dir)))
    return events.crossJoin(alerts).crossJoin(active).select(
        "processed_events",
        "high_risk_events",
        "drift_alerts",
        "latest_model_version",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        "pr_auc",
        "last_retrained_at",
    )


def labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scored events whose true label is known (0 or 1)."""
    return distinct_rows(scored_events(spark, data_dir)).where(F.col("actual_label").isin(0, 1))


def live_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.threshold_metrics(
        labelled_events(spark, data_dir), ["model_version"], label="actual_label", score="fraud_probability"
    )


def live_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(labelled_events(spark, data_dir), ["model_version"], label="actual_label", score="fraud_probability")


def live_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.average_precision(
        labelled_events(spark, data_dir), ["model_version"], label="actual_label", score="fraud_probability"
    )


def live_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Calibration of each model version on labelled scored events: per probability bin,
    the number of events, their mean predicted probability and the observed fraud share."""
    return M.calibration(
        labelled_events(spark, data_dir), ["model_version"], label="actual_label", score="fraud_probability", bins=bins
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mon.latency_percentiles(distinct_rows(scored_events(spark, data_dir)))


def high_risk_accounts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return Mon.high_risk_accounts(distinct_rows(scored_events(spark, data_dir)), k)


def risk_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mon.risk_level_mix(distinct_rows(scored_events(spark, data_dir)))


def daily_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mon.daily_alert_summary(distinct_rows(drift_alerts(spark, data_dir)))


def offline_vs_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of each registered version next to its live precision and recall."""
    reg = registry(spark, data_dir)
    latest = reg.groupBy("model_version").agg(
        F.max_by(F.col("metrics"), F.struct("registered_at", "active_model_path")).alias("metrics")
    )
    offline = latest.select(
        "model_version",
        F.try_element_at("metrics", F.lit("precision")).alias("offline_precision"),
        F.try_element_at("metrics", F.lit("recall")).alias("offline_recall"),
        F.try_element_at("metrics", F.lit("pr_auc")).alias("offline_pr_auc"),
    )
    live = live_threshold_metrics(spark, data_dir).select(
        "model_version",
        F.col("precision").alias("live_precision"),
        F.col("recall").alias("live_recall"),
        "labelled_rows",
    )
    return offline.join(live, "model_version", "left").select(
        "model_version",
        "offline_precision",
        "offline_recall",
        "offline_pr_auc",
        "live_precision",
        "live_recall",
        F.coalesce(F.col("labelled_rows"), F.lit(0)).cast("long").alias("labelled_rows"),
    )


def stale_model_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored events whose model version is not the one active at their event time."""
    reg = registry(spark, data_dir)
    events = distinct_rows(scored_events(spark, data_dir)).select(
        "transaction_id", "event_timestamp", "model_version"
    )
    tagged = R.lookup_active(
        events, "event_timestamp", R.active_intervals(reg), {"model_version": "active_model_version"}
    )
    stale = F.col("active_model_version").isNull() | (F.col("model_version") != F.col("active_model_version"))
    stale = stale | F.col("model_version").isNull()
    return tagged.where(stale).select("transaction_id", "event_timestamp", "model_version", "active_model_version")


def validate_scored_events(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Flag every logged scored event that breaks the scored-event record rules.

    Invalid rows are also written, with their errors, to a quarantine folder.
    """
    checked = Mon.validate_scored_events(scored_events(spark, data_dir))
    folder = quarantine or os.path.join(session.workspace(spark, data_dir), "quarantine", "scored_events")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(folder)
    return checked


def event_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored-event log with its fixed schema; a missing log reads as empty."""
    session.prepare(spark)
    log = scan_log(spark, table_path(data_dir, SCORED_LOG), SCORED_EVENT_SCHEMA)
    return log.select("transaction_id", "event_timestamp", "model_version", "fraud_probability", "risk_level", "stored_at")


def event_log_append(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append the scored-event records to a log folder, stamping missing stored_at.

    The default folder isn't that of ``batch_predict``, whose records carry more features.
    """
    folder = folder or os.path.join(session.workspace(spark, data_dir), "logs", "imported_events")
    appended = append_to_log(scored_events(spark, data_dir), folder, SCORED_EVENT_SCHEMA)
    return appended.select("transaction_id", "event_timestamp", "model_version", "fraud_probability", "stored_at")


def recent_scored_events(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    tail = Mon.last_n(scored_events(spark, data_dir), Mon.SCORED_LOG_ORDER, n)
    return tail.select(
        "pos", "transaction_id", "event_timestamp", "model_version", "fraud_probability", "risk_level", "stored_at"
    )


def recent_drift_alerts(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    tail = Mon.last_n(drift_alerts(spark, data_dir), Mon.ALERT_LOG_ORDER, n)
    return tail.select(
        "pos", "feature_name", "direction", "drift_score", "threshold", "observed_value", "timestamp", "stored_at"
    )


def monitoring_snapshot(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Counters and active version with the last n alerts and last n scored events."""
    counters = current_metrics(spark, data_dir).select(
        "processed_events", "high_risk_events", "drift_alerts", "latest_model_version"
    )
    alerts = recent_drift_alerts(spark, data_dir, n).agg(
        F.sort_array(
            F.collect_list(F.struct("pos", F.struct("feature_name", "direction", "drift_score", "timestamp").alias("a")))
        ).alias("alerts")
    ).select(F.transform("alerts", lambda x: x["a"]).alias("alerts"))
    events = recent_scored_events(spark, data_dir, n).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "pos",
                    F.struct(
                        "transaction_id", "fraud_probability", "risk_level", "model_version", "event_timestamp"
                    ).alias("e"),
                )
            )
        ).alias("events")
    ).select(F.transform("events", lambda x: x["e"]).alias("events"))
    return counters.crossJoin(alerts).crossJoin(events)


def ordered_alerts(alerts: DataFrame, bucket_seconds: float = 3600.0) -> DataFrame:
    """Distinct alerts numbered by (timestamp, feature order, stored_at): alert_ordinal from 1."""
    feature_rank = F.lit(len(MONITORED_FEATURES))
    for i, name in reversed(list(enumerate(MONITORED_FEATURES))):
        feature_rank = F.when(F.col("feature_name") == name, F.lit(i)).otherwise(feature_rank)
    order = [
        F.col("timestamp").asc_nulls_first(),
        feature_rank.asc(),
        F.col("feature_name").asc_nulls_first(),
        F.col("stored_at").asc_nulls_first(),
        F.col("direction").asc_nulls_first(),
        F.col("drift_score").asc_nulls_first(),
        F.col("observed_value").asc_nulls_first(),
    ]
    return with_ordinal(distinct_rows(alerts), time_bucket("timestamp", bucket_seconds), order, "alert_ordinal")


def retrain_triggers(spark: SparkSession, data_dir: str, every: int = 3, bucket_seconds: float = 3600.0) -> DataFrame:
    """Alerts that trigger a retrain: every third alert across all features."""
    numbered = ordered_alerts(drift_alerts(spark, data_dir), bucket_seconds)
    return numbered.where(F.col("alert_ordinal") % every == 0).select(
        "alert_ordinal", "feature_name", "direction", "timestamp"
    )
