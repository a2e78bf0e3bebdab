"""Monitoring queries over the scored-event and drift-alert logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.expressions import utc_day

RISK_LEVELS = ["LOW", "MEDIUM", "HIGH"]
SCORED_EVENT_VERSION = "1.0"

# Orders in which the logs are shown, oldest first.
SCORED_LOG_ORDER = ["stored_at", "event_timestamp", "transaction_id"]
ALERT_LOG_ORDER = ["stored_at", "timestamp", "feature_name"]


def last_n(df: DataFrame, order: list[str], n: int, position: str = "pos") -> DataFrame:
    """The last ``n`` rows in ``order``, returned oldest first with ``position`` = 1..n.

    0 gives no rows; a negative ``n`` is an error. The descending limit plans
    as a distributed top-n, so only n rows per partition move.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    desc = [F.col(c).desc_nulls_last() for c in order]
    asc = [F.col(c).asc_nulls_first() for c in order]
    tail = df.orderBy(*desc).limit(n)
    return tail.withColumn(position, F.row_number().over(Window.orderBy(*asc)).cast("int"))


def event_counts(scored_distinct: DataFrame) -> DataFrame:
    """processed_events and high_risk_events of a (deduplicated) scored-event log."""
    return scored_distinct.agg(
        F.count(F.lit(1)).alias("processed_events"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_risk_events"),
    )


def alert_count(alerts_distinct: DataFrame) -> DataFrame:
    return alerts_distinct.agg(F.count(F.lit(1)).alias("drift_alerts"))


def active_summary(active: DataFrame) -> DataFrame:
    """One row with the active model's version and metrics; 'untrained' and nulls when none.

    ``active`` holds zero or one registry row.
    """
    present = active.select(
        F.lit(1).alias("_k"),
        F.col("model_version").alias("latest_model_version"),
        *[F.try_element_at(F.col("metrics"), F.lit(k)).alias(k) for k in ["precision", "recall", "f1", "roc_auc", "pr_auc"]],
        F.col("registered_at").alias("last_retrained_at"),
    )
    one = active.sparkSession.range(1).select(F.lit(1).alias("_k"))
    return one.join(present, "_k", "left").select(
        F.coalesce(F.col("latest_model_version"), F.lit("untrained")).alias("latest_model_version"),
        "precision",
        "recall",
        "f1",
        "roc_auc",
        "pr_auc",
        "last_retrained_at",
    )


def risk_level_mix(scored_distinct: DataFrame) -> DataFrame:
    """Daily counts of each risk level per model version."""
    level = F.col("risk_level")
    return scored_distinct.groupBy(
        utc_day("event_timestamp").alias("day"), F.col("model_version")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(level == "LOW").alias("low"),
        F.count_if(level == "MEDIUM").alias("medium"),
        F.count_if(level == "HIGH").alias("high"),
    )


def daily_alert_summary(alerts_distinct: DataFrame) -> DataFrame:
    """Daily alert count, largest drift score and mean observed value per feature and direction."""
    return alerts_distinct.groupBy(
        utc_day("timestamp").alias("day"), F.col("feature_name"), F.col("direction")
    ).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.max("drift_score").alias("max_drift_score"),
        F.avg("observed_value").alias("mean_observed_value"),
    )


def high_risk_accounts(scored_distinct: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with the most HIGH events (ties by account id); accounts with none excluded."""
    if k < 0:
        raise ValueError("k must be non-negative")
    account = F.col("features.account_id")
    per_account = (
        scored_distinct.where(account.isNotNull())
        .groupBy(account.alias("account_id"))
        .agg(
            F.count_if(F.col("risk_level") == "HIGH").alias("high_events"),
            F.count(F.lit(1)).alias("events"),
            F.max("fraud_probability").alias("max_probability"),
        )
        .where(F.col("high_events") > 0)
    )
    order = [F.col("high_events").desc(), F.col("account_id").asc()]
    top = per_account.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "account_id",
        "high_events",
        "events",
        "max_probability",
    )


def latency_percentiles(scored_distinct: DataFrame, accuracy: int = 1000) -> DataFrame:
    """p50, p95, p99 of latency_ms per model version (rank error at most 1/accuracy), exact max."""
    lat = F.col("latency_ms")
    valid = scored_distinct.where(lat.isNotNull() & ~F.isnan(lat) & (lat >= 0))
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    return valid.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q"), F.max(lat).alias("max_latency_ms")
    ).select(
        "model_version",
        "events",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
        "max_latency_ms",
    )


def _errors(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


SCORED_REQUIRED = [
    "schema_version",
    "transaction_id",
    "event_timestamp",
    "model_name",
    "model_version",
    "fraud_probability",
    "risk_level",
    "latency_ms",
    "features",
    "raw_transaction",
]


def scored_event_errors(scored: DataFrame) -> Column:
    """Rule violations of a scored event, in a fixed order."""
    p, lat, label = F.col("fraud_probability"), F.col("latency_ms"), F.col("actual_label")
    checks = [(c, F.col(c).isNull()) for c in SCORED_REQUIRED]
    checks += [
        ("schema_version_value", F.col("schema_version").isNull() | (F.col("schema_version") != SCORED_EVENT_VERSION)),
        ("fraud_probability_range", p.isNotNull() & (F.isnan(p) | (p < 0) | (p > 1))),
        ("risk_level_value", ~F.coalesce(F.col("risk_level").isin(RISK_LEVELS), F.lit(False))),
        ("latency_ms_range", lat.isNotNull() & (F.isnan(lat) | (lat < 0))),
        ("actual_label_value", label.isNotNull() & ~label.isin(0, 1)),
    ]
    return _errors(checks)


def validate_scored_events(scored: DataFrame) -> DataFrame:
    errors = scored_event_errors(scored)
    return scored.select(
        "transaction_id", "event_timestamp", "model_version", errors.alias("errors")
    ).select(
        "transaction_id",
        "event_timestamp",
        "model_version",
        (F.size("errors") == 0).alias("valid"),
        "errors",
    )
