"""DuckDB statements that state what the log, registry and topic jobs return.

Each runs over views named after the tables. They restate the jobs plainly
(for clarity, not scale) and are used by the tests to check the Spark plans.
"""

from __future__ import annotations

_R4 = "round_even(({x}) * 10000, 0) / 10000"


def _r4(x: str) -> str:
    return _R4.format(x=x)


_ACTIVE = """
active AS (
  SELECT * FROM model_registry
  ORDER BY registered_at DESC, active_model_path DESC LIMIT 1
)"""

ACTIVE_MODEL_SQL = f"""
WITH {_ACTIVE}
SELECT model_name, model_version, active_model_path, selected_estimator, registered_at,
       metrics['pr_auc'] AS pr_auc
FROM active
"""

CURRENT_METRICS_SQL = f"""
WITH {_ACTIVE},
ev AS (SELECT count(*) AS processed_events, count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk_events
       FROM (SELECT DISTINCT * FROM scored_event_log)),
al AS (SELECT count(*) AS drift_alerts FROM (SELECT DISTINCT * FROM drift_alert_log)),
act AS (SELECT 1 AS k),
a AS (SELECT 1 AS k, model_version, metrics, registered_at FROM active)
SELECT ev.processed_events, ev.high_risk_events, al.drift_alerts,
       coalesce(a.model_version, 'untrained') AS latest_model_version,
       a.metrics['precision'] AS precision, a.metrics['recall'] AS recall, a.metrics['f1'] AS f1,
       a.metrics['roc_auc'] AS roc_auc, a.metrics['pr_auc'] AS pr_auc,
       a.registered_at AS last_retrained_at
FROM ev CROSS JOIN al CROSS JOIN act LEFT JOIN a ON act.k = a.k
"""

_LABELLED = """
labelled AS (
  SELECT model_version, actual_label AS y, fraud_probability AS s
  FROM (SELECT DISTINCT * FROM scored_event_log)
  WHERE actual_label IN (0, 1)
)"""

LIVE_THRESHOLD_METRICS_SQL = f"""
WITH {_LABELLED},
c AS (
  SELECT model_version, count(*) AS labelled_rows, count(*) FILTER (WHERE y = 1) AS positives,
         count(*) FILTER (WHERE y = 1 AND s >= 0.5) AS tp,
         count(*) FILTER (WHERE y = 0 AND s >= 0.5) AS fp,
         count(*) FILTER (WHERE y = 1 AND s < 0.5) AS fn
  FROM labelled GROUP BY model_version
)
SELECT model_version, labelled_rows, positives,
       {_r4("coalesce(tp / nullif(tp + fp, 0), 0)")} AS precision,
       {_r4("coalesce(tp / nullif(tp + fn, 0), 0)")} AS recall,
       {_r4("coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)")} AS f1
FROM c
"""

LIVE_ROC_AUC_SQL = f"""
WITH {_LABELLED},
g AS (
  SELECT model_version, s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM labelled GROUP BY model_version, s
),
r AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY s
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM g
),
t AS (
  SELECT model_version, sum(pos * (neg_below + neg / 2.0)) AS good, sum(pos) AS p, sum(neg) AS n
  FROM r GROUP BY model_version
)
SELECT model_version,
       CASE WHEN p > 0 AND n > 0 THEN {_r4("good / (p * n)")} END AS roc_auc
FROM t
"""

LIVE_AVERAGE_PRECISION_SQL = f"""
WITH {_LABELLED},
g AS (
  SELECT model_version, s, count(*) FILTER (WHERE y = 1) AS pos, count(*) AS cnt
  FROM labelled GROUP BY model_version, s
),
r AS (
  SELECT *, sum(pos) OVER w AS tp, sum(cnt) OVER w AS n_all
  FROM g WINDOW w AS (PARTITION BY model_version ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
t AS (SELECT model_version, sum(pos * tp / n_all) AS total, sum(pos) AS p FROM r GROUP BY model_version)
SELECT model_version, CASE WHEN p > 0 THEN {_r4("total / p")} END AS pr_auc FROM t
"""

HIGH_RISK_ACCOUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM scored_event_log),
a AS (
  SELECT features.account_id AS account_id,
         count(*) FILTER (WHERE risk_level = 'HIGH') AS high_events,
         count(*) AS events, max(fraud_probability) AS max_probability
  FROM d WHERE features.account_id IS NOT NULL GROUP BY features.account_id
)
SELECT CAST(row_number() OVER (ORDER BY high_events DESC, account_id) AS INTEGER) AS rank,
       account_id, high_events, events, max_probability
FROM a WHERE high_events > 0
ORDER BY high_events DESC, account_id LIMIT 20
"""

RISK_LEVEL_MIX_SQL = """
SELECT CAST(event_timestamp AS DATE) AS day, model_version, count(*) AS events,
       count(*) FILTER (WHERE risk_level = 'LOW') AS low,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high
FROM (SELECT DISTINCT * FROM scored_event_log)
GROUP BY 1, 2
"""

DAILY_ALERT_SUMMARY_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, feature_name, direction, count(*) AS alerts,
       max(drift_score) AS max_drift_score, avg(observed_value) AS mean_observed_value
FROM (SELECT DISTINCT * FROM drift_alert_log)
GROUP BY 1, 2, 3
"""

RECENT_SCORED_EVENTS_SQL = """
WITH t AS (
  SELECT * FROM scored_event_log
  ORDER BY stored_at DESC NULLS LAST, event_timestamp DESC NULLS LAST, transaction_id DESC NULLS LAST LIMIT 50
)
SELECT CAST(row_number() OVER (ORDER BY stored_at, event_timestamp, transaction_id) AS INTEGER) AS pos,
       transaction_id, event_timestamp, model_version, fraud_probability, risk_level, stored_at
FROM t
"""

RECENT_DRIFT_ALERTS_SQL = """
WITH t AS (
  SELECT * FROM drift_alert_log
  ORDER BY stored_at DESC NULLS LAST, "timestamp" DESC NULLS LAST, feature_name DESC NULLS LAST LIMIT 50
)
SELECT CAST(row_number() OVER (ORDER BY stored_at, "timestamp", feature_name) AS INTEGER) AS pos,
       feature_name, direction, drift_score, threshold, observed_value, "timestamp", stored_at
FROM t
"""

RUN_HISTORY_SQL = """
SELECT session_id, run_name, "timestamp", params.estimator AS estimator, params."rows" AS "rows",
       metrics['precision'] AS precision, metrics['recall'] AS recall, metrics['f1'] AS f1,
       metrics['roc_auc'] AS roc_auc, metrics['pr_auc'] AS pr_auc,
       CAST(len(artifacts.feature_spec.numeric_features) AS INTEGER) AS numeric_feature_count,
       CAST(len(artifacts.feature_spec.categorical_features) AS INTEGER) AS categorical_feature_count
FROM (SELECT DISTINCT * FROM training_runs)
"""

_BEST = """
runs AS (SELECT DISTINCT * FROM training_runs),
scored AS (
  SELECT session_id, run_name, "timestamp",
         0.5 * coalesce(metrics['pr_auc'], 0) + 0.3 * coalesce(metrics['f1'], 0)
           + 0.2 * coalesce(metrics['recall'], 0) AS selection_score,
         metrics['pr_auc'] AS pr_auc, metrics['f1'] AS f1, metrics['recall'] AS recall,
         CASE run_name WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1
                       WHEN 'xgboost' THEN 2 ELSE 3 END AS fam
  FROM runs
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id
                                 ORDER BY selection_score DESC, "timestamp", fam, run_name) AS pick
    FROM scored)
  WHERE pick = 1
)"""

SELECT_BEST_MODEL_SQL = f"""
WITH {_BEST}
SELECT session_id, run_name, selection_score, pr_auc, f1, recall FROM best
"""

ESTIMATOR_LEADERBOARD_SQL = f"""
WITH {_BEST},
w AS (SELECT run_name, count(*) AS wins FROM best GROUP BY run_name),
s AS (SELECT run_name, count(*) AS runs, avg(metrics['pr_auc']) AS mean_pr_auc,
             max(metrics['pr_auc']) AS best_pr_auc FROM runs GROUP BY run_name)
SELECT s.run_name, s.runs, coalesce(w.wins, 0) AS wins, s.mean_pr_auc, s.best_pr_auc
FROM s LEFT JOIN w ON s.run_name = w.run_name
"""

PROMOTION_GATE_SQL = f"""
WITH {_BEST},
starts AS (SELECT session_id, min("timestamp") AS t0 FROM runs GROUP BY session_id),
inc AS (
  SELECT s.session_id, r.model_version, r.metrics,
         row_number() OVER (PARTITION BY s.session_id
                            ORDER BY r.registered_at DESC, r.active_model_path DESC) AS pick
  FROM starts s JOIN model_registry r ON r.registered_at < s.t0
),
chosen AS (SELECT * FROM inc WHERE pick = 1),
joined AS (
  SELECT b.session_id, b.run_name AS challenger_run, b.pr_auc AS challenger_metric,
         c.model_version AS incumbent_version, coalesce(c.metrics['pr_auc'], 0.0) AS incumbent_metric
  FROM best b LEFT JOIN chosen c ON b.session_id = c.session_id
)
SELECT *,
  coalesce({_r4("coalesce(challenger_metric, 0)")} >= {_r4("incumbent_metric")}, false) AS accepted,
  CASE WHEN coalesce({_r4("coalesce(challenger_metric, 0)")} >= {_r4("incumbent_metric")}, false)
       THEN 'Challenger accepted because PR-AUC matched or exceeded incumbent.'
       ELSE 'Challenger retained for analysis but incumbent still stronger.' END AS reason
FROM joined
"""

OFFLINE_VS_LIVE_METRICS_SQL = f"""
WITH {_LABELLED},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version
                                 ORDER BY registered_at DESC, active_model_path DESC) AS pick
    FROM model_registry)
  WHERE pick = 1
),
live AS (
  SELECT model_version, count(*) AS labelled_rows,
         count(*) FILTER (WHERE y = 1 AND s >= 0.5) AS tp,
         count(*) FILTER (WHERE y = 0 AND s >= 0.5) AS fp,
         count(*) FILTER (WHERE y = 1 AND s < 0.5) AS fn
  FROM labelled GROUP BY model_version
)
SELECT l.model_version, l.metrics['precision'] AS offline_precision, l.metrics['recall'] AS offline_recall,
       l.metrics['pr_auc'] AS offline_pr_auc,
       CASE WHEN v.model_version IS NOT NULL THEN {_r4("coalesce(v.tp / nullif(v.tp + v.fp, 0), 0)")} END
         AS live_precision,
       CASE WHEN v.model_version IS NOT NULL THEN {_r4("coalesce(v.tp / nullif(v.tp + v.fn, 0), 0)")} END
         AS live_recall,
       coalesce(v.labelled_rows, 0) AS labelled_rows
FROM latest l LEFT JOIN live v ON l.model_version = v.model_version
"""

STALE_MODEL_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT transaction_id, event_timestamp, model_version FROM (SELECT DISTINCT * FROM scored_event_log)),
ranked AS (
  SELECT e.transaction_id, e.event_timestamp, e.model_version, r.model_version AS active_model_version,
         row_number() OVER (PARTITION BY e.transaction_id, e.event_timestamp, e.model_version
                            ORDER BY r.registered_at DESC, r.active_model_path DESC) AS pick
  FROM ev e LEFT JOIN model_registry r ON r.registered_at <= e.event_timestamp
),
tagged AS (SELECT * FROM ranked WHERE pick = 1)
SELECT transaction_id, event_timestamp, model_version, active_model_version
FROM tagged
WHERE active_model_version IS NULL OR model_version IS NULL OR model_version <> active_model_version
"""

VALIDATE_SCORED_EVENTS_SQL = """
WITH e AS (
  SELECT transaction_id, event_timestamp, model_version, list_filter([
    CASE WHEN schema_version IS NULL THEN 'schema_version' END,
    CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
    CASE WHEN event_timestamp IS NULL THEN 'event_timestamp' END,
    CASE WHEN model_name IS NULL THEN 'model_name' END,
    CASE WHEN model_version IS NULL THEN 'model_version' END,
    CASE WHEN fraud_probability IS NULL THEN 'fraud_probability' END,
    CASE WHEN risk_level IS NULL THEN 'risk_level' END,
    CASE WHEN latency_ms IS NULL THEN 'latency_ms' END,
    CASE WHEN features IS NULL THEN 'features' END,
    CASE WHEN raw_transaction IS NULL THEN 'raw_transaction' END,
    CASE WHEN schema_version IS DISTINCT FROM '1.0' THEN 'schema_version_value' END,
    CASE WHEN fraud_probability IS NOT NULL AND (NOT (isfinite(fraud_probability) OR isinf(fraud_probability))
              OR fraud_probability < 0 OR fraud_probability > 1) THEN 'fraud_probability_range' END,
    CASE WHEN risk_level IS NULL OR risk_level NOT IN ('LOW', 'MEDIUM', 'HIGH') THEN 'risk_level_value' END,
    CASE WHEN latency_ms IS NOT NULL AND (NOT (isfinite(latency_ms) OR isinf(latency_ms)) OR latency_ms < 0)
         THEN 'latency_ms_range' END,
    CASE WHEN actual_label IS NOT NULL AND actual_label NOT IN (0, 1) THEN 'actual_label_value' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM scored_event_log
)
SELECT transaction_id, event_timestamp, model_version, len(errors) = 0 AS valid, errors FROM e
"""

RETRAIN_TRIGGERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM drift_alert_log),
n AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp",
           CASE feature_name WHEN 'Amount' THEN 0 WHEN 'amount_to_avg_ratio' THEN 1
                             WHEN 'txn_velocity_score' THEN 2 WHEN 'risk_aggregation_score' THEN 3 ELSE 4 END,
           feature_name, stored_at, direction, drift_score, observed_value) AS alert_ordinal
  FROM d
)
SELECT alert_ordinal, feature_name, direction, "timestamp" FROM n WHERE alert_ordinal % 3 = 0
"""

EVENT_LOG_SCAN_SQL = """
SELECT transaction_id, event_timestamp, model_version, fraud_probability, risk_level, stored_at
FROM scored_event_log
"""

_DECODED = r"""
parsed AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM txn_messages
),
decoded AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts,
         coalesce(json_type(j) = 'OBJECT', false) AS ok,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS value
  FROM parsed
),
typed AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, ok AS parse_ok,
    CASE WHEN ok AND json_type(value, '$.transaction_id') = 'VARCHAR' THEN value ->> '$.transaction_id' END AS transaction_id,
    CASE WHEN ok AND json_type(value, '$.account_id') = 'VARCHAR' THEN value ->> '$.account_id' END AS account_id,
    CASE WHEN ok AND json_type(value, '$.merchant_category') = 'VARCHAR' THEN value ->> '$.merchant_category' END AS merchant_category,
    CASE WHEN ok AND json_type(value, '$.transaction_type') = 'VARCHAR' THEN value ->> '$.transaction_type' END AS transaction_type,
    CASE WHEN ok AND json_type(value, '$.region') = 'VARCHAR' THEN value ->> '$.region' END AS region,
    CASE WHEN ok AND json_type(value, '$.timestamp') = 'VARCHAR'
              AND regexp_full_match(value ->> '$.timestamp', '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
         THEN try_cast(replace(replace(value ->> '$.timestamp', 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ) END AS event_time,
    CASE WHEN ok AND json_type(value, '$.Amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(value ->> '$.Amount' AS DOUBLE) END AS Amount,
    CASE WHEN ok AND json_type(value, '$.account_age_days') IN ('UBIGINT', 'BIGINT') THEN try_cast(value ->> '$.account_age_days' AS INTEGER) END AS account_age_days,
    CASE WHEN ok AND json_type(value, '$.hour_of_day') IN ('UBIGINT', 'BIGINT') THEN try_cast(value ->> '$.hour_of_day' AS INTEGER) END AS hour_of_day
  FROM decoded
)"""

DECODE_TRANSACTIONS_SQL = f"""
WITH {_DECODED}
SELECT * FROM typed
"""

DEDUPE_MESSAGES_SQL = f"""
WITH {_DECODED},
k AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS pick,
         count(*) OVER (PARTITION BY transaction_id) AS deliveries
  FROM typed WHERE parse_ok AND transaction_id IS NOT NULL
)
SELECT transaction_id, account_id, event_time, Amount, kafka_ts, deliveries FROM k WHERE pick = 1
"""

LATE_MESSAGES_SQL = f"""
WITH {_DECODED},
u AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY kafka_ts) AS pick
    FROM typed WHERE event_time IS NOT NULL)
  WHERE pick = 1
),
m AS (
  SELECT *, max(event_time) OVER (ORDER BY epoch_us(kafka_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM u
)
SELECT kafka_partition, kafka_offset, transaction_id, event_time, kafka_ts,
       (epoch_us(mx) - epoch_us(event_time)) / 1000000.0 AS lateness_seconds
FROM m WHERE mx IS NOT NULL AND event_time < mx - INTERVAL 2 MINUTE
"""

SLIDING_ACCOUNT_FEATURES_SQL = f"""
WITH {_DECODED},
rows AS (SELECT account_id, event_time, Amount FROM typed WHERE event_time IS NOT NULL AND account_id IS NOT NULL),
starts AS (
  SELECT account_id, Amount,
         to_timestamp((epoch(date_trunc('minute', event_time)) - 60 * g.k)) AS window_start
  FROM rows CROSS JOIN range(0, 10) AS g(k)
)
SELECT account_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS window_txn_count, avg(Amount) AS window_avg_amount
FROM starts GROUP BY account_id, window_start
"""

VALIDATE_TRANSACTIONS_SQL = f"""
WITH {_DECODED}
SELECT topic, kafka_partition, kafka_offset, transaction_id,
       len(errors) = 0 AS valid, errors
FROM (
  SELECT *, CASE WHEN NOT parse_ok THEN ['value'] ELSE list_filter([
      CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
      CASE WHEN account_id IS NULL THEN 'account_id' END,
      CASE WHEN merchant_category IS NULL THEN 'merchant_category' END,
      CASE WHEN transaction_type IS NULL THEN 'transaction_type' END,
      CASE WHEN region IS NULL THEN 'region' END,
      CASE WHEN event_time IS NULL THEN 'event_time' END,
      CASE WHEN Amount IS NULL THEN 'Amount' END,
      CASE WHEN account_age_days IS NULL THEN 'account_age_days' END,
      CASE WHEN hour_of_day IS NULL THEN 'hour_of_day' END,
      CASE WHEN Amount IS NOT NULL AND (NOT (isfinite(Amount) OR isinf(Amount)) OR Amount < 0) THEN 'Amount_range' END,
      CASE WHEN account_age_days < 0 THEN 'account_age_days_range' END,
      CASE WHEN hour_of_day < 0 OR hour_of_day > 23 THEN 'hour_of_day_range' END
    ], lambda x: x IS NOT NULL) END AS errors
  FROM typed
)
"""

BUSIEST_ACCOUNT_WINDOWS_SQL = f"""
WITH w AS ({SLIDING_ACCOUNT_FEATURES_SQL})
SELECT CAST(row_number() OVER (ORDER BY window_txn_count DESC, account_id, window_start) AS INTEGER) AS rank,
       account_id, window_start, window_end, window_txn_count, window_avg_amount
FROM w
ORDER BY window_txn_count DESC, account_id, window_start
LIMIT 10
"""

LIVE_CALIBRATION_SQL = f"""
WITH {_LABELLED},
b AS (SELECT model_version, y, s, CAST(least(floor(s * 10), 9) AS INTEGER) AS bin FROM labelled WHERE s >= 0 AND s <= 1)
SELECT model_version, bin, bin / 10.0 AS bin_low, (bin + 1) / 10.0 AS bin_high, count(*) AS "rows",
       avg(s) AS mean_probability, avg(CAST(y AS DOUBLE)) AS observed_rate
FROM b GROUP BY model_version, bin
"""


_ORDERED_LOG = """
ev AS (
  SELECT *, row_number() OVER (ORDER BY event_timestamp, transaction_id, stored_at, model_version, fraud_probability) AS seq
  FROM (SELECT DISTINCT * FROM scored_event_log)
)"""

# Stream handling order: stored_at, then event time and id; a row whose
# (event time, id) is not above every earlier row's is skipped.
_HANDLED_LOG = """
logged AS (
  SELECT *, max({'t': event_timestamp, 'i': transaction_id}) OVER (
           ORDER BY stored_at, event_timestamp, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen,
         row_number() OVER (ORDER BY stored_at, event_timestamp, transaction_id) AS seq
  FROM scored_event_log
),
ev AS (
  SELECT * EXCLUDE (seen) FROM logged
  WHERE seen IS NULL OR {'t': event_timestamp, 'i': transaction_id} > seen
)"""


def _cusum_steps(source_ctes: str, obs_select: str) -> str:
    """The recursive detector over ``obs`` (seg, feature_name, i, seq, x, m, sigma)."""
    return f"""
WITH RECURSIVE
{source_ctes},
obs AS ({obs_select}),
steps(seg, feature_name, i, sp, sn, seq, direction, cusum, x, d, h) AS (
  SELECT DISTINCT seg, feature_name, 0, 0.0::DOUBLE, 0.0::DOUBLE, NULL::BIGINT, NULL::VARCHAR, NULL::DOUBLE,
         NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
  FROM obs
  UNION ALL
  SELECT seg, feature_name, i,
         CASE WHEN sp1 > h THEN 0.0 ELSE sp1 END,
         CASE WHEN sp1 <= h AND -sn1 > h THEN 0.0 ELSE sn1 END,
         seq,
         CASE WHEN sp1 > h THEN 'positive' WHEN -sn1 > h THEN 'negative' END,
         CASE WHEN sp1 > h THEN sp1 WHEN -sn1 > h THEN -sn1 END,
         x, d, h
  FROM (
    SELECT s.seg, s.feature_name, o.i, o.seq, o.x, o.x - o.m AS d, 5.0 * o.sigma AS h,
           greatest(0.0, s.sp + (o.x - o.m) - 0.5 * o.sigma) AS sp1,
           least(0.0, s.sn + (o.x - o.m) + 0.5 * o.sigma) AS sn1
    FROM steps s JOIN obs o
      ON o.feature_name = s.feature_name AND o.seg IS NOT DISTINCT FROM s.seg AND o.i = s.i + 1
  )
)"""


def _log_observations(segment: str | None) -> str:
    seg_col = segment if segment else "NULL"
    return f"""
  SELECT r.*, {seg_col} AS seg, act.bm[r.feature_name] AS m,
         greatest(coalesce(act.bs[r.feature_name], 1.0), 1e-6) AS sigma,
         row_number() OVER (PARTITION BY {seg_col}, r.feature_name ORDER BY r.seq) AS i
  FROM (
    SELECT seq, transaction_id, event_timestamp, features.region AS region, f.name AS feature_name, f.x AS x
    FROM ev, (SELECT unnest([
        {{'name': 'Amount', 'x': features.Amount}},
        {{'name': 'amount_to_avg_ratio', 'x': features.amount_to_avg_ratio}},
        {{'name': 'txn_velocity_score', 'x': features.txn_velocity_score}},
        {{'name': 'risk_aggregation_score', 'x': features.risk_aggregation_score}}]) AS f)
  ) r CROSS JOIN act
  WHERE r.x IS NOT NULL AND (isfinite(r.x) OR isinf(r.x)) AND act.bm[r.feature_name] IS NOT NULL"""


_ACT_BASELINE = """
act AS (SELECT baseline_means AS bm, baseline_stds AS bs FROM model_registry
        ORDER BY registered_at DESC, active_model_path DESC LIMIT 1)"""

_ALERT_TAIL = f"""s.feature_name, s.direction,
       {_r4("abs(s.d)")} AS drift_score, {_r4("s.cusum")} AS cusum_value,
       {_r4("s.h")} AS threshold, {_r4("s.x")} AS observed_value,
       'CUSUM drift detected for ' || s.feature_name || ' with ' || s.direction || ' movement.' AS message"""


def _cusum_sql(segment: str | None) -> str:
    """Recursive statement of the CUSUM detector over the ordered distinct log.

    One recursion level advances every (segment, feature) detector by one
    observation; ``segment`` is None for one detector per feature.
    """
    seg_out = f"s.seg AS {segment}, " if segment else ""
    steps = _cusum_steps(_ORDERED_LOG + "," + _ACT_BASELINE, _log_observations(segment))
    return f"""{steps}
SELECT {seg_out}s.seq, e.transaction_id, {"" if segment else "e.event_timestamp, "}{_ALERT_TAIL}
FROM steps s JOIN ev e ON e.seq = s.seq
WHERE s.direction IS NOT NULL
"""


CUSUM_DRIFT_ALERTS_SQL = _cusum_sql(None)
CUSUM_DRIFT_BY_REGION_SQL = _cusum_sql("region")

CUSUM_DRIFT_STREAM_SQL = f"""{_cusum_steps(_HANDLED_LOG + "," + _ACT_BASELINE, _log_observations(None))}
SELECT e.transaction_id, e.event_timestamp, {_ALERT_TAIL}
FROM steps s JOIN ev e ON e.seq = s.seq
WHERE s.direction IS NOT NULL
"""

STREAM_COUNTERS_SQL = """
SELECT (SELECT count(*) FROM scored_event_log) AS processed_events,
       (SELECT count(*) FROM scored_event_log WHERE risk_level = 'HIGH') AS high_risk_events,
       (SELECT count(*) FROM drift_alert_log) AS drift_alerts
"""

MONITORING_SNAPSHOT_SQL = f"""
WITH m AS ({CURRENT_METRICS_SQL}),
a AS ({RECENT_DRIFT_ALERTS_SQL.replace("LIMIT 50", "LIMIT 20")}),
e AS ({RECENT_SCORED_EVENTS_SQL.replace("LIMIT 50", "LIMIT 20")})
SELECT m.processed_events, m.high_risk_events, m.drift_alerts, m.latest_model_version,
       (SELECT list({{'feature_name': feature_name, 'direction': direction, 'drift_score': drift_score,
                     'timestamp': "timestamp"}} ORDER BY pos) FROM a) AS alerts,
       (SELECT list({{'transaction_id': transaction_id, 'fraud_probability': fraud_probability,
                     'risk_level': risk_level, 'model_version': model_version,
                     'event_timestamp': event_timestamp}} ORDER BY pos) FROM e) AS events
FROM m
"""
