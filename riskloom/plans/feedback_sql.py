"""DuckDB statements for what the label feedback jobs return, as a check of their results."""

from riskloom.plans.monitoring_sql import DECODE_TRANSACTIONS_SQL, VALIDATE_TRANSACTIONS_SQL

_LATEST_LABELS = """latest AS (
  SELECT transaction_id, label AS feedback_label, labelled_at FROM label_feedback
  WHERE label IN (0, 1) AND transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC NULLS LAST, label DESC) = 1
)"""

APPLY_LABEL_FEEDBACK_SQL = f"""
WITH {_LATEST_LABELS}
SELECT e.transaction_id, event_timestamp, model_version, fraud_probability, actual_label,
       coalesce(feedback_label, actual_label) AS label,
       CASE WHEN feedback_label IS NOT NULL THEN 'feedback' WHEN actual_label IS NOT NULL THEN 'log' END AS label_source,
       labelled_at
FROM (SELECT DISTINCT * FROM scored_event_log) e LEFT JOIN latest l ON e.transaction_id = l.transaction_id
"""

RETRAIN_HISTORY_SQL = """
SELECT DISTINCT stored_at AS retrained_at, model_name, model_version, challenger_metric, incumbent_metric, accepted, reason
FROM retrain_log
"""

ENRICH_MESSAGES_SQL = f"""
WITH {_LATEST_LABELS},
decoded AS ({DECODE_TRANSACTIONS_SQL}),
once AS (
  SELECT * FROM decoded
  WHERE parse_ok AND transaction_id IS NOT NULL AND account_id IS NOT NULL AND merchant_category IS NOT NULL
    AND transaction_type IS NOT NULL AND region IS NOT NULL AND event_time IS NOT NULL AND Amount >= 0
    AND NOT isnan(Amount) AND account_age_days >= 0 AND hour_of_day BETWEEN 0 AND 23
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1
),
clean AS (
  SELECT o.* REPLACE (
           regexp_replace(lower(trim(merchant_category)), ' +', '_', 'g') AS merchant_category,
           regexp_replace(lower(trim(transaction_type)), ' +', '_', 'g') AS transaction_type,
           regexp_replace(lower(trim(region)), ' +', '_', 'g') AS region),
         feedback_label AS is_fraud
  FROM once o LEFT JOIN latest l ON o.transaction_id = l.transaction_id
),
whole AS (
  SELECT median(Amount) AS mid, avg(Amount) AS mean, greatest(stddev_pop(Amount), 1) AS std, avg(is_fraud) AS rate FROM clean
),
regions AS (SELECT region, avg(is_fraud) AS region_rate FROM clean GROUP BY region),
history AS (
  SELECT *, count(*) OVER before AS previous_txn_count, avg(Amount) OVER before AS mean_before,
         count(*) OVER (PARTITION BY account_id, merchant_category ORDER BY event_time, transaction_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS merchant_txn_count,
         coalesce(date_diff('microsecond', lag(event_time) OVER (PARTITION BY account_id ORDER BY event_time, transaction_id),
                            event_time), 0) / 1e6 AS time_delta_seconds
  FROM clean
  WINDOW before AS (PARTITION BY account_id ORDER BY event_time, transaction_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
scored AS (
  SELECT h.*, hour_of_day IN (0, 1, 2, 3, 4, 5, 22, 23) AS weekend_flag, coalesce(mean_before, mid) AS avg_spend_rolling,
         least(3600 / CASE time_delta_seconds WHEN 0 THEN 30 ELSE time_delta_seconds END, 120) AS txn_velocity_score,
         round_even(coalesce(region_rate, rate, 0), 4) AS region_risk_score,
         round_even((Amount - mean) / std, 4) AS amount_zscore,
         coalesce(mean_before, mid) AS usual, mean
  FROM history h JOIN regions USING (region) CROSS JOIN whole
),
ratio AS (
  SELECT *, least(coalesce(Amount / nullif(CASE usual WHEN 0 THEN mean ELSE usual END, 0), 0), 50) AS amount_to_avg_ratio FROM scored
)
SELECT transaction_id, account_id, merchant_category, transaction_type, region, event_time, Amount, account_age_days,
       hour_of_day, weekend_flag, previous_txn_count, avg_spend_rolling, merchant_txn_count, time_delta_seconds,
       txn_velocity_score, region_risk_score, amount_zscore, amount_to_avg_ratio,
       0.45 * amount_to_avg_ratio + 0.35 * txn_velocity_score / 10 + 0.2 * region_risk_score * 10 AS risk_aggregation_score,
       is_fraud
FROM ratio
"""

RECONCILE_SCORING_SQL = f"""
WITH received AS (
  SELECT transaction_id, count(DISTINCT (topic, kafka_partition, kafka_offset)) AS deliveries, min(kafka_ts) AS first_received
  FROM ({DECODE_TRANSACTIONS_SQL}) WHERE transaction_id IS NOT NULL GROUP BY transaction_id
), judged AS (
  SELECT transaction_id, bool_or(valid) AS valid FROM ({VALIDATE_TRANSACTIONS_SQL}) GROUP BY transaction_id
), scored AS (
  SELECT transaction_id, count(*) AS scorings, min(event_timestamp) AS first_scored
  FROM (SELECT DISTINCT * FROM scored_event_log) WHERE transaction_id IS NOT NULL GROUP BY transaction_id
)
SELECT coalesce(r.transaction_id, s.transaction_id) AS transaction_id, coalesce(deliveries, 0) AS deliveries, first_received,
       coalesce(scorings, 0) AS scorings, first_scored,
       CASE WHEN deliveries IS NULL THEN 'unknown' WHEN scorings IS NOT NULL THEN 'scored'
            WHEN valid THEN 'unscored' ELSE 'invalid' END AS status
FROM received r FULL JOIN scored s ON r.transaction_id = s.transaction_id
LEFT JOIN judged j ON j.transaction_id = r.transaction_id
"""

THRESHOLD_TRADEOFF_SQL = f"""
WITH {_LATEST_LABELS},
known AS (
  SELECT model_version, fraud_probability AS p, coalesce(feedback_label, actual_label) AS label,
         CASE WHEN features.Amount IS NULL OR isnan(features.Amount) THEN 0 ELSE features.Amount END AS amount
  FROM (SELECT DISTINCT * FROM scored_event_log) e LEFT JOIN latest l ON e.transaction_id = l.transaction_id
  WHERE NOT isnan(fraud_probability) AND coalesce(feedback_label, actual_label) IN (0, 1)
), sums AS (
  SELECT model_version, p AS threshold, count(*) AS n, sum(label) AS fraud, sum(amount * label) AS money FROM known GROUP BY ALL
)
SELECT model_version, threshold, (sum(n) OVER above)::BIGINT AS flagged_events, (sum(fraud) OVER above)::BIGINT AS flagged_fraud,
       sum(fraud) OVER above / sum(n) OVER above AS precision,
       sum(fraud) OVER above / nullif(sum(fraud) OVER version, 0) AS recall,
       round_even(sum(money) OVER above, 4) AS caught_amount,
       round_even(sum(money) OVER version - sum(money) OVER above, 4) AS missed_amount
FROM sums
WINDOW above AS (PARTITION BY model_version ORDER BY threshold DESC), version AS (PARTITION BY model_version)
"""

POINT_IN_TIME_FEATURES_SQL = f"""
WITH enriched AS ({ENRICH_MESSAGES_SQL}),
before AS (
  SELECT r.transaction_id, coalesce(avg(o.Amount), any_value(r.Amount)) AS m, coalesce(stddev_pop(o.Amount), 0) AS s
  FROM enriched r LEFT JOIN enriched o ON o.event_time < r.event_time GROUP BY r.transaction_id
),
told AS (  -- each row's latest label before the time of another row
  SELECT r.transaction_id, r.region = o.region AS same_region, arg_max(l.label, (l.labelled_at, l.label)) AS label
  FROM enriched r JOIN enriched o ON o.event_time < r.event_time
  JOIN label_feedback l ON l.transaction_id = o.transaction_id AND l.labelled_at < r.event_time AND l.label IN (0, 1)
  GROUP BY r.transaction_id, o.transaction_id, same_region
),
rates AS (
  SELECT transaction_id, coalesce(avg(label) FILTER (same_region), avg(label)) AS rate FROM told GROUP BY transaction_id
),
known AS (
  SELECT e.* REPLACE (CASE previous_txn_count WHEN 0 THEN m ELSE avg_spend_rolling END AS avg_spend_rolling,
                      coalesce(rate, 0) AS region_risk_score, (Amount - m) / greatest(s, 1) AS amount_zscore), m
  FROM enriched e JOIN before USING (transaction_id) LEFT JOIN rates USING (transaction_id)
),
ratio AS (
  SELECT * REPLACE (least(coalesce(Amount / nullif(CASE avg_spend_rolling WHEN 0 THEN m ELSE avg_spend_rolling END, 0), 0), 50)
                    AS amount_to_avg_ratio)
  FROM known
)
SELECT * EXCLUDE (m) REPLACE (0.45 * amount_to_avg_ratio + 0.35 * txn_velocity_score / 10 + 0.2 * region_risk_score * 10
                              AS risk_aggregation_score)
FROM ratio
"""
