"""DuckDB statements that state what the feature jobs return.

Each runs over views named after the tables and is a plain restatement of a
job, used by the tests to check the Spark plans. They are written for
clarity, not scale.
"""

from __future__ import annotations

_V = [f"V{i}" for i in range(1, 29)]


def _filled(c: str) -> str:
    # NaN is "neither finite nor infinite": isnan misses NaNs with the sign bit set.
    return f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} ELSE 0 END AS {c}"


_FILLED_RAW = (
    "SELECT row_idx, "
    + ", ".join(_filled(c) for c in ["Time", *_V, "Amount"])
    + ", coalesce(Class, 0) AS Class FROM card_transactions"
)

_DERIVED = f"""
filled AS ({_FILLED_RAW}),
derived AS (
  SELECT *,
    make_timestamp(CAST(round((1704067200 + Time) * 1000000) AS BIGINT)) AS transaction_timestamp,
    printf('txn_%07d', row_idx) AS transaction_id,
    'acct_' || lpad(CAST(CAST(('0x' || substr(md5(
        CAST(CAST(round_even(V1 * 1000000, 0) AS BIGINT) AS VARCHAR) || '|' ||
        CAST(CAST(round_even(V2 * 1000000, 0) AS BIGINT) AS VARCHAR) || '|' ||
        CAST(row_idx AS VARCHAR)), 1, 8)) AS UBIGINT) % 2000 AS VARCHAR), 4, '0') AS account_id,
    (['grocery', 'electronics', 'travel', 'fashion', 'fuel', 'gaming', 'health', 'restaurants'])
      [CAST(floor(abs(V3 * 10000 + row_idx)) AS BIGINT) % 8 + 1] AS merchant_category,
    (['chip', 'online', 'tap', 'cash_withdrawal'])
      [CAST(floor(abs(V5 * 10000 + row_idx)) AS BIGINT) % 4 + 1] AS transaction_type,
    (['north_america', 'europe', 'asia', 'latam', 'middle_east', 'africa'])
      [CAST(floor(abs(V7 * 10000 + row_idx)) AS BIGINT) % 6 + 1] AS region,
    CAST(least(greatest(round_even(abs(V6) * 365, 0), 30), 3650) AS INTEGER) AS account_age_days,
    CAST(((CAST(floor(Time / 3600) AS BIGINT) % 24) + 24) % 24 AS INTEGER) AS hour_of_day
  FROM filled
),
derived2 AS (
  SELECT *, hour_of_day IN (0, 1, 2, 3, 4, 5, 22, 23) AS weekend_flag FROM derived
)"""

DERIVE_ROW_FIELDS_SQL = f"""
WITH {_DERIVED}
SELECT row_idx, transaction_timestamp, transaction_id, account_id, merchant_category,
       transaction_type, region, account_age_days, hour_of_day, weekend_flag
FROM derived2
"""

_HISTORY = f"""
{_DERIVED},
hist AS (
  SELECT *,
    CAST(row_number() OVER w - 1 AS BIGINT) AS previous_txn_count,
    coalesce(sum(CAST(round(Amount * 100) AS BIGINT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             / (100.0 * (row_number() OVER w - 1)),
             (SELECT median(Amount) FROM derived2)) AS avg_spend_rolling,
    CAST(row_number() OVER (PARTITION BY account_id, merchant_category ORDER BY Time, row_idx) - 1 AS BIGINT)
      AS merchant_txn_count,
    greatest(coalesce(Time - lag(Time) OVER w, 0), 0) AS time_delta_seconds
  FROM derived2
  WINDOW w AS (PARTITION BY account_id ORDER BY Time, row_idx)
),
hist2 AS (
  SELECT *, least(3600.0 / CASE WHEN time_delta_seconds = 0 THEN 30.0 ELSE time_delta_seconds END, 120.0)
    AS txn_velocity_score
  FROM hist
)"""

ACCOUNT_HISTORY_FEATURES_SQL = f"""
WITH {_HISTORY}
SELECT row_idx, account_id, previous_txn_count, avg_spend_rolling, merchant_txn_count,
       time_delta_seconds, txn_velocity_score
FROM hist2
"""

AMOUNT_PROFILE_SQL = f"""
WITH filled AS ({_FILLED_RAW})
SELECT CAST(count(*) AS BIGINT) AS row_count, median(Amount) AS amount_median,
       avg(Amount) AS amount_mean, greatest(stddev_pop(Amount), 1) AS amount_std,
       avg(Class) AS fraud_rate
FROM filled
"""

_ENRICHED = f"""
{_HISTORY},
stats AS (SELECT avg(Amount) AS m, greatest(stddev_pop(Amount), 1) AS s FROM derived2),
rates AS (SELECT region AS rr, avg(Class) AS rate FROM derived2 GROUP BY region),
scored AS (
  SELECT h.*,
    round_even(rates.rate * 10000, 0) / 10000 AS region_risk_score,
    round_even((Amount - stats.m) / stats.s * 10000, 0) / 10000 AS amount_zscore,
    least(greatest(Amount / CASE WHEN avg_spend_rolling = 0 THEN stats.m ELSE avg_spend_rolling END, 0), 50)
      AS amount_to_avg_ratio
  FROM hist2 h CROSS JOIN stats JOIN rates ON h.region = rates.rr
),
enriched AS (
  SELECT *,
    0.45 * amount_to_avg_ratio + 0.35 * txn_velocity_score / 10 + 0.20 * region_risk_score * 10
      AS risk_aggregation_score,
    CAST(Class AS INTEGER) AS is_fraud
  FROM scored
)"""

_ENRICHED_COLUMNS = (
    "row_idx, Time, "
    + ", ".join(_V)
    + ", Amount, Class, transaction_timestamp, transaction_id, account_id, merchant_category, "
    "transaction_type, region, account_age_days, hour_of_day, weekend_flag, previous_txn_count, "
    "avg_spend_rolling, merchant_txn_count, time_delta_seconds, txn_velocity_score, "
    "region_risk_score, amount_zscore, amount_to_avg_ratio, risk_aggregation_score, is_fraud"
)

ENRICHED_TRANSACTIONS_SQL = f"""
WITH {_ENRICHED}
SELECT {_ENRICHED_COLUMNS} FROM enriched
"""

RISKIEST_TRANSACTIONS_SQL = f"""
WITH {_ENRICHED}
SELECT CAST(row_number() OVER (ORDER BY risk_aggregation_score DESC, transaction_id) AS INTEGER) AS rank,
       transaction_id, account_id, transaction_timestamp, Amount, risk_aggregation_score, is_fraud
FROM enriched
ORDER BY risk_aggregation_score DESC, transaction_id
LIMIT 20
"""

FIRST_EVENTS_SQL = f"""
WITH {_ENRICHED}
SELECT CAST(row_number() OVER (ORDER BY transaction_timestamp, row_idx) AS INTEGER) AS seq,
       row_idx, transaction_id, transaction_timestamp, account_id, Amount
FROM enriched
ORDER BY transaction_timestamp, row_idx
LIMIT 120
"""

INGEST_CARD_TRANSACTIONS_SQL = (
    "SELECT row_idx, Time, " + ", ".join(_V) + ", Amount, Class FROM card_transactions"
)

DRIFT_BASELINE_SQL = f"""
WITH {_ENRICHED},
long AS (
  UNPIVOT (SELECT Amount, amount_to_avg_ratio, txn_velocity_score, risk_aggregation_score FROM enriched)
  ON Amount, amount_to_avg_ratio, txn_velocity_score, risk_aggregation_score
  INTO NAME feature_name VALUE v
)
SELECT feature_name,
       round_even(avg(v) * 1000000, 0) / 1000000 AS mean,
       round_even(greatest(stddev_pop(v), 1e-6) * 1000000, 0) / 1000000 AS std
FROM long GROUP BY feature_name
"""

INJECT_DRIFT_SQL = f"""
WITH {_ENRICHED},
first AS (
  SELECT CAST(row_number() OVER (ORDER BY transaction_timestamp, row_idx) AS INTEGER) AS seq, *
  FROM enriched ORDER BY transaction_timestamp, row_idx LIMIT 120
)
SELECT seq, row_idx,
       CASE WHEN seq >= 70 THEN Amount * 3.5 ELSE Amount END AS Amount,
       CASE WHEN seq >= 70 THEN amount_to_avg_ratio * 2.0 ELSE amount_to_avg_ratio END AS amount_to_avg_ratio,
       CASE WHEN seq >= 70 THEN txn_velocity_score * 1.75 ELSE txn_velocity_score END AS txn_velocity_score,
       CASE WHEN seq >= 70 THEN risk_aggregation_score * 2.4 ELSE risk_aggregation_score END AS risk_aggregation_score
FROM first
"""


def _stress_statement() -> str:
    from riskloom.plans.monitoring_sql import _cusum_steps, _r4

    features = ["Amount", "amount_to_avg_ratio", "txn_velocity_score", "risk_aggregation_score"]
    factors = {"Amount": 3.5, "amount_to_avg_ratio": 2.0, "txn_velocity_score": 1.75, "risk_aggregation_score": 2.4}
    injected = ", ".join(
        f"CASE WHEN seq >= 70 THEN {f} * {k} ELSE {f} END AS {f}" for f, k in factors.items()
    )
    base = f"""{_ENRICHED[1:]},
base AS (
  SELECT f.name AS feature_name,
         round_even(avg(f.x) * 1000000, 0) / 1000000 AS m,
         round_even(greatest(stddev_pop(f.x), 1e-6) * 1000000, 0) / 1000000 AS s
  FROM enriched, (SELECT unnest([{", ".join(f"{{'name': '{f}', 'x': {f}}}" for f in features)}]) AS f)
  GROUP BY f.name
),
replay AS (
  SELECT seq, {injected} FROM (
    SELECT CAST(row_number() OVER (ORDER BY transaction_timestamp, row_idx) AS INTEGER) AS seq, *
    FROM enriched ORDER BY transaction_timestamp, row_idx LIMIT 120)
)"""
    obs = f"""
  SELECT NULL AS seg, r.seq, f.name AS feature_name, f.x AS x, b.m, greatest(b.s, 1e-6) AS sigma,
         row_number() OVER (PARTITION BY f.name ORDER BY r.seq) AS i
  FROM replay r, (SELECT unnest([{", ".join(f"{{'name': '{f}', 'x': r.{f}}}" for f in features)}]) AS f)
  JOIN base b ON b.feature_name = f.name"""
    rank = "CASE s.feature_name " + " ".join(f"WHEN '{f}' THEN {i}" for i, f in enumerate(features)) + " END"
    return f"""{_cusum_steps(base, obs)}
SELECT CAST(s.seq AS INTEGER) AS seq, alert_ordinal, alert_ordinal % 3 = 0 AS retrain_trigger,
       s.feature_name, s.direction,
       {_r4("abs(s.d)")} AS drift_score, {_r4("s.cusum")} AS cusum_value,
       {_r4("s.h")} AS threshold, {_r4("s.x")} AS observed_value,
       'CUSUM drift detected for ' || s.feature_name || ' with ' || s.direction || ' movement.' AS message
FROM (SELECT *, row_number() OVER (ORDER BY seq, {rank.replace("s.feature_name", "feature_name")}) AS alert_ordinal
      FROM steps WHERE direction IS NOT NULL) s
"""


DRIFT_STRESS_TEST_SQL = _stress_statement()


EVENT_LOG_APPEND_SQL = """
SELECT transaction_id, event_timestamp, model_version, fraud_probability, stored_at FROM scored_event_log
"""

_NUMERIC_TERMS = [
    "Time", *_V, "Amount", "account_age_days", "hour_of_day", "weekend_flag", "previous_txn_count",
    "avg_spend_rolling", "merchant_txn_count", "time_delta_seconds", "txn_velocity_score",
    "region_risk_score", "amount_zscore", "amount_to_avg_ratio", "risk_aggregation_score",
]
_CATEGORY_TERMS = ["transaction_id", "account_id", "merchant_category", "transaction_type", "region"]

_SCORED = f"""
{_ENRICHED[1:]},
active AS (SELECT * FROM model_registry ORDER BY registered_at DESC, active_model_path DESC LIMIT 1),
terms AS (
  SELECT DISTINCT w.term, w.center, w.scale, w.weight
  FROM model_weights w JOIN active a ON w.model_path = a.active_model_path
),
numeric_values AS (
  SELECT transaction_id, f.term, f.x
  FROM enriched, (SELECT unnest([{", ".join(f"{{'term': '{c}', 'x': CAST({c} AS DOUBLE)}}" for c in _NUMERIC_TERMS)}]) AS f)
),
category_values AS (
  SELECT transaction_id, f.term
  FROM enriched, (SELECT unnest([{", ".join(f"{{'term': '{c}=' || {c}}}" for c in _CATEGORY_TERMS)}]) AS f)
),
contributions AS (
  SELECT e.transaction_id, t.weight AS c FROM enriched e CROSS JOIN terms t WHERE t.term = 'intercept'
  UNION ALL
  SELECT v.transaction_id, coalesce(t.weight * (v.x - t.center) / t.scale, 0.0)
  FROM numeric_values v JOIN terms t ON t.term = v.term
  UNION ALL
  SELECT v.transaction_id, t.weight FROM category_values v JOIN terms t ON t.term = v.term
),
model_scores AS (
  SELECT transaction_id, 1.0 / (1.0 + exp(-sum(c))) AS p FROM contributions GROUP BY transaction_id
)"""

SCORE_WITH_WEIGHTS_SQL = f"""
WITH {_SCORED}
SELECT transaction_id, p AS fraud_probability FROM model_scores
"""

BATCH_PREDICT_SQL = f"""
WITH {_SCORED}
SELECT s.transaction_id, round_even(s.p * 10000, 0) / 10000 AS fraud_probability,
       CASE WHEN s.p >= 0.8 THEN 'HIGH' WHEN s.p >= 0.45 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       a.model_name, a.model_version
FROM model_scores s CROSS JOIN active a
"""


_TRAINING_CATEGORIES = ["account_id", "merchant_category", "transaction_type", "region"]


def _fit_statement() -> str:
    parts = []
    for c in _NUMERIC_TERMS:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"""SELECT '{c}' AS feature_name, 'numeric' AS kind, med AS fill,
       avg(coalesce(CASE WHEN isfinite({x}) OR isinf({x}) THEN {x} END, med)) AS center,
       CASE WHEN stddev_pop(coalesce(CASE WHEN isfinite({x}) OR isinf({x}) THEN {x} END, med)) = 0 THEN 1.0
            ELSE stddev_pop(coalesce(CASE WHEN isfinite({x}) OR isinf({x}) THEN {x} END, med)) END AS scale,
       NULL::VARCHAR AS fill_text, NULL::VARCHAR[] AS categories
FROM enriched, (SELECT median(CASE WHEN isfinite({x}) OR isinf({x}) THEN {x} END) AS med FROM enriched)
GROUP BY med"""
        )
    for c in _TRAINING_CATEGORIES:
        parts.append(
            f"""SELECT '{c}', 'categorical', NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       (SELECT {c} FROM enriched WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1),
       (SELECT list_sort(list(DISTINCT {c})) FROM enriched WHERE {c} IS NOT NULL)"""
        )
    return f"WITH {_ENRICHED[1:]}\n" + "\nUNION ALL\n".join(parts)


FIT_PREPROCESSING_SQL = _fit_statement()

FEATURE_SPEC_SQL = "SELECT * FROM (VALUES " + ", ".join(
    [f"('{c}', 'numeric', {i + 1}, true)" for i, c in enumerate(_NUMERIC_TERMS)]
    + [f"('{c}', 'categorical', {i + 1}, {'false' if c == 'transaction_id' else 'true'})" for i, c in enumerate(_CATEGORY_TERMS)]
) + ") AS t(feature_name, kind, position, used_in_training)"


def _vector_statement() -> str:
    fit = _fit_statement()
    fit_body = fit[len(f"WITH {_ENRICHED[1:]}\n"):]
    numeric = []
    for c in _NUMERIC_TERMS:
        x = f"CAST({c} AS DOUBLE)"
        fill, center, scale = (f"(SELECT {col} FROM fit WHERE feature_name = '{c}')" for col in ("fill", "center", "scale"))
        numeric.append(f"(coalesce(CASE WHEN isfinite({x}) OR isinf({x}) THEN {x} END, {fill}) - {center}) / {scale}")
    blocks = [f"[{', '.join(numeric)}]"]
    pivots = []
    for i, c in enumerate(_TRAINING_CATEGORIES):
        pivots.append(f"max(CASE WHEN feature_name = '{c}' THEN categories END) AS cats_{i}")
        pivots.append(f"max(CASE WHEN feature_name = '{c}' THEN fill_text END) AS mode_{i}")
        blocks.append(
            f"list_transform(cats_{i}, lambda cat: CASE WHEN cat = coalesce({c}, mode_{i}) THEN 1.0 ELSE 0.0 END)"
        )
    return f"""WITH {_ENRICHED[1:]},
fit AS ({fit_body}),
cat_fit AS (SELECT {', '.join(pivots)} FROM fit)
SELECT row_idx, list_concat({', '.join(blocks)}) AS features FROM enriched CROSS JOIN cat_fit
"""


PREPROCESS_FEATURES_SQL = _vector_statement()
