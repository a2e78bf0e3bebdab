"""Fixed schemas of every table the platform reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

V_COLUMNS = [f"V{i}" for i in range(1, 29)]

# Columns the enrichment reads from the raw export.
REQUIRED_RAW_COLUMNS = ["Time", *V_COLUMNS, "Amount", "Class"]

RAW_TRANSACTION_SCHEMA = T.StructType(
    [T.StructField("row_idx", T.LongType())]
    + [T.StructField("Time", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in V_COLUMNS]
    + [T.StructField("Amount", T.DoubleType()), T.StructField("Class", T.IntegerType())]
)

# The 19 columns the enrichment adds, in output order.
DERIVED_FIELDS = [
    ("transaction_timestamp", T.TimestampType()),
    ("transaction_id", T.StringType()),
    ("account_id", T.StringType()),
    ("merchant_category", T.StringType()),
    ("transaction_type", T.StringType()),
    ("region", T.StringType()),
    ("account_age_days", T.IntegerType()),
    ("hour_of_day", T.IntegerType()),
    ("weekend_flag", T.BooleanType()),
    ("previous_txn_count", T.LongType()),
    ("avg_spend_rolling", T.DoubleType()),
    ("merchant_txn_count", T.LongType()),
    ("time_delta_seconds", T.DoubleType()),
    ("txn_velocity_score", T.DoubleType()),
    ("region_risk_score", T.DoubleType()),
    ("amount_zscore", T.DoubleType()),
    ("amount_to_avg_ratio", T.DoubleType()),
    ("risk_aggregation_score", T.DoubleType()),
    ("is_fraud", T.IntegerType()),
]

ENRICHED_SCHEMA = T.StructType(
    list(RAW_TRANSACTION_SCHEMA.fields)
    + [T.StructField(name, dtype) for name, dtype in DERIVED_FIELDS]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

# The four features the drift monitor watches, in alert order.
MONITORED_FEATURES = [
    "Amount",
    "amount_to_avg_ratio",
    "txn_velocity_score",
    "risk_aggregation_score",
]

# Categorical feature names, in the order the model uses them.
CATEGORICAL_FEATURE_NAMES = [
    "transaction_id",
    "account_id",
    "merchant_category",
    "transaction_type",
    "region",
]

_FEATURE_FIELDS = [
    T.StructField("account_id", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("amount_to_avg_ratio", T.DoubleType()),
    T.StructField("txn_velocity_score", T.DoubleType()),
    T.StructField("risk_aggregation_score", T.DoubleType()),
    T.StructField("Class", T.IntegerType()),
]

SCORED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("schema_version", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("fraud_probability", T.DoubleType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("features", T.StructType(_FEATURE_FIELDS)),
        T.StructField(
            "raw_transaction",
            T.StructType(_FEATURE_FIELDS + [T.StructField("is_fraud", T.IntegerType())]),
        ),
        T.StructField("actual_label", T.IntegerType()),
        T.StructField("stored_at", T.TimestampType()),
    ]
)

DRIFT_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("feature_name", T.StringType()),
        T.StructField("drift_score", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("direction", T.StringType()),
        T.StructField("observed_value", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("message", T.StringType()),
        T.StructField("stored_at", T.TimestampType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("kafka_ts", T.TimestampType()),
    ]
)

_FEATURE_SPEC_TYPE = T.StructType(
    [
        T.StructField("numeric_features", T.ArrayType(T.StringType())),
        T.StructField("categorical_features", T.ArrayType(T.StringType())),
        T.StructField("target_column", T.StringType()),
    ]
)

TRAINING_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField(
            "params",
            T.StructType(
                [
                    T.StructField("estimator", T.StringType()),
                    T.StructField("rows", T.LongType()),
                ]
            ),
        ),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField(
            "artifacts", T.StructType([T.StructField("feature_spec", _FEATURE_SPEC_TYPE)])
        ),
        T.StructField("session_id", T.StringType()),
    ]
)

MODEL_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("active_model_path", T.StringType()),
        T.StructField("selected_estimator", T.StringType()),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("baseline_means", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("baseline_stds", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("session_id", T.StringType()),
    ]
)

MODEL_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_path", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

RETRAIN_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("accepted", T.BooleanType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("challenger_metric", T.DoubleType()),
        T.StructField("incumbent_metric", T.DoubleType()),
        T.StructField("reason", T.StringType()),
        T.StructField("stored_at", T.TimestampType()),
    ]
)

LABEL_FEEDBACK_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]
)
