"""Column names and Spark SQL types of the data that the jobs exchange.

Schemas are never inferred from files, so a change of date format cannot change the model's features.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

# A labelled payment, in the column order of the CSV export.
PAYMENT_SCHEMA: Schema = {
    "trans_date_trans_time": "string",
    "cc_num": "bigint",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "first": "string",
    "last": "string",
    "gender": "string",
    "street": "string",
    "city": "string",
    "state": "string",
    "zip": "int",
    "lat": "double",
    "long": "double",
    "city_pop": "int",
    "job": "string",
    "dob": "string",
    "trans_num": "string",
    "unix_time": "bigint",
    "merch_lat": "double",
    "merch_long": "double",
    "is_fraud": "int",
}

# The JSON fields of a live, unlabelled payment event.
EVENT_SCHEMA: Schema = {
    "transaction_id": "string",
    "trans_date_trans_time": "string",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "first": "string",
    "last": "string",
    "gender": "string",
    "street": "string",
    "city": "string",
    "state": "string",
    "zip": "int",
    "lat": "double",
    "long": "double",
    "city_pop": "int",
    "job": "string",
    "dob": "string",
    "trans_num": "string",
    "timestamp": "string",
    "server_timestamp": "string",
}

# The JSON fields of a published decision.
DECISION_SCHEMA: Schema = {
    "transaction_id": "string",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "gender": "string",
    "state": "string",
    "lat": "double",
    "long": "double",
    "city_pop": "int",
    "timestamp": "string",
    "ml_prediction": "int",
    "fraud_probability": "double",
    "fraud_score": "double",
    "fraud_status": "string",
    "recommended_action": "string",
    "model_version": "string",
    "prediction_timestamp": "timestamp",
    "processing_timestamp": "timestamp",
}

# The JSON fields of a published metrics window.
WINDOW_METRICS_SCHEMA: Schema = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "fraud_status": "string",
    "transaction_count": "bigint",
    "total_amount": "double",
    "avg_amount": "double",
    "max_amount": "double",
    "min_amount": "double",
    "avg_fraud_probability": "double",
    "predicted_fraud_count": "bigint",
}

# A topic message, uniquely identified by its partition and offset.
MESSAGE_SCHEMA: Schema = {
    "topic_partition": "bigint",
    "topic_offset": "bigint",
    "broker_timestamp": "timestamp",
    "value": "binary",
}
MESSAGE_ID_COLUMNS = ("topic_partition", "topic_offset")

# A transaction's confirmed fraud label, reported after the decision.
LABEL_REPORT_SCHEMA: Schema = {
    "label_id": "bigint",
    "transaction_id": "string",
    "is_fraud": "int",
    "confirmed_at": "timestamp",
}

# A node of a saved random forest; ``feature`` is empty for leaf nodes.
FOREST_NODE_SCHEMA: Schema = {
    "model_version": "string",
    "tree_no": "bigint",
    "node_no": "bigint",
    "feature": "string",
    "threshold": "double",
    "match_value": "string",
    "left_child": "bigint",
    "right_child": "bigint",
    "legit_weight": "double",
    "fraud_weight": "double",
}

# The decision fields shown to operators and analysts.
MONITOR_COLUMNS = (
    "transaction_id",
    "merchant",
    "amt",
    "fraud_probability",
    "fraud_status",
    "ml_prediction",
    "recommended_action",
)

# The model's features, in feature vector order, and its label column.
NUMERIC_FEATURES = ("amt", "lat", "long", "city_pop")
CATEGORICAL_FEATURES = ("category", "gender", "state")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL_COLUMN = "is_fraud"

# The column that identifies which model produced a score or decision.
MODEL_COLUMN = "model_version"

# The payment columns allowed in training; all others identify a person, card or merchant.
TRAINING_COLUMNS = (
    "trans_date_trans_time",
    "category",
    "amt",
    "gender",
    "state",
    "lat",
    "long",
    "city_pop",
    "dob",
    "is_fraud",
)


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers and parsers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
