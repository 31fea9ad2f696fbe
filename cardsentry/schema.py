"""Names, types and defaults shared by every job.

The feature list is the model's input order; the online payload, the offline
table and the training vector all use exactly these names.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTITY_KEY = "card_id"
LABEL_COLUMN = "is_fraud_label"

# The eight model features, in model (vector) order.
FEATURE_COLUMNS: list[str] = [
    "txn_count_1h",
    "txn_amount_sum_1h",
    "txn_amount_avg_1h",
    "txn_amount_max_1h",
    "txn_count_24h",
    "txn_amount_avg_24h",
    "distinct_merchant_categories_1h",
    "amount_zscore_vs_24h",
]

# Cold-start value of each feature, used when a card has no live online
# record or a stored value is missing.
COLD_START_DEFAULTS: dict[str, float] = {
    "txn_count_1h": 1.0,
    "txn_amount_sum_1h": 50.0,
    "txn_amount_avg_1h": 50.0,
    "txn_amount_max_1h": 50.0,
    "txn_count_24h": 3.0,
    "txn_amount_avg_24h": 50.0,
    "distinct_merchant_categories_1h": 1.0,
    "amount_zscore_vs_24h": 0.0,
}

# Count features are integers; the others are doubles.
COUNT_FEATURES = {"txn_count_1h", "txn_count_24h", "distinct_merchant_categories_1h"}

ONLINE_KEY_PREFIX = "features:"
ONLINE_TTL_SECONDS = 86_400
EVENT_TOPIC = "txn.events"

# Decision thresholds on the unrounded fraud probability.
FLAG_THRESHOLD = 0.75
BLOCK_THRESHOLD = 0.92

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("is_fraud_label", T.IntegerType()),
    ]
)

TRANSACTION_FIELDS = [f.name for f in TRANSACTION_SCHEMA.fields]


def feature_type(name: str) -> T.DataType:
    return T.LongType() if name in COUNT_FEATURES else T.DoubleType()


# Column order of a stored feature row (the offline store adds event_date,
# batch_id and available_at).
FEATURE_ROW_COLUMNS = [
    "card_id",
    "window_start",
    "window_end",
    "txn_count_1h",
    "txn_amount_sum_1h",
    "txn_amount_avg_1h",
    "txn_amount_max_1h",
    "txn_count_24h",
    "txn_amount_avg_24h",
    "distinct_merchant_categories_1h",
    "amount_zscore_vs_24h",
    "txn_amount_stddev_24h",
]

OFFLINE_COLUMNS = FEATURE_ROW_COLUMNS + ["event_date", "batch_id", "available_at"]
