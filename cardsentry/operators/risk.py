"""Risk aggregates per merchant, category and day, from the same window specs
as the card features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.windows import WindowSpec, window_features

_RISK_AGGREGATES = (
    ("txn_count", "count(1)"),
    ("amount_sum", "sum(amount)"),
    ("distinct_cards", "count(DISTINCT card_id)"),
    ("labelled", "count(is_fraud_label)"),
    ("fraud", "count_if(is_fraud_label = 1)"),
)

DAILY_RISK = WindowSpec("1d", "1 day", _RISK_AGGREGATES)
HOURLY_RISK = WindowSpec("1h", "1 hour", _RISK_AGGREGATES)


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("fraud_rate", F.try_divide(F.col("fraud").cast("double"), F.col("labelled")))


def risk_aggregates(events: DataFrame, key: str, duration: str) -> DataFrame:
    """Per `key` value (as stored) and tumbling window of `duration`: volume,
    amount, distinct cards, labelled rows, fraud and the labelled fraud rate."""
    spec = WindowSpec(f"risk_{duration}", duration, _RISK_AGGREGATES)
    return _with_rate(window_features(events, spec, key=key))


def merchant_risk(events: DataFrame) -> DataFrame:
    """Per merchant (as stored) and UTC day: volume, distinct cards and labelled fraud rate."""
    d = window_features(events, DAILY_RISK, key="merchant")
    return _with_rate(d).select(
        "merchant", F.to_date("window_start").alias("txn_date"),
        "txn_count", "amount_sum", "distinct_cards", "labelled", "fraud", "fraud_rate",
    )


def category_risk(events: DataFrame) -> DataFrame:
    """Per merchant category (as stored) and UTC hour: the same measures."""
    h = window_features(events, HOURLY_RISK, key="merchant_category")
    return _with_rate(h).select(
        "merchant_category", "window_start",
        "txn_count", "amount_sum", "distinct_cards", "labelled", "fraud", "fraud_rate",
    )


def label_balance_by_day(events: DataFrame) -> DataFrame:
    """Per UTC date of event time: rows, labelled rows, fraud and the fraud rate."""
    d = events.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("is_fraud_label").alias("labelled"),
        F.count_if(F.col("is_fraud_label") == 1).alias("fraud"),
    )
    return _with_rate(d)
