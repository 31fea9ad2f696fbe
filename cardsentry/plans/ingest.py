"""Ingest jobs: decode the transaction topic and replay stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators.validate import quarantined
from cardsentry.session import new_work_dir, read_table
from cardsentry.sources import events

# DuckDB: decode broker records, keeping each field only with its JSON type.
PARSE_EVENTS_SQL = r"""
WITH m AS (
  SELECT partition, "offset", timestamp AS broker_time, try(decode(value)) AS txt FROM txn_messages
),
j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS d FROM m
),
f AS (
  SELECT partition, "offset", broker_time,
    CASE WHEN json_type(d, '$.txn_id') = 'VARCHAR' THEN json_extract_string(d, '$.txn_id') END AS txn_id,
    CASE WHEN json_type(d, '$.card_id') = 'VARCHAR' THEN json_extract_string(d, '$.card_id') END AS card_id,
    CASE WHEN json_type(d, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN try_cast(json_extract(d, '$.amount') AS DOUBLE) END AS amount,
    CASE WHEN json_type(d, '$.merchant') = 'VARCHAR' THEN json_extract_string(d, '$.merchant') END AS merchant,
    CASE WHEN json_type(d, '$.merchant_category') = 'VARCHAR'
         THEN json_extract_string(d, '$.merchant_category') END AS merchant_category,
    CASE WHEN json_type(d, '$.timestamp') = 'VARCHAR' THEN json_extract_string(d, '$.timestamp') END AS timestamp,
    CASE WHEN json_type(d, '$.is_fraud_label') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract(d, '$.is_fraud_label') AS INTEGER) END AS is_fraud_label
  FROM j
),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN timestamp
                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS event_time
  FROM f
)
SELECT partition, "offset", txn_id, card_id, amount, merchant, merchant_category, timestamp, is_fraud_label,
       broker_time AT TIME ZONE 'UTC' AS kafka_timestamp, event_time,
       (coalesce(txn_id, '') <> '' AND coalesce(card_id, '') <> '' AND coalesce(merchant, '') <> ''
        AND coalesce(merchant_category, '') <> '' AND amount IS NOT NULL AND NOT isnan(amount)
        AND event_time IS NOT NULL) AS is_valid
FROM t
"""

PARSE_EVENTS_COLUMNS = [
    "partition",
    "offset",
    "txn_id",
    "card_id",
    "amount",
    "merchant",
    "merchant_category",
    "timestamp",
    "is_fraud_label",
    "kafka_timestamp",
    "event_time",
    "is_valid",
]


def run_parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broker record decoded; those without a valid transaction are also written to a quarantine table."""
    parsed = events.parse_events(read_table(spark, data_dir, "txn_messages"))
    return quarantined(parsed, new_work_dir(spark, "rejected-records")).select(*PARSE_EVENTS_COLUMNS)


def run_encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.encode_events(read_table(spark, data_dir, "card_txns")).select("key", "value")


def run_event_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored transaction as a keyed message and read the messages back.

    The target here is a folder of records; with the Kafka connector on the
    class path the same call publishes to the topic.
    """
    path = new_work_dir(spark, "event-replay") + "/txn.events"
    events.publish_events(read_table(spark, data_dir, "card_txns"), "parquet", {"path": path})
    return spark.read.parquet(path).select("key", "value", "timestamp")
