"""Jobs over the deliveries of transactions: one current row each, and what topic and table disagree on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.audit import audit_landing
from cardsentry.operators.transactions import merge_into, read_transactions
from cardsentry.operators.validate import quarantined, validate_events
from cardsentry.plans.features import VALID_TXNS_SQL
from cardsentry.plans.ingest import PARSE_EVENTS_SQL
from cardsentry.session import new_work_dir, read_table
from cardsentry.sources.events import parse_events
from cardsentry.sources.online import ts_literal

#: Start of what the live topic still keeps.
TOPIC_START = dt.datetime(2025, 3, 17)

TRANSACTION_MERGE_SQL = (
    "WITH "
    + VALID_TXNS_SQL
    + """,
newest AS (
  SELECT * FROM valid QUALIFY row_number() OVER (
    PARTITION BY txn_id ORDER BY kafka_timestamp DESC, event_time DESC, amount DESC, card_id DESC, merchant DESC, merchant_category DESC) = 1
),
labels AS (
  SELECT txn_id, is_fraud_label FROM valid WHERE is_fraud_label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY kafka_timestamp DESC, is_fraud_label DESC) = 1
),
counts AS (
  SELECT txn_id, count(*) AS deliveries, min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival
  FROM valid GROUP BY 1
)
SELECT n.txn_id, n.card_id, n.amount, n.merchant, n.merchant_category, n.event_time, l.is_fraud_label, c.deliveries,
       c.first_arrival AT TIME ZONE 'UTC' AS first_arrival, c.last_arrival AT TIME ZONE 'UTC' AS last_arrival
FROM newest n JOIN counts c USING (txn_id) LEFT JOIN labels l USING (txn_id)
"""
)

_DELIVERED = "txn_id, card_id, amount, merchant, merchant_category, timestamp, is_fraud_label"

LANDING_AUDIT_SQL = f"""
WITH decoded AS ({PARSE_EVENTS_SQL.replace("txn_messages", "live_messages")}),
both_sides AS (
  SELECT {_DELIVERED}, 1 AS m, 0 AS l FROM decoded WHERE txn_id IS NOT NULL
  UNION ALL
  SELECT {_DELIVERED.replace("amount", "CASE WHEN NOT isnan(amount) THEN amount END")}, 0, 1 FROM card_txns
  WHERE txn_id IS NOT NULL AND kafka_timestamp >= TIMESTAMPTZ '2025-03-17 00:00:00+00'
),
combinations AS (SELECT {_DELIVERED}, sum(m) AS m, sum(l) AS l FROM both_sides GROUP BY ALL)
SELECT txn_id, CAST(sum(m) AS BIGINT) AS messages, CAST(sum(l) AS BIGINT) AS landed_rows,
       CASE WHEN sum(m) = 0 THEN 'missing_message' WHEN sum(l) = 0 THEN 'not_landed'
            WHEN bool_and(m = l) THEN 'match' ELSE 'changed' END AS status
FROM combinations GROUP BY 1
"""


def merge_transactions(spark: SparkSession, arrivals: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Merge newly landed rows into the transaction table at `path` and return it.

    Invalid rows go to `quarantine_path` with their reason.
    """
    checked = quarantined(validate_events(arrivals), quarantine_path)
    merge_into(spark, checked.filter("is_valid"), path)
    return read_transactions(spark, path)


def run_transaction_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed transaction once, with its newest values and latest known fraud label."""
    root = new_work_dir(spark, "transactions")
    return merge_transactions(spark, read_table(spark, data_dir, "card_txns"), f"{root}/merged", f"{root}/quarantine")


def landing_audit(
    spark: SparkSession, messages: DataFrame, landed: DataFrame, since: dt.datetime, audit_path: str, quarantine_path: str
) -> DataFrame:
    """Compare the topic with the rows landed since `since`; the audit is written to `audit_path`.

    Messages that are no JSON object, tombstones included, go to `quarantine_path`.
    """
    parsed = parse_events(messages)
    fields = [F.col(c).isNull() for c in ("txn_id", "card_id", "amount", "merchant", "merchant_category", "timestamp", "is_fraud_label")]
    nothing = fields[0]
    for is_null in fields[1:]:
        nothing = nothing & is_null
    parsed.filter(nothing).write.mode("overwrite").parquet(quarantine_path)
    audit_landing(parsed, landed.filter(F.col("kafka_timestamp") >= ts_literal(since))).write.mode("overwrite").parquet(audit_path)
    return spark.read.parquet(audit_path)


def run_landing_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that the live topic and the landed table don't hold alike."""
    root = new_work_dir(spark, "landing-audit")
    tables = read_table(spark, data_dir, "live_messages"), read_table(spark, data_dir, "card_txns")
    return landing_audit(spark, *tables, TOPIC_START, f"{root}/audit", f"{root}/quarantine")
