"""Feature jobs over landed transactions (`card_txns`).

Each `run_*` function reads the tables it needs from a data folder and returns
a lazy DataFrame.  The `*_SQL` constants state the same results in DuckDB SQL
over views named after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import validate, windows
from cardsentry.session import new_work_dir, read_table

# DuckDB: landed transactions with their parsed event time (naive UTC) and
# only the rows that pass validation.
VALID_TXNS_SQL = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN timestamp
                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS event_time
  FROM card_txns
),
valid AS (
  SELECT * FROM parsed
  WHERE txn_id <> '' AND card_id <> '' AND merchant <> '' AND merchant_category <> ''
    AND amount IS NOT NULL AND NOT isnan(amount) AND event_time IS NOT NULL
)"""

VALIDATE_EVENTS_SQL = (
    "WITH "
    + VALID_TXNS_SQL
    + r"""
SELECT p.txn_id, p.card_id, p.amount, p.merchant, p.merchant_category, p.timestamp, p.is_fraud_label,
       p.kafka_timestamp AT TIME ZONE 'UTC' AS kafka_timestamp, p.event_time,
       (coalesce(p.txn_id, '') <> '' AND coalesce(p.card_id, '') <> '' AND coalesce(p.merchant, '') <> ''
        AND coalesce(p.merchant_category, '') <> '' AND p.amount IS NOT NULL AND NOT isnan(p.amount)
        AND p.event_time IS NOT NULL) AS is_valid
FROM parsed p
"""
)

HOURLY_FEATURES_SQL = (
    "WITH "
    + VALID_TXNS_SQL
    + """
SELECT card_id, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS txn_count_1h, sum(amount) AS txn_amount_sum_1h, avg(amount) AS txn_amount_avg_1h,
       max(amount) AS txn_amount_max_1h, count(DISTINCT merchant_category) AS distinct_merchant_categories_1h
FROM valid GROUP BY 1, 2
"""
)

DAILY_FEATURES_SQL = (
    "WITH "
    + VALID_TXNS_SQL
    + """
SELECT card_id, date_trunc('day', event_time) AS window_start,
       date_trunc('day', event_time) + INTERVAL 1 DAY AS window_end,
       count(*) AS txn_count_24h, avg(amount) AS txn_amount_avg_24h,
       CASE WHEN count(*) < 2 THEN NULL WHEN min(amount) = max(amount) THEN 0.0
            ELSE stddev_samp(amount) END AS txn_amount_stddev_24h
FROM valid GROUP BY 1, 2
"""
)

_HOURLY_AND_DAILY_SQL = (
    "WITH "
    + VALID_TXNS_SQL
    + """,
hourly AS (
  SELECT card_id, date_trunc('hour', event_time) AS window_start,
         date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
         count(*) AS txn_count_1h, sum(amount) AS txn_amount_sum_1h, avg(amount) AS txn_amount_avg_1h,
         max(amount) AS txn_amount_max_1h, count(DISTINCT merchant_category) AS distinct_merchant_categories_1h
  FROM valid GROUP BY 1, 2
),
daily AS (
  SELECT card_id, date_trunc('day', event_time) AS day_start,
         count(*) AS txn_count_24h, avg(amount) AS txn_amount_avg_24h,
         CASE WHEN count(*) < 2 THEN NULL WHEN min(amount) = max(amount) THEN 0.0
              ELSE stddev_samp(amount) END AS txn_amount_stddev_24h
  FROM valid GROUP BY 1, 2
)"""
)

JOIN_WINDOWS_SQL = (
    _HOURLY_AND_DAILY_SQL
    + """
SELECT h.card_id, h.window_start, h.window_end, h.txn_count_1h, h.txn_amount_sum_1h, h.txn_amount_avg_1h,
       h.txn_amount_max_1h, h.distinct_merchant_categories_1h,
       d.txn_count_24h, d.txn_amount_avg_24h, d.txn_amount_stddev_24h
FROM hourly h LEFT JOIN daily d ON h.card_id = d.card_id AND date_trunc('day', h.window_start) = d.day_start
"""
)

CARD_FEATURES_SQL = (
    _HOURLY_AND_DAILY_SQL
    + """
SELECT h.card_id, h.window_start, h.window_end, h.txn_count_1h, h.txn_amount_sum_1h, h.txn_amount_avg_1h,
       h.txn_amount_max_1h, d.txn_count_24h, d.txn_amount_avg_24h, h.distinct_merchant_categories_1h,
       (h.txn_amount_max_1h - d.txn_amount_avg_24h)
         / CASE WHEN d.txn_amount_stddev_24h IS NULL OR d.txn_amount_stddev_24h = 0 THEN 1.0
                ELSE d.txn_amount_stddev_24h END AS amount_zscore_vs_24h,
       d.txn_amount_stddev_24h, CAST(h.window_end AS DATE) AS event_date
FROM hourly h LEFT JOIN daily d ON h.card_id = d.card_id AND date_trunc('day', h.window_start) = d.day_start
"""
)

CARD_FEATURES_TO_DATE_SQL = (
    "WITH "
    + VALID_TXNS_SQL
    + """,
hourly AS (
  SELECT card_id, date_trunc('hour', event_time) AS window_start,
         date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
         count(*) AS txn_count_1h, sum(amount) AS txn_amount_sum_1h, avg(amount) AS txn_amount_avg_1h,
         max(amount) AS txn_amount_max_1h, count(DISTINCT merchant_category) AS distinct_merchant_categories_1h
  FROM valid GROUP BY 1, 2
),
so_far AS (
  SELECT h.card_id, h.window_start, count(*) AS txn_count_24h, avg(v.amount) AS txn_amount_avg_24h,
         CASE WHEN count(*) < 2 THEN NULL WHEN min(v.amount) = max(v.amount) THEN 0.0
              ELSE stddev_samp(v.amount) END AS txn_amount_stddev_24h
  FROM hourly h JOIN valid v
    ON v.card_id = h.card_id AND date_trunc('day', v.event_time) = date_trunc('day', h.window_start)
   AND v.event_time < h.window_end
  GROUP BY 1, 2
)
SELECT h.card_id, h.window_start, h.window_end, h.txn_count_1h, h.txn_amount_sum_1h, h.txn_amount_avg_1h,
       h.txn_amount_max_1h, d.txn_count_24h, d.txn_amount_avg_24h, h.distinct_merchant_categories_1h,
       (h.txn_amount_max_1h - d.txn_amount_avg_24h)
         / CASE WHEN d.txn_amount_stddev_24h IS NULL OR d.txn_amount_stddev_24h = 0 THEN 1.0
                ELSE d.txn_amount_stddev_24h END AS amount_zscore_vs_24h,
       d.txn_amount_stddev_24h, CAST(h.window_end AS DATE) AS event_date
FROM hourly h JOIN so_far d ON h.card_id = d.card_id AND h.window_start = d.window_start
"""
)

WINDOW_FEATURES_7D_SQL = (
    "WITH "
    + VALID_TXNS_SQL
    + """
SELECT card_id, time_bucket(INTERVAL 7 DAY, event_time, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 7 DAY, event_time, TIMESTAMP '1970-01-01') + INTERVAL 7 DAY AS window_end,
       count(*) AS txn_count_7d, avg(amount) AS avg_amount_7d
FROM valid GROUP BY 1, 2
"""
)


def landed_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows of `card_txns` with their parsed `event_time`."""
    return validate.valid_events(read_table(spark, data_dir, "card_txns"))


def run_validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row with its event time and verdict; rejected ones are also written to a quarantine table."""
    checked = validate.validate_events(read_table(spark, data_dir, "card_txns"))
    return validate.quarantined(checked, new_work_dir(spark, "rejected-events"))


def run_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.hourly_features(landed_valid(spark, data_dir))


def run_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.daily_features(landed_valid(spark, data_dir))


def run_join_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    events = landed_valid(spark, data_dir)
    return windows.join_windows(windows.hourly_features(events), windows.daily_features(events))


def run_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship feature row per card and hour, whole-day daily scope."""
    return windows.card_features(landed_valid(spark, data_dir))


def run_card_features_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows whose daily statistics only see the day so far."""
    return windows.card_features(landed_valid(spark, data_dir), daily_scope="to_date")


def run_window_features_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.weekly_features(landed_valid(spark, data_dir))
