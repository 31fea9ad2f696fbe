"""Jobs over the feature stores: backfill, dual write, compaction, refresh,
warehouse export, and the online read path.

Jobs that write take their target folders as arguments; the `run_*` forms
used for the bundled tables write into a fresh folder under the session's
checkpoint folder and return the written table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import validate, windows
from cardsentry.plans.features import landed_valid
from cardsentry.schema import COLD_START_DEFAULTS, ENTITY_KEY, FEATURE_COLUMNS, FEATURE_ROW_COLUMNS, OFFLINE_COLUMNS
from cardsentry.session import new_work_dir, read_table
from cardsentry.sources import offline, online, warehouse
from cardsentry.sources.dual_write import dual_write

SNAPSHOT_TIME = "2025-03-31 00:00:00"
OFFLINE_DAY = dt.date(2025, 3, 10)

_OFFLINE_COLS_SQL = ", ".join(
    f"{c} AT TIME ZONE 'UTC' AS {c}" if c in ("window_start", "window_end", "available_at") else c
    for c in OFFLINE_COLUMNS
)

LATEST_PER_ENTITY_SQL = f"""
SELECT {_OFFLINE_COLS_SQL} FROM offline_features
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY window_start DESC, batch_id DESC) = 1
"""

READ_OFFLINE_LATEST_SQL = f"""
SELECT {_OFFLINE_COLS_SQL} FROM offline_features
QUALIFY row_number() OVER (PARTITION BY card_id, window_start ORDER BY batch_id DESC, available_at DESC) = 1
"""

READ_OFFLINE_DAY_SQL = f"""
SELECT {_OFFLINE_COLS_SQL} FROM offline_features
WHERE CAST(window_start AT TIME ZONE 'UTC' AS DATE) = DATE '2025-03-10'
QUALIFY row_number() OVER (PARTITION BY card_id, window_start ORDER BY batch_id DESC, available_at DESC) = 1
"""

ONLINE_STORE_PURGE_SQL = """
SELECT key, payload, expires_at AT TIME ZONE 'UTC' AS expires_at FROM online_snapshot
WHERE expires_at > TIMESTAMPTZ '2025-03-31 00:00:00+00'
"""

# DuckDB: decode the live 'features:' records as of the snapshot time.
READ_ONLINE_SQL = r"""
WITH live AS (
  SELECT substr(key, 10) AS card_id,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
  FROM online_snapshot
  WHERE starts_with(key, 'features:') AND expires_at > TIMESTAMPTZ '2025-03-31 00:00:00+00'
)
SELECT card_id,
  CASE WHEN json_type(p, '$.txn_count_1h') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(p, '$.txn_count_1h') AS DOUBLE)::BIGINT END AS txn_count_1h,
  CASE WHEN json_type(p, '$.txn_amount_sum_1h') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(p, '$.txn_amount_sum_1h') AS DOUBLE) END AS txn_amount_sum_1h,
  CASE WHEN json_type(p, '$.txn_amount_avg_1h') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(p, '$.txn_amount_avg_1h') AS DOUBLE) END AS txn_amount_avg_1h,
  CASE WHEN json_type(p, '$.txn_amount_max_1h') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(p, '$.txn_amount_max_1h') AS DOUBLE) END AS txn_amount_max_1h,
  CASE WHEN json_type(p, '$.txn_count_24h') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(p, '$.txn_count_24h') AS DOUBLE)::BIGINT END AS txn_count_24h,
  CASE WHEN json_type(p, '$.txn_amount_avg_24h') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(p, '$.txn_amount_avg_24h') AS DOUBLE) END AS txn_amount_avg_24h,
  CASE WHEN json_type(p, '$.distinct_merchant_categories_1h') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(p, '$.distinct_merchant_categories_1h') AS DOUBLE)::BIGINT END AS distinct_merchant_categories_1h,
  CASE WHEN json_type(p, '$.amount_zscore_vs_24h') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(p, '$.amount_zscore_vs_24h') AS DOUBLE) END AS amount_zscore_vs_24h,
  try_cast(json_extract_string(p, '$._updated_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at
FROM live
"""


_VECTOR_DEFAULTS = [(c, repr(COLD_START_DEFAULTS[c])) for c in FEATURE_COLUMNS]

FEATURE_VECTOR_SQL = (
    "WITH o AS ("
    + READ_ONLINE_SQL
    + ")\nSELECT card_id, ["
    + ", ".join(f"coalesce(CAST({c} AS DOUBLE), {d})" for c, d in _VECTOR_DEFAULTS)
    + "] AS features, CAST("
    + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c, _ in _VECTOR_DEFAULTS)
    + " AS INTEGER) AS n_defaulted FROM o\n"
)


def snapshot_time():
    return online.ts_literal(SNAPSHOT_TIME)


# ------------------------------------------------------------ offline reads


def run_latest_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    return offline.latest_per_entity(read_table(spark, data_dir, "offline_features"))


def run_read_offline_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return offline.latest_versions(read_table(spark, data_dir, "offline_features")).select(*OFFLINE_COLUMNS)


def run_read_offline_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return offline.read_offline_day(read_table(spark, data_dir, "offline_features"), OFFLINE_DAY).select(
        *OFFLINE_COLUMNS
    )


def run_online_records(spark: SparkSession, data_dir: str) -> DataFrame:
    current = offline.latest_per_entity(read_table(spark, data_dir, "offline_features"))
    return online.online_records(current, snapshot_time())


# ------------------------------------------------------------ offline writes


def feature_backfill(
    spark: SparkSession, txns: DataFrame, store_path: str, quarantine_path: str, batch_id: int = 0
) -> DataFrame:
    """Backfill the offline store from landed transactions.

    Rejected rows go to `quarantine_path` with their reason; the valid ones
    become feature rows (whole-day scope, as the stream computes them) stamped
    with `batch_id` and `available_at = window_end`.  Rerunning with the same
    batch_id replaces the rows it wrote.
    """
    # Two passes over the columnar input (quarantine, then features) cost less
    # than caching a table of landed events.
    checked = validate.validate_events(txns)
    checked.filter(~F.col("is_valid")).write.mode("overwrite").parquet(quarantine_path)
    valid = checked.filter("is_valid").drop("is_valid", "reject_reason")
    rows = offline.stamp_batch(windows.card_features(valid), batch_id)
    offline.write_offline(rows, store_path, batch_id)
    return offline.read_offline_store(spark, store_path)


def run_feature_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "backfill")
    return feature_backfill(
        spark, read_table(spark, data_dir, "card_txns"), f"{root}/offline", f"{root}/quarantine", batch_id=0
    )


def run_dual_write_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "dual-write")
    batch = windows.card_features(landed_valid(spark, data_dir))
    return dual_write(spark, batch, 0, f"{root}/online", f"{root}/offline", snapshot_time())


def run_offline_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature history, loaded as one batch and compacted in place."""
    store = new_work_dir(spark, "compaction")
    offline.write_offline(read_table(spark, data_dir, "offline_features"), store, 0)
    return offline.compact_offline(spark, store)


def run_online_store_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the online store still holds after expired records are taken out of it."""
    store = new_work_dir(spark, "online-purge")
    online.write_online(read_table(spark, data_dir, "online_snapshot"), store, 0, None)
    online.purge_online(spark, store, snapshot_time())
    return online.read_online_table(spark, store)


def online_refresh(
    spark: SparkSession, offline_rows: DataFrame, snapshot: DataFrame, online_path: str, now
) -> DataFrame:
    """Upsert each card's current offline features into the online table.

    The stored snapshot is loaded as batch 0 and the new records as batch 1;
    reading the table back keeps one record per key, the new one where a card
    has offline rows.  `written` is the number of keys upserted.
    """
    current = offline.latest_per_entity(offline_rows)
    records = online.online_records(current, now).withColumn("window_start", F.lit(None))
    online.write_online(snapshot.withColumn("window_start", F.lit(None)), online_path, 0, None)
    written = online.write_online(records, online_path, 1, None)
    return online.read_online_table(spark, online_path).withColumn("written", F.lit(written).cast("long"))


def run_online_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "online-refresh")
    return online_refresh(
        spark,
        read_table(spark, data_dir, "offline_features"),
        read_table(spark, data_dir, "online_snapshot"),
        f"{root}/online",
        snapshot_time(),
    )


def run_warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feature rows to a warehouse table (here a Parquet folder) and read it back."""
    root = new_work_dir(spark, "warehouse")
    opts = {"path": f"{root}/card_features"}
    rows = windows.card_features(landed_valid(spark, data_dir))
    warehouse.write_warehouse(rows, "parquet", opts)
    return warehouse.read_warehouse(spark, "parquet", opts).select(*FEATURE_ROW_COLUMNS)


# ------------------------------------------------------------ online reads


def live_online(spark: SparkSession, data_dir: str) -> DataFrame:
    return online.read_online(read_table(spark, data_dir, "online_snapshot"), snapshot_time())


def run_read_online(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_online(spark, data_dir)


def run_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    return online.feature_vector(live_online(spark, data_dir))


def run_lookup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "score_requests")
    return online.lookup_features(requests, live_online(spark, data_dir)).select(
        "request_id", ENTITY_KEY, "feature_source", *FEATURE_COLUMNS
    )


def run_cold_start_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = validate.validate_requests(read_table(spark, data_dir, "score_requests")).filter("is_valid")
    looked = online.lookup_features(requests, live_online(spark, data_dir))
    return (
        looked.groupBy(F.to_date("requested_at").alias("request_date"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("feature_source") == "cold_start_default").alias("cold_starts"),
        )
        .withColumn("cold_start_rate", F.col("cold_starts") / F.col("requests"))
    )
