"""Daily upkeep of the offline feature store from the transactions that arrived that day.

A run turns its arrivals into partial sums per card, hour and merchant category
and keeps them by event day and run.  Cards' days that gained a row get new
versions of all their hours, merged from the partial sums stored so far: raw
transactions are read once, in the run of their arrival, however late they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import validate, windows
from cardsentry.plans.features import VALID_TXNS_SQL
from cardsentry.schema import ENTITY_KEY
from cardsentry.session import new_work_dir, read_table
from cardsentry.sources import offline
from cardsentry.sources.online import ts_literal

FEATURE_INCREMENT_SQL = (
    "WITH "
    + VALID_TXNS_SQL
    + """,
landed AS (
  SELECT card_id, amount, merchant_category, date_trunc('hour', event_time) AS hour, date_trunc('day', event_time) AS day,
         CAST(kafka_timestamp AT TIME ZONE 'UTC' AS DATE) AS arrived
  FROM valid
),
runs AS (SELECT DISTINCT card_id, day, arrived AS run FROM landed),
known AS (SELECT r.run, l.* FROM runs r JOIN landed l ON l.card_id = r.card_id AND l.day = r.day AND l.arrived <= r.run),
hourly AS (
  SELECT run, card_id, day, hour, count(*) AS n, sum(amount) AS total, avg(amount) AS mean, max(amount) AS most,
         count(DISTINCT merchant_category) AS categories
  FROM known GROUP BY ALL
),
daily AS (
  SELECT run, card_id, day, count(*) AS n, avg(amount) AS mean,
         CASE WHEN count(*) < 2 THEN NULL WHEN min(amount) = max(amount) THEN 0.0 ELSE stddev_samp(amount) END AS sd
  FROM known GROUP BY ALL
)
SELECT h.card_id, h.hour AS window_start, h.hour + INTERVAL 1 HOUR AS window_end, h.n AS txn_count_1h,
       h.total AS txn_amount_sum_1h, h.mean AS txn_amount_avg_1h, h.most AS txn_amount_max_1h, d.n AS txn_count_24h,
       d.mean AS txn_amount_avg_24h, h.categories AS distinct_merchant_categories_1h,
       (h.most - d.mean) / CASE WHEN d.sd IS NULL OR d.sd = 0 THEN 1.0 ELSE d.sd END AS amount_zscore_vs_24h,
       d.sd AS txn_amount_stddev_24h, CAST(h.hour + INTERVAL 1 HOUR AS DATE) AS event_date,
       CAST(h.run - DATE '1970-01-01' AS BIGINT) AS batch_id, CAST(h.run + 1 AS TIMESTAMP) AS available_at
FROM hourly h JOIN daily d USING (run, card_id, day)
"""
)


def landed_days(checked: DataFrame) -> DataFrame:
    """The cards' UTC days that valid rows fall into."""
    return checked.filter("is_valid").select(ENTITY_KEY, F.to_date("event_time").alias("day")).distinct()


def add_arrivals(spark: SparkSession, txns: DataFrame, date: dt.date, path: str) -> None:
    """Bring the store under `path` up to date with the transactions that arrived on a UTC date.

    Runs go in date order.  `path` gets the feature store in `offline`, the partial
    sums in `partials` and each run's rejected rows, with their reasons, in
    `quarantine`.  All are kept by run, so repeating the latest one changes nothing.
    """
    begin = dt.datetime.combine(date, dt.time())
    end = begin + dt.timedelta(days=1)
    batch_id = (date - dt.date(1970, 1, 1)).days
    landed = txns.filter((F.col("kafka_timestamp") >= ts_literal(begin)) & (F.col("kafka_timestamp") < ts_literal(end)))
    checked = validate.quarantined(validate.validate_events(landed), f"{path}/quarantine/batch_id={batch_id}")
    new = windows.window_features(checked.filter("is_valid"), windows.HOURLY_PARTIALS, [ENTITY_KEY, "merchant_category"])
    new = new.withColumn("day", F.to_date("window_start")).withColumn("batch_id", F.lit(batch_id).cast("long"))
    writer = new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day", "batch_id").parquet(f"{path}/partials")

    gained = landed_days(checked)
    days = sorted(r.day for r in gained.select("day").distinct().collect())
    if not days:
        return
    folders = [f"{path}/partials/day={day}" for day in days]  # other days are neither listed nor read
    stored = spark.read.schema(new.schema).option("basePath", f"{path}/partials").parquet(*folders)
    known = stored.filter(F.col("batch_id") <= batch_id).join(gained, [ENTITY_KEY, "day"], "left_semi")
    rows = windows.feature_rows(windows.merge_category_partials(known))
    offline.write_offline(offline.stamp_batch(rows, batch_id, ts_literal(end)), f"{path}/offline", batch_id)


def add_all_arrivals(spark: SparkSession, txns: DataFrame, path: str) -> DataFrame:
    """One run for each UTC date on which transactions arrived; returns the store with every version.

    Transactions are stored by arrival date first, so that a run reads those of its date only.
    """
    dated = txns.withColumn("_arrived", F.to_date("kafka_timestamp")).filter("_arrived IS NOT NULL")
    file = F.pmod(F.xxhash64(ENTITY_KEY), F.lit(offline.FILES_PER_DATE))
    arrivals = new_work_dir(spark, "arrivals")
    dated.repartition("_arrived", file).write.partitionBy("_arrived").parquet(arrivals)
    stored = spark.read.schema(dated.schema).parquet(arrivals)
    for date in sorted(r.date for r in stored.select(F.col("_arrived").alias("date")).distinct().collect()):
        add_arrivals(spark, spark.read.schema(txns.schema).parquet(f"{arrivals}/_arrived={date}"), date, path)
    return offline.read_offline_store(spark, f"{path}/offline")


def run_feature_increment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offline store after daily runs over all landed transactions: what was known of each hour, and when."""
    return add_all_arrivals(spark, read_table(spark, data_dir, "card_txns"), new_work_dir(spark, "increments"))
