"""Scoring jobs: validate requests, look up online features, score, decide.

The whole path is one lazy plan with a single join between the requests and
the live online table; the model is loaded once per job and never reads the
label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import validate
from cardsentry.operators.scoring import SCORE_COLUMNS, ModelNotLoaded, ratio_model, score_transactions
from cardsentry.plans.stores import READ_ONLINE_SQL, live_online
from cardsentry.session import new_work_dir, read_table


# DuckDB: request validation rules.
VALIDATE_REQUESTS_SQL = """
SELECT request_id, card_id, amount, merchant, coalesce(merchant_category, 'unknown') AS merchant_category,
       requested_at,
       (card_id IS NOT NULL AND length(card_id) > 0 AND merchant IS NOT NULL AND length(merchant) > 0
        AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount <= 1000000) AS is_valid
FROM score_requests
"""

LOOKUP_CTE_SQL = (
    "WITH online AS ("
    + READ_ONLINE_SQL
    + """),
looked AS (
  SELECT r.request_id, r.card_id, r.requested_at, r.amount, r.merchant,
         CASE WHEN o.card_id IS NOT NULL THEN 'online_store' ELSE 'cold_start_default' END AS feature_source,
         coalesce(CAST(o.txn_count_1h AS DOUBLE), 1.0) AS txn_count_1h,
         coalesce(o.txn_amount_sum_1h, 50.0) AS txn_amount_sum_1h,
         coalesce(o.txn_amount_avg_1h, 50.0) AS txn_amount_avg_1h,
         coalesce(o.txn_amount_max_1h, 50.0) AS txn_amount_max_1h,
         coalesce(CAST(o.txn_count_24h AS DOUBLE), 3.0) AS txn_count_24h,
         coalesce(o.txn_amount_avg_24h, 50.0) AS txn_amount_avg_24h,
         coalesce(CAST(o.distinct_merchant_categories_1h AS DOUBLE), 1.0) AS distinct_merchant_categories_1h,
         coalesce(o.amount_zscore_vs_24h, 0.0) AS amount_zscore_vs_24h
  FROM score_requests r LEFT JOIN online o ON r.card_id = o.card_id
),
valid AS (
  SELECT * FROM looked
  WHERE card_id IS NOT NULL AND length(card_id) > 0 AND merchant IS NOT NULL AND length(merchant) > 0
    AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount <= 1000000
),
scored AS (
  SELECT *, txn_amount_max_1h / (txn_amount_max_1h + 20.0) AS s FROM valid
)"""
)

LOOKUP_FEATURES_SQL = (
    LOOKUP_CTE_SQL
    + """
SELECT request_id, card_id, feature_source, txn_count_1h, txn_amount_sum_1h, txn_amount_avg_1h, txn_amount_max_1h,
       txn_count_24h, txn_amount_avg_24h, distinct_merchant_categories_1h, amount_zscore_vs_24h
FROM looked
"""
)

COLD_START_RATE_SQL = (
    LOOKUP_CTE_SQL
    + """
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS request_date, count(*) AS requests,
       count(*) FILTER (WHERE feature_source = 'cold_start_default') AS cold_starts,
       count(*) FILTER (WHERE feature_source = 'cold_start_default') / count(*) AS cold_start_rate
FROM valid GROUP BY 1
"""
)

SCORE_TRANSACTIONS_SQL = (
    LOOKUP_CTE_SQL
    + """
SELECT request_id, card_id, round_even(s, 4) AS fraud_score,
       CASE WHEN s >= 0.92 THEN 'BLOCK' WHEN s >= 0.75 THEN 'FLAG' ELSE 'ALLOW' END AS decision,
       feature_source
FROM scored
"""
)

DECISION_VOLUME_BY_DAY_SQL = (
    LOOKUP_CTE_SQL
    + """
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS request_date,
       CASE WHEN s >= 0.92 THEN 'BLOCK' WHEN s >= 0.75 THEN 'FLAG' ELSE 'ALLOW' END AS decision,
       feature_source, count(*) AS requests
FROM scored GROUP BY 1, 2, 3
"""
)


def fixed_model():
    """The fixed scoring model used with the bundled tables: m / (m + 20), m = the hour's max amount."""
    return ratio_model("txn_amount_max_1h", 20.0)


def run_validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score request with its verdict; invalid ones are also written to a quarantine table."""
    checked = validate.validate_requests(read_table(spark, data_dir, "score_requests"))
    return validate.quarantined(checked, new_work_dir(spark, "rejected-requests"))


def run_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "score_requests")
    return score_transactions(requests, live_online(spark, data_dir), fixed_model()).select(*SCORE_COLUMNS)


def run_decision_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "score_requests")
    scored = score_transactions(requests, live_online(spark, data_dir), fixed_model())
    return scored.groupBy(
        F.to_date("requested_at").alias("request_date"), "decision", "feature_source"
    ).agg(F.count(F.lit(1)).alias("requests"))


def batch_scoring(
    spark: SparkSession, requests: DataFrame, live: DataFrame, model, scores_path: str, quarantine_path: str
) -> DataFrame:
    """Score a table of requests end to end and write the decisions.

    Fails before writing anything when no model is given.  Invalid requests
    are written to `quarantine_path` with their errors and get no score.
    """
    if model is None:
        raise ModelNotLoaded("no model is loaded; refusing to score")
    checked = validate.validate_requests(requests)
    checked.filter(~F.col("is_valid")).write.mode("overwrite").parquet(quarantine_path)
    score_transactions(requests, live, model).select(*SCORE_COLUMNS).write.mode("overwrite").parquet(scores_path)
    return spark.read.parquet(scores_path).select(*SCORE_COLUMNS)


def run_batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "batch-scoring")
    return batch_scoring(
        spark,
        read_table(spark, data_dir, "score_requests"),
        live_online(spark, data_dir),
        fixed_model(),
        f"{root}/scores",
        f"{root}/quarantine",
    )


