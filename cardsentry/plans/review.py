"""Jobs that look back over labelled history: fraud patterns, what serving
would have decided with the features stored at the time, and a backtest that
trains on all earlier weeks to score the next."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.operators import asof, datasets, evaluation, patterns, trailing
from cardsentry.operators.scoring import predict_proba, with_decision
from cardsentry.plans.deliveries import TRANSACTION_MERGE_SQL, merge_transactions
from cardsentry.plans.features import landed_valid
from cardsentry.plans.scoring import fixed_model
from cardsentry.plans.training import BoostedParams, boosted_rows, fit_boosted, score_rows
from cardsentry.schema import COLD_START_DEFAULTS, ENTITY_KEY, FEATURE_COLUMNS, LABEL_COLUMN
from cardsentry.session import new_work_dir, read_table

#: What a missed fraud and a wrongly stopped transaction cost.
MISSED_COST, FALSE_ALARM_COST = 400, 8

FRAUD_PATTERNS_SQL = f"""
WITH tx AS ({TRANSACTION_MERGE_SQL}),
past AS (
  SELECT a.txn_id,
         count(*) FILTER (WHERE b.event_time < a.event_time) AS n,
         sum(b.amount) FILTER (WHERE b.event_time < a.event_time) AS total,
         count(*) FILTER (WHERE b.amount BETWEEN 1 AND 5 AND b.event_time > a.event_time - INTERVAL 1 HOUR) AS small,
         count(*) FILTER (WHERE b.event_time < a.event_time
                            AND lower(trim(b.merchant_category)) = lower(trim(a.merchant_category))) AS same_category
  FROM tx a JOIN tx b ON b.card_id = a.card_id AND b.event_time <= a.event_time
  GROUP BY 1
)
SELECT txn_id, card_id, event_time,
       amount BETWEEN 1 AND 5 AND small >= 3 AS card_testing,
       coalesce(total / n > 0 AND isfinite(total / n) AND amount >= 8 * (total / n), false) AS amount_anomaly,
       amount >= 200 AND n > 0 AND same_category = 0 AS category_jump
FROM tx JOIN past USING (txn_id)
"""

SERVING_BACKTEST_SQL = f"""
WITH tx AS (SELECT * FROM ({TRANSACTION_MERGE_SQL}) WHERE is_fraud_label IS NOT NULL),
stored AS (
  SELECT tx.txn_id, f.txn_amount_max_1h AS m
  FROM tx JOIN offline_features f
    ON f.card_id = tx.card_id AND f.available_at AT TIME ZONE 'UTC' <= tx.event_time
   AND tx.event_time < (f.available_at + INTERVAL 86400 SECOND) AT TIME ZONE 'UTC'
  QUALIFY row_number() OVER (
    PARTITION BY tx.txn_id ORDER BY f.available_at DESC, f.window_start DESC NULLS LAST, f.batch_id DESC NULLS LAST,
             CASE WHEN NOT isnan(f.txn_amount_max_1h) THEN f.txn_amount_max_1h END DESC NULLS LAST) = 1
),
served AS (
  SELECT tx.*, s.txn_id IS NULL AS cold, CASE WHEN s.m IS NULL OR isnan(s.m) THEN 50.0 ELSE s.m END AS m
  FROM tx LEFT JOIN stored s USING (txn_id)
),
decided AS (SELECT *, coalesce(m / nullif(m + 20.0, 0) >= 0.75 AND NOT isnan(m / nullif(m + 20.0, 0)), false) AS stopped FROM served)
SELECT CAST(event_time AS DATE) AS day, count(*) AS transactions, count(*) FILTER (WHERE cold) AS cold_starts,
       count(*) FILTER (WHERE is_fraud_label = 1) AS fraud,
       count(*) FILTER (WHERE is_fraud_label = 1 AND stopped) AS caught,
       count(*) FILTER (WHERE is_fraud_label = 0 AND stopped) AS false_alarms,
       coalesce(sum(amount) FILTER (WHERE is_fraud_label = 1), 0.0) AS fraud_amount,
       coalesce(sum(amount) FILTER (WHERE is_fraud_label = 1 AND stopped), 0.0) AS caught_amount,
       400 * count(*) FILTER (WHERE is_fraud_label = 1 AND NOT stopped)
         + 8 * count(*) FILTER (WHERE is_fraud_label = 0 AND stopped) AS cost
FROM decided GROUP BY 1
"""


def merged_transactions(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Every landed transaction once, stored under `root` with the rejected rows beside it."""
    return merge_transactions(spark, read_table(spark, data_dir, "card_txns"), f"{root}/merged", f"{root}/quarantine")


def run_fraud_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with the fraud patterns that it completes."""
    return patterns.fraud_patterns(merged_transactions(spark, data_dir, new_work_dir(spark, "patterns")))


# ----------------------------------------------------------- serving


def serving_decisions(labelled: DataFrame, features: DataFrame, model) -> DataFrame:
    """The decision that serving would have taken on each labelled transaction.

    Features are those stored and unexpired at its event time.  Stored rows of
    the same version count as the one with the greatest hourly maximum.  Missing
    and NaN features take their cold-start values; `stopped` is false without a
    usable score.
    """
    top = F.col("txn_amount_max_1h")
    version = [ENTITY_KEY, "available_at", "window_start", "batch_id"]
    rank = F.when(~F.isnan(top), top).alias("rank")
    single = features.groupBy(*version).agg(F.max(F.struct(rank, *FEATURE_COLUMNS)).alias("f"))
    single = single.select(*version, *[F.col(f"f.{c}").alias(c) for c in FEATURE_COLUMNS])
    rows = labelled.select("txn_id", ENTITY_KEY, "event_time", "amount", LABEL_COLUMN)
    served = asof.point_in_time_join(rows, single)
    served = served.withColumns({c: F.coalesce(F.when(~F.isnan(c), F.col(c)), F.lit(COLD_START_DEFAULTS[c])) for c in FEATURE_COLUMNS})
    stopped = F.col("decision").isin("FLAG", "BLOCK") & ~F.isnan("score")
    decided = with_decision(predict_proba(served, model)).withColumn("stopped", F.coalesce(stopped, F.lit(False)))
    return decided.select(*rows.columns, "feature_source", "fraud_score", "decision", "stopped")


def serving_report(decisions: DataFrame) -> DataFrame:
    """Per day: what the decisions caught, missed and cost."""
    fraud, good, stopped = F.col(LABEL_COLUMN) == 1, F.col(LABEL_COLUMN) == 0, F.col("stopped")
    days = decisions.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("feature_source") == "cold_start_default").alias("cold_starts"),
        F.count_if(fraud).alias("fraud"),
        F.count_if(fraud & stopped).alias("caught"),
        F.count_if(good & stopped).alias("false_alarms"),
        F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0.0)).alias("fraud_amount"),
        F.coalesce(F.sum(F.when(fraud & stopped, F.col("amount"))), F.lit(0.0)).alias("caught_amount"),
    )
    missed = F.col("fraud") - F.col("caught")
    return days.withColumn("cost", MISSED_COST * missed + FALSE_ALARM_COST * F.col("false_alarms"))


def run_serving_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the fixed model's decisions on labelled transactions caught and cost, day by day."""
    root = new_work_dir(spark, "serving-backtest")
    labelled = merged_transactions(spark, data_dir, root).filter(F.col(LABEL_COLUMN).isNotNull())
    decisions = serving_decisions(labelled, read_table(spark, data_dir, "offline_features"), fixed_model())
    decisions.write.parquet(f"{root}/decisions")
    return serving_report(spark.read.parquet(f"{root}/decisions"))


# ----------------------------------------------------------- walking forward


def tested_weeks(rows: DataFrame) -> DataFrame:
    """Weeks with rows whose earlier weeks together hold both labels, with the sizes of both parts."""
    weeks = rows.groupBy("week_start").agg(F.count("*").alias("n_test"), F.count_if(F.col(LABEL_COLUMN) == 1).alias("n_test_fraud"))
    before = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    sizes = weeks.select(
        "week_start",
        F.sum("n_test").over(before).alias("n_train"),
        F.sum("n_test_fraud").over(before).alias("n_train_fraud"),
        "n_test",
        "n_test_fraud",
    )
    return sizes.filter("n_train_fraud > 0 AND n_train_fraud < n_train")


def walk_forward(
    spark: SparkSession, events: DataFrame, out_dir: str, params: BoostedParams = BoostedParams(), fits_at_once: int = 4, partitions: int = 8
) -> DataFrame:
    """Train on all earlier weeks, score the next one, and report quality by week.

    `events` are valid transactions; those without a label count in the features
    only.  Training rows are dealt to `partitions` or more by their content, so a model
    depends on nothing but the rows of its weeks.  Features and scores are written
    under `out_dir`.
    """
    rows = trailing.trailing_features(events, keep=(LABEL_COLUMN,)).filter(F.col(LABEL_COLUMN).isNotNull())
    rows.withColumn("week_start", F.date_trunc("week", "event_time")).write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    tested_weeks(rows).write.parquet(f"{out_dir}/weeks")
    weeks = spark.read.parquet(f"{out_dir}/weeks")

    def score_week(week) -> None:
        train = datasets.with_class_weights(rows.filter(F.col("week_start") < F.lit(week)), LABEL_COLUMN, "ratio")
        order = ["txn_id", "event_time", "amount", *FEATURE_COLUMNS, LABEL_COLUMN]
        model = fit_boosted(boosted_rows(train, order, partitions), params=params)
        scored = score_rows(rows.filter(F.col("week_start") == F.lit(week)), model)
        scored = scored.select("week_start", "txn_id", F.col(LABEL_COLUMN).alias("label"), "score")
        # A folder for each week: jobs that append to one folder at once remove each other's files.
        scored.write.parquet(f"{out_dir}/scores/week={week:%Y-%m-%d}")

    tested = [row.week_start for row in weeks.select("week_start").collect()]
    with ThreadPool(fits_at_once) as pool:
        pool.map(inheritable_thread_target(spark)(score_week), tested, chunksize=1)
    if not tested:
        none = F.lit(None).cast("double")
        return weeks.withColumns({"roc_auc": none, "average_precision": none})
    quality = evaluation.ranking_metrics(spark.read.parquet(f"{out_dir}/scores"), ["week_start"]).drop("rows")
    return weeks.join(quality, "week_start", "left")


def run_walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the boosted model in each week when trained on all weeks before it."""
    return walk_forward(spark, landed_valid(spark, data_dir), new_work_dir(spark, "walk-forward"))
