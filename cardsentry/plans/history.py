"""Jobs over feature history: point-in-time training sets, training from the
offline store, trailing per-transaction features and scores, and the
online/offline consistency audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import asof, audit, trailing
from cardsentry.operators.scoring import predict_proba, with_decision
from cardsentry.plans.features import VALID_TXNS_SQL, landed_valid
from cardsentry.plans.scoring import fixed_model
from cardsentry.plans.training import BoostedParams, train_boosted_model, training_report
from cardsentry.schema import COLD_START_DEFAULTS, FEATURE_COLUMNS, LABEL_COLUMN
from cardsentry.session import new_work_dir, read_table
from cardsentry.sources import offline, online

PIT_COLUMNS = ["txn_id", "card_id", "event_time", "is_fraud_label", "feature_source", "window_start"] + FEATURE_COLUMNS

_DEFAULTS_SQL = {c: repr(v) for c, v in COLD_START_DEFAULTS.items()}

_PIT_CTE = (
    "WITH "
    + VALID_TXNS_SQL
    + """,
labels AS (SELECT *, row_number() OVER () AS _rid FROM valid WHERE is_fraud_label IS NOT NULL),
cand AS (
  SELECT l._rid, f.*,
         row_number() OVER (PARTITION BY l._rid ORDER BY f.available_at DESC, f.window_start DESC, f.batch_id DESC) AS _k
  FROM labels l JOIN offline_features f
    ON f.card_id = l.card_id AND f.available_at AT TIME ZONE 'UTC' <= l.event_time
   AND l.event_time < (f.available_at + INTERVAL 86400 SECOND) AT TIME ZONE 'UTC'
),
pit AS (
  SELECT l.txn_id, l.card_id, l.event_time, l.is_fraud_label,
         CASE WHEN c._rid IS NULL THEN 'cold_start_default' ELSE 'offline_store' END AS feature_source,
         c.window_start AT TIME ZONE 'UTC' AS window_start,
"""
    + ",\n".join(
        f"         CASE WHEN c._rid IS NULL THEN {_DEFAULTS_SQL[c]} ELSE CAST(c.{c} AS DOUBLE) END AS {c}"
        for c in FEATURE_COLUMNS
    )
    + """
  FROM labels l LEFT JOIN (SELECT * FROM cand WHERE _k = 1) c ON c._rid = l._rid
)"""
)

POINT_IN_TIME_JOIN_SQL = _PIT_CTE + "\nSELECT * FROM pit\n"

TRAINING_SET_BUILD_SQL = (
    _PIT_CTE
    + "\nSELECT txn_id, "
    + ", ".join(f"coalesce({c}, {_DEFAULTS_SQL[c]}) AS {c}" for c in FEATURE_COLUMNS)
    + ", feature_source, is_fraud_label FROM pit\n"
)

# DuckDB: brute-force trailing windows by self-join.
TRAILING_FEATURES_SQL = (
    "WITH "
    + VALID_TXNS_SQL
    + """,
r AS (SELECT *, row_number() OVER () AS _rid FROM valid),
d AS (
  SELECT a._rid, b.amount, b.merchant_category, b.event_time > a.event_time - INTERVAL 1 HOUR AS in_hour
  FROM r a JOIN r b ON b.card_id = a.card_id AND b.event_time <= a.event_time
   AND b.event_time > a.event_time - INTERVAL 24 HOUR
),
g AS (
  SELECT _rid, count(*) FILTER (WHERE in_hour) AS c1, sum(amount) FILTER (WHERE in_hour) AS s1,
         max(amount) FILTER (WHERE in_hour) AS m1, count(DISTINCT merchant_category) FILTER (WHERE in_hour) AS k1,
         count(*) AS c24, avg(amount) AS a24,
         CASE WHEN count(*) < 2 THEN NULL WHEN min(amount) = max(amount) THEN 0.0 ELSE stddev_samp(amount) END AS sd24
  FROM d GROUP BY 1
)
SELECT r.txn_id, r.card_id, r.event_time, r.amount, g.c1 AS txn_count_1h, g.s1 AS txn_amount_sum_1h,
       g.s1 / g.c1 AS txn_amount_avg_1h, g.m1 AS txn_amount_max_1h, g.c24 AS txn_count_24h,
       g.a24 AS txn_amount_avg_24h, g.k1 AS distinct_merchant_categories_1h,
       (r.amount - g.a24) / CASE WHEN g.sd24 IS NULL OR g.sd24 = 0 THEN 1.0 ELSE g.sd24 END AS amount_zscore_vs_24h,
       g.sd24 AS txn_amount_stddev_24h
FROM r JOIN g USING (_rid)
"""
)

SCORE_TRAILING_SQL = (
    TRAILING_FEATURES_SQL.replace(
        "SELECT r.txn_id, r.card_id, r.event_time, r.amount, g.c1",
        "SELECT r.txn_id, r.card_id, r.event_time, r.amount, g.m1 / nullif(g.m1 + 20.0, 0) AS s, g.c1",
    )
    .replace("WITH ", "WITH t AS (WITH ", 1)
    + """)
SELECT txn_id, card_id, event_time, round_even(s, 4) AS fraud_score,
       CASE WHEN s IS NULL THEN NULL WHEN s >= 0.92 THEN 'BLOCK' WHEN s >= 0.75 THEN 'FLAG' ELSE 'ALLOW' END AS decision
FROM t
"""
)

_AUDIT_CTE = (
    "WITH online AS ("
    + r"""
  SELECT substr(key, 10) AS card_id,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
  FROM online_snapshot WHERE starts_with(key, 'features:')
), online_vals AS (
  SELECT card_id, """
    + ", ".join(
        f"CASE WHEN json_type(p, '$.{c}') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(p, '$.{c}') AS DOUBLE) END AS {c}"
        for c in FEATURE_COLUMNS
    )
    + """
  FROM online
), latest AS (
  SELECT * FROM offline_features
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY window_start DESC, batch_id DESC) = 1
), pairs AS (
"""
    + "\n  UNION ALL\n".join(
        f"  SELECT coalesce(o.card_id, f.card_id) AS card_id, '{c}' AS feature, o.{c} AS online_value, "
        f"CAST(f.{c} AS DOUBLE) AS offline_value, o.card_id IS NOT NULL AS has_on, f.card_id IS NOT NULL AS has_off "
        f"FROM online_vals o FULL OUTER JOIN latest f ON o.card_id = f.card_id"
        for c in FEATURE_COLUMNS
    )
    + """
), audit AS (
  SELECT card_id, feature, online_value, offline_value,
         CASE WHEN NOT has_on THEN 'missing_online' WHEN NOT has_off THEN 'missing_offline'
              WHEN online_value IS NULL AND offline_value IS NULL THEN 'match'
              WHEN online_value IS NULL OR offline_value IS NULL THEN 'drift'
              WHEN abs(online_value - offline_value) <= 1e-6 * greatest(abs(online_value), abs(offline_value)) THEN 'match'
              ELSE 'drift' END AS status
  FROM pairs
)"""
)

AUDIT_CONSISTENCY_SQL = _AUDIT_CTE + "\nSELECT * FROM audit\n"

CONSISTENCY_AUDIT_JOB_SQL = (
    _AUDIT_CTE
    + """,
per_card AS (
  SELECT card_id, bool_or(status <> 'missing_online') AS has_on, bool_or(status <> 'missing_offline') AS has_off,
         count(*) FILTER (WHERE status = 'match') AS m
  FROM audit GROUP BY 1
)
SELECT count(*) FILTER (WHERE has_on) AS cards_online, count(*) FILTER (WHERE has_off) AS cards_offline,
       count(*) FILTER (WHERE has_on AND has_off) AS cards_both,
       8 * count(*) FILTER (WHERE has_on AND has_off) AS features_compared,
       CAST(coalesce(sum(m), 0) AS BIGINT) AS features_matching,
       CASE WHEN count(*) FILTER (WHERE has_on AND has_off) > 0
            THEN coalesce(sum(m), 0) / (8 * count(*) FILTER (WHERE has_on AND has_off)) END AS match_rate
FROM per_card
"""
)


# ----------------------------------------------------------- point in time


def labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_valid(spark, data_dir).filter(F.col(LABEL_COLUMN).isNotNull())


def run_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = labelled_events(spark, data_dir).select("txn_id", "card_id", "event_time", LABEL_COLUMN)
    feats = read_table(spark, data_dir, "offline_features")
    return asof.point_in_time_join(labels, feats).select(*PIT_COLUMNS)


def training_set(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Point-in-time labelled rows with every missing feature at its default."""
    pit = asof.point_in_time_join(labels.select("txn_id", "card_id", "event_time", LABEL_COLUMN), features)
    filled = [F.coalesce(F.col(c), F.lit(COLD_START_DEFAULTS[c])).alias(c) for c in FEATURE_COLUMNS]
    return pit.select("txn_id", *filled, "feature_source", LABEL_COLUMN)


def build_training_set(spark: SparkSession, labels: DataFrame, features: DataFrame, path: str) -> DataFrame:
    """Write the point-in-time training table to `path` and read it back."""
    training_set(labels, features).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_training_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_work_dir(spark, "training-set") + "/rows"
    return build_training_set(
        spark, labelled_events(spark, data_dir), read_table(spark, data_dir, "offline_features"), path
    )


def run_train_from_offline_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the offline history point-in-time, then split, weight, fit, evaluate and store."""
    root = new_work_dir(spark, "offline-training")
    rows = build_training_set(
        spark, labelled_events(spark, data_dir), read_table(spark, data_dir, "offline_features"), f"{root}/rows"
    )
    run = train_boosted_model(spark, rows, root, id_col="txn_id", params=BoostedParams())
    return training_report(run, root).drop("threshold_report_f1")


# ----------------------------------------------------------- trailing


def run_trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing.trailing_features(landed_valid(spark, data_dir))


def score_trailing(events: DataFrame, model=None) -> DataFrame:
    """Score each transaction on trailing features that include it."""
    scored = predict_proba(trailing.trailing_features(events), model or fixed_model())
    return with_decision(scored).select("txn_id", "card_id", "event_time", "fraud_score", "decision")


def run_score_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_trailing(landed_valid(spark, data_dir))


# ----------------------------------------------------------- audit


def audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    records = online.feature_records(read_table(spark, data_dir, "online_snapshot"))
    latest = offline.latest_per_entity(read_table(spark, data_dir, "offline_features"))
    return audit.audit_consistency(records, latest)


def run_audit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_tables(spark, data_dir)


def consistency_audit(spark: SparkSession, records: DataFrame, offline_rows: DataFrame, out_dir: str) -> DataFrame:
    """Write the per-card, per-feature audit and its one-row summary; return the summary."""
    table = audit.audit_consistency(online.feature_records(records), offline.latest_per_entity(offline_rows))
    table.write.mode("overwrite").parquet(f"{out_dir}/audit")
    summary = audit.audit_summary(spark.read.parquet(f"{out_dir}/audit"))
    summary.write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def run_consistency_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency_audit(
        spark,
        read_table(spark, data_dir, "online_snapshot"),
        read_table(spark, data_dir, "offline_features"),
        new_work_dir(spark, "audit"),
    )

