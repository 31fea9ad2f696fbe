import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import asof, trailing
from cardsentry.plans import history as plans
from tests.frames import check_against_sql

CASES = [
    ("point_in_time_join", plans.run_point_in_time_join, plans.POINT_IN_TIME_JOIN_SQL),
    ("training_set_build", plans.run_training_set_build, plans.TRAINING_SET_BUILD_SQL),
    ("trailing_features", plans.run_trailing_features, plans.TRAILING_FEATURES_SQL),
    ("score_trailing", plans.run_score_trailing, plans.SCORE_TRAILING_SQL),
    ("audit_consistency", plans.run_audit_consistency, plans.AUDIT_CONSISTENCY_SQL),
    ("consistency_audit_job", plans.run_consistency_audit_job, plans.CONSISTENCY_AUDIT_JOB_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_history_matches_sql(spark, sf001, name, run, sql):
    check_against_sql(run(spark, sf001), sql, sf001, rel=1e-9, abs_tol=1e-7)


@pytest.mark.parametrize("name,run,sql", CASES[2:], ids=[c[0] for c in CASES[2:]])
def test_history_matches_sql_on_odd_rows(spark, odd, name, run, sql):
    check_against_sql(run(spark, odd), sql, odd, rel=1e-9, abs_tol=1e-7)


def test_point_in_time_rows_on_odd_rows(spark, odd):
    # Tied feature versions may differ in value; compare the chosen keys only.
    keys = ["txn_id", "card_id", "event_time", "is_fraud_label", "feature_source", "window_start"]
    out = plans.run_point_in_time_join(spark, odd).select(*keys)
    check_against_sql(out, f"SELECT {', '.join(keys)} FROM ({plans.POINT_IN_TIME_JOIN_SQL})", odd)


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_point_in_time_edges(spark):
    feats = spark.createDataFrame(
        [
            ("c", _ts("2025-03-05 10:00:00"), _ts("2025-03-05 09:00:00"), 1, 5),
            ("c", _ts("2025-03-05 12:00:00"), _ts("2025-03-05 11:00:00"), 2, 7),
            ("c", _ts("2025-03-05 12:00:00"), _ts("2025-03-05 11:00:00"), 3, 9),
        ],
        "card_id string, available_at timestamp, window_start timestamp, batch_id bigint, txn_count_1h bigint",
    )
    for c in ["txn_amount_sum_1h", "txn_amount_avg_1h", "txn_amount_max_1h", "txn_count_24h",
              "txn_amount_avg_24h", "distinct_merchant_categories_1h", "amount_zscore_vs_24h"]:
        feats = feats.withColumn(c, F.lit(1.0))
    labels = spark.createDataFrame(
        [
            ("before", "c", _ts("2025-03-05 09:59:59")),
            ("exact", "c", _ts("2025-03-05 10:00:00")),
            ("between", "c", _ts("2025-03-05 11:30:00")),
            ("newest", "c", _ts("2025-03-05 12:00:00")),
            ("expired", "c", _ts("2025-03-06 12:00:00")),
            ("live", "c", _ts("2025-03-06 11:59:59")),
            ("other", "d", _ts("2025-03-05 12:00:00")),
        ],
        "txn_id string, card_id string, event_time timestamp",
    ).withColumn("is_fraud_label", F.lit(0))
    got = {r.txn_id: r for r in asof.point_in_time_join(labels, feats).collect()}
    assert got["before"].feature_source == "cold_start_default" and got["before"].txn_count_1h == 1.0
    assert got["exact"].txn_count_1h == 5.0
    assert got["between"].txn_count_1h == 5.0
    assert got["newest"].txn_count_1h == 9.0
    assert got["live"].txn_count_1h == 9.0
    assert got["expired"].feature_source == "cold_start_default" and got["expired"].window_start is None
    assert got["other"].feature_source == "cold_start_default"
    later = feats.unionByName(
        spark.createDataFrame([("c", _ts("2025-03-05 11:30:01"), _ts("2025-03-05 11:00:00"), 9, 99)],
                              "card_id string, available_at timestamp, window_start timestamp, batch_id bigint, txn_count_1h bigint"),
        allowMissingColumns=True,
    )
    again = {r.txn_id: r.txn_count_1h for r in asof.point_in_time_join(labels, later).collect()}
    assert again["between"] == 5.0 and again["before"] == 1.0


def test_trailing_edge_cases(spark):
    rows = [
        ("t1", "a", "2024-01-01 10:00:00", 10.0, "grocery"),
        ("t2", "a", "2024-01-01 10:59:59.999999", 30.0, "travel"),
        ("t3", "a", "2024-01-01 11:00:00", 50.0, "grocery"),
        ("t4", "a", "2024-01-02 10:00:00", 20.0, "grocery"),
        ("t5", "a", "2024-01-02 10:00:00", 20.0, "grocery"),
        ("t6", "b", "2024-01-01 10:15:00", 5.0, "grocery"),
        ("t7", "b", "2024-01-01 10:45:00", 5.0, "grocery"),
    ]
    df = spark.createDataFrame(rows, "txn_id string, card_id string, t string, amount double, merchant_category string")
    df = df.withColumn("event_time", F.col("t").cast("timestamp"))
    got = {r.txn_id: r for r in trailing.trailing_features(df).collect()}
    assert got["t3"].txn_count_1h == 2 and got["t3"].txn_amount_max_1h == 50.0
    assert got["t3"].distinct_merchant_categories_1h == 2
    assert got["t3"].txn_count_24h == 3
    # t1 lies exactly 24 h before t4, so only t2, t3, t4 and t5 are in its day.
    assert got["t4"].txn_count_24h == 4 and got["t4"].txn_count_1h == 2
    assert got["t7"].txn_amount_stddev_24h == 0.0 and got["t7"].amount_zscore_vs_24h == 0.0
    assert got["t6"].txn_amount_stddev_24h is None
