"""Fraud patterns and backtests against SQL and by law."""

import datetime as dt

import pytest

from cardsentry.operators.patterns import fraud_patterns
from cardsentry.operators.validate import valid_events
from cardsentry.plans import review
from tests.frames import check_against_sql

CASES = {
    "patterns": (review.run_fraud_pattern_job, review.FRAUD_PATTERNS_SQL),
    "serving": (review.run_serving_backtest_job, review.SERVING_BACKTEST_SQL),
}

TRANSACTIONS = "txn_id string, card_id string, event_time timestamp, amount double, merchant_category string"


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_results_match_sql(spark, request, case, which):
    run, sql = CASES[case]
    data_dir = request.getfixturevalue(which)
    check_against_sql(run(spark, data_dir), sql, data_dir, rel=1e-6, abs_tol=1e-9)


def marks(spark, rows):
    start = dt.datetime(2025, 1, 6, 10, 30, tzinfo=dt.timezone.utc)
    rows = [(i, "c", start + dt.timedelta(minutes=minute), amount, category) for i, minute, amount, category in rows]
    found = fraud_patterns(spark.createDataFrame(rows, TRANSACTIONS)).collect()
    return {r.txn_id: (r.card_testing, r.amount_anomaly, r.category_jump) for r in found}


def test_card_testing_counts_over_the_hour_and_at_one_instant(spark):
    found = marks(spark, [("a", 0, 1.0, "g"), ("b", 29, 5.0, "g"), ("c", 59, 2.0, "g"), ("d", 60, 2.0, "g"), ("e", 200, 3.0, "g")])
    assert [found[i][0] for i in "abcde"] == [False, False, True, True, False]
    found = marks(spark, [("a", 0, 1.0, "g"), ("b", 0, 1.0, "g"), ("c", 0, 1.0, "g"), ("d", 0, 9.0, "g")])
    assert [found[i][0] for i in "abcd"] == [True, True, True, False]
    found = marks(spark, [("a", 0, 1.0, "g"), ("b", 1, 1.0, "g"), ("c", 60, 1.0, "g")])
    assert not found["c"][0]


def test_the_past_ends_before_the_transaction(spark):
    rows = [("a", 0, 900.0, "g"), ("b", 0, 900.0, "h"), ("c", 300, 200.0, " G "), ("d", 301, 200.0, "x"), ("e", 302, 8000.0, "x")]
    found = marks(spark, rows)
    assert found == {
        "a": (False, False, False),
        "b": (False, False, False),
        "c": (False, False, False),
        "d": (False, False, True),
        "e": (False, True, False),
    }
    assert marks(spark, []) == {}


def test_refunds_leave_no_mean_to_compare_with(spark):
    assert marks(spark, [("a", 0, -10.0, "g"), ("b", 1, 50.0, "g")])["b"] == (False, False, False)
