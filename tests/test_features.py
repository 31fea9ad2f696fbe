import pytest

from cardsentry.plans import features as plans


CASES = [
    ("validate", plans.run_validate_events, plans.VALIDATE_EVENTS_SQL, ["reject_reason"]),
    ("hourly", plans.run_hourly_features, plans.HOURLY_FEATURES_SQL, []),
    ("daily", plans.run_daily_features, plans.DAILY_FEATURES_SQL, []),
    ("join", plans.run_join_windows, plans.JOIN_WINDOWS_SQL, []),
    ("card", plans.run_card_features, plans.CARD_FEATURES_SQL, []),
    ("to_date", plans.run_card_features_to_date, plans.CARD_FEATURES_TO_DATE_SQL, []),
    ("7d", plans.run_window_features_7d, plans.WINDOW_FEATURES_7D_SQL, []),
]


@pytest.mark.parametrize("name,run,sql,skip", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feature_queries_match_sql(spark, request, which, name, run, sql, skip):
    from tests.frames import check_against_sql

    data_dir = request.getfixturevalue(which)
    df = run(spark, data_dir).drop(*skip)
    check_against_sql(df, sql, data_dir, rel=1e-9, abs_tol=1e-7)
