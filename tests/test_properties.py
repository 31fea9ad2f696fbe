"""Generated inputs checked against brute-force answers computed in pandas."""

import datetime as dt
import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsentry.operators import trailing, windows

START = dt.datetime(2024, 3, 1, 0, 0, 0)

# Offsets in seconds across three days; small pools so that repeats, ties and
# equal amounts are common.
event = st.tuples(
    st.sampled_from(["a", "b", "hot"]),
    st.one_of(st.integers(0, 3 * 86_400), st.sampled_from([0, 3_600, 86_400, 86_399, 90_000])),
    st.sampled_from([0.0, -5.0, 10.0, 10.0, 12.5, 1e6]),
    st.sampled_from(["grocery", "Grocery", " travel", "travel"]),
)


def _frame(spark, rows):
    data = [(f"t{i}", c, START + dt.timedelta(seconds=s), a, m) for i, (c, s, a, m) in enumerate(rows)]
    return spark.createDataFrame(
        data, "txn_id string, card_id string, event_time timestamp, amount double, merchant_category string"
    )


def _sd(values):
    if len(values) < 2:
        return None
    if min(values) == max(values):
        return 0.0
    return pd.Series(values).std(ddof=1)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=40))
def test_trailing_features_match_brute_force(spark, rows):
    got = {r.txn_id: r for r in trailing.trailing_features(_frame(spark, rows)).collect()}
    for i, (card, sec, amount, cat) in enumerate(rows):
        t = sec
        same = [(s, a, m) for (c, s, a, m) in rows if c == card]
        hour = [(a, m) for s, a, m in same if t - 3600 < s <= t]
        day = [a for s, a, m in same if t - 86_400 < s <= t]
        r = got[f"t{i}"]
        assert r.txn_count_1h == len(hour) and r.txn_count_24h == len(day)
        assert _close(r.txn_amount_sum_1h, sum(a for a, _ in hour))
        assert _close(r.txn_amount_max_1h, max(a for a, _ in hour))
        assert r.distinct_merchant_categories_1h == len({m for _, m in hour})
        assert _close(r.txn_amount_avg_24h, sum(day) / len(day))
        assert _close(r.txn_amount_stddev_24h, _sd(day))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=40), st.integers(1, 5))
def test_card_features_ignore_partitioning(spark, rows, parts):
    df = _frame(spark, rows)
    a = windows.card_features(df).orderBy("card_id", "window_start").collect()
    b = windows.card_features(df.repartition(parts).orderBy(F.rand(7))).orderBy("card_id", "window_start").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for k in x.asDict():
            vx, vy = x[k], y[k]
            if isinstance(vx, float) or isinstance(vy, float):
                assert _close(vx, vy)
            else:
                assert vx == vy


feature_version = st.tuples(
    st.sampled_from(["a", "hot"]),
    st.sampled_from([0, 1800, 3600, 5400, 86_400, 90_000, 172_800]),
    st.sampled_from([0, 3600]),
    st.integers(0, 2),
    st.integers(1, 9),
)
label_time = st.tuples(st.sampled_from(["a", "hot", "cold"]), st.sampled_from([0, 1799, 1800, 3600, 86_399, 86_400, 91_000, 260_000]))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(feature_version, max_size=12), st.lists(label_time, min_size=1, max_size=12))
def test_point_in_time_join_matches_brute_force(spark, versions, labels):
    from cardsentry.operators.asof import point_in_time_join
    from cardsentry.schema import FEATURE_COLUMNS

    feats = spark.createDataFrame(
        [(c, START + dt.timedelta(seconds=a), START + dt.timedelta(seconds=w), b, v) for c, a, w, b, v in versions],
        "card_id string, available_at timestamp, window_start timestamp, batch_id bigint, txn_count_1h bigint",
    )
    for c in FEATURE_COLUMNS[1:]:
        feats = feats.withColumn(c, F.lit(2.0))
    labs = spark.createDataFrame(
        [(f"l{i}", c, START + dt.timedelta(seconds=t), 0) for i, (c, t) in enumerate(labels)],
        "txn_id string, card_id string, event_time timestamp, is_fraud_label int",
    )
    got = {r.txn_id: r for r in point_in_time_join(labs, feats).collect()}
    for i, (card, t) in enumerate(labels):
        cands = [(a, w, b, v) for c, a, w, b, v in versions if c == card and a <= t < a + 86_400]
        r = got[f"l{i}"]
        if not cands:
            assert r.feature_source == "cold_start_default" and r.txn_count_1h == 1.0
            continue
        best = max(cands, key=lambda x: (x[0], x[1], x[2]))
        ties = [x for x in cands if (x[0], x[1], x[2]) == best[:3]]
        assert r.feature_source == "offline_store"
        assert r.txn_count_1h in {float(x[3]) for x in ties}
        assert r.window_start == START + dt.timedelta(seconds=best[1])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(1, 400), st.integers(0, 60), st.integers(0, 10_000))
def test_stratified_split_sizes(spark, n_neg, n_pos, seed):
    from cardsentry.operators.datasets import stratified_split

    rows = [(i, 1 if i < n_pos else 0) for i in range(n_neg + n_pos)]
    df = spark.createDataFrame(rows, "row_id bigint, is_fraud_label int")
    out = {r.row_id: (r.is_fraud_label, r.split) for r in stratified_split(df, seed=seed).collect()}
    n = len(rows)
    assert len(out) == n and all(s in ("train", "test") for _, s in out.values())
    test = [lbl for lbl, s in out.values() if s == "test"]
    assert len(test) == math.ceil(round(0.2 * n, 9))
    for c, nc in ((0, n_neg), (1, n_pos)):
        tc = sum(1 for lbl in test if lbl == c)
        assert math.floor(0.2 * nc) <= tc <= math.ceil(0.2 * nc)
