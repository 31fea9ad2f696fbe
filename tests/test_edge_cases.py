"""Hand-made inputs with known answers: window edges, decision boundaries,
expiry, cold start and the dual-write consistency law."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cardsentry.functions.scalar import decide, round_score
from cardsentry.operators import audit, windows
from cardsentry.operators.scoring import ModelNotLoaded, ExpressionModel, score_transactions
from cardsentry.session import new_work_dir
from cardsentry.sources import offline, online
from cardsentry.sources.dual_write import dual_write

EVENTS = [
    ("a", "2024-01-01 10:00:00", 10.0, "grocery"),
    ("a", "2024-01-01 10:59:59.999999", 30.0, "travel"),
    ("a", "2024-01-01 11:00:00", 50.0, "grocery"),
    ("a", "2024-01-01 23:30:00", 110.0, "jewelry"),
    ("a", "2024-01-02 00:00:00", 20.0, "grocery"),
    ("b", "2024-01-01 10:15:00", 5.0, "grocery"),
    ("b", "2024-01-01 10:45:00", 5.0, "grocery"),
]


@pytest.fixture(scope="module")
def events(spark):
    df = spark.createDataFrame(EVENTS, "card_id string, t string, amount double, merchant_category string")
    return df.withColumn("event_time", F.col("t").cast("timestamp")).drop("t")


def test_card_features_known_rows(events):
    got = {(r.card_id, str(r.window_start)): r for r in windows.card_features(events).collect()}
    a10 = got[("a", "2024-01-01 10:00:00")]
    assert (a10.txn_count_1h, a10.txn_amount_sum_1h, a10.txn_amount_max_1h) == (2, 40.0, 30.0)
    assert a10.distinct_merchant_categories_1h == 2
    assert (a10.txn_count_24h, a10.txn_amount_avg_24h) == (4, 50.0)
    assert a10.txn_amount_stddev_24h == pytest.approx(43.204938, abs=1e-6)
    assert a10.amount_zscore_vs_24h == pytest.approx(-0.462910, abs=1e-6)
    a23 = got[("a", "2024-01-01 23:00:00")]
    assert str(a23.event_date) == "2024-01-02"
    assert a23.amount_zscore_vs_24h == pytest.approx(1.388730, abs=1e-6)
    a0 = got[("a", "2024-01-02 00:00:00")]
    assert a0.txn_amount_stddev_24h is None and a0.amount_zscore_vs_24h == 0.0
    b10 = got[("b", "2024-01-01 10:00:00")]
    assert b10.txn_amount_stddev_24h == 0.0 and b10.amount_zscore_vs_24h == 0.0
    assert len(got) == 5


def test_to_date_never_sees_later_events(events, spark):
    base = {(r.card_id, str(r.window_start)): r for r in windows.card_features(events, "to_date").collect()}
    later = events.unionByName(
        spark.createDataFrame([("a", 999.0, "travel")], "card_id string, amount double, merchant_category string")
        .withColumn("event_time", F.lit("2024-01-01 12:30:00").cast("timestamp"))
    )
    again = {(r.card_id, str(r.window_start)): r for r in windows.card_features(later, "to_date").collect()}
    for k in [("a", "2024-01-01 10:00:00"), ("a", "2024-01-01 11:00:00")]:
        assert again[k] == base[k]
    first = base[("a", "2024-01-01 10:00:00")]
    assert (first.txn_count_24h, first.txn_amount_avg_24h) == (first.txn_count_1h, first.txn_amount_avg_1h)


def test_decision_boundaries(spark):
    scores = [0.7499, 0.75, 0.9199, 0.92, 0.74996, float("nan"), None]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    got = [(r.d, r.r) for r in df.select(decide("s").alias("d"), round_score("s").alias("r")).collect()]
    assert [d for d, _ in got] == ["ALLOW", "FLAG", "FLAG", "BLOCK", "ALLOW", None, None]
    assert got[4][1] == 0.75


def test_record_live_until_exactly_ttl(spark):
    written = dt.datetime(2025, 3, 1, 0, 0, 0)
    feats = spark.createDataFrame([("c1", 1.0)], "card_id string, txn_count_1h double")
    for c in ["txn_amount_sum_1h", "txn_amount_avg_1h", "txn_amount_max_1h", "txn_count_24h",
              "txn_amount_avg_24h", "distinct_merchant_categories_1h"]:
        feats = feats.withColumn(c, F.lit(2.0))
    feats = feats.withColumn("amount_zscore_vs_24h", F.lit(None).cast("double"))
    recs = online.online_records(feats, online.ts_literal(written))
    live = online.read_online(recs, online.ts_literal(written + dt.timedelta(seconds=86_399)))
    gone = online.read_online(recs, online.ts_literal(written + dt.timedelta(seconds=86_400)))
    assert live.count() == 1 and gone.count() == 0
    payload = json.loads(recs.first().payload)
    assert "amount_zscore_vs_24h" in payload and payload["amount_zscore_vs_24h"] is None
    vec = online.feature_vector(live).first()
    assert vec.features[-1] == 0.0 and vec.n_defaulted == 1


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "request_id bigint, card_id string, amount double, merchant string, merchant_category string",
    ).withColumn("requested_at", F.current_timestamp())


def test_scoring_cases(spark):
    # Made-up online features and a stub model: 0.95 when the z-score is above 2.5.
    live = spark.createDataFrame(
        [("card_0001", 2, 80.0, 40.0, 60.0, 6, 45.0, 1, 0.4), ("card_0002", 9, 2400.0, 270.0, 980.0, 14, 310.0, 5, 3.9)],
        "card_id string, txn_count_1h bigint, txn_amount_sum_1h double, txn_amount_avg_1h double, "
        "txn_amount_max_1h double, txn_count_24h bigint, txn_amount_avg_24h double, "
        "distinct_merchant_categories_1h bigint, amount_zscore_vs_24h double",
    )
    stub = ExpressionModel(
        "stub", ("amount_zscore_vs_24h",),
        lambda: F.when(F.col("amount_zscore_vs_24h") > 2.5, F.lit(0.95)).otherwise(F.lit(0.05)),
    )
    reqs = _requests(spark, [
        ("card_0001", 42.0, "Corner Shop", "grocery"),
        ("card_0002", 980.0, "Gadget Hub", "electronics_store"),
        ("card_never_seen", 25.0, "Diner", "restaurant"),
        ("card_0001", -5.0, "Corner Shop", None),
    ])
    got = {r.request_id: r for r in score_transactions(reqs, live, stub).collect()}
    assert (got[0].fraud_score, got[0].decision, got[0].feature_source) == (0.05, "ALLOW", "online_store")
    assert (got[1].fraud_score, got[1].decision, got[1].feature_source) == (0.95, "BLOCK", "online_store")
    assert (got[2].decision, got[2].feature_source) == ("ALLOW", "cold_start_default")
    assert 3 not in got
    with pytest.raises(ModelNotLoaded):
        score_transactions(reqs, live, None)


def test_null_feature_keeps_online_source(spark):
    from cardsentry.schema import FEATURE_COLUMNS
    from cardsentry.sources.online import lookup_features

    live = spark.createDataFrame([("c",)], "card_id string")
    for c in FEATURE_COLUMNS:
        live = live.withColumn(c, F.lit(None).cast("double") if c == "txn_amount_max_1h" else F.lit(1.0))

    reqs = _requests(spark, [("c", 10.0, "m", "grocery")])
    r = lookup_features(reqs, live).first()
    assert r.feature_source == "online_store" and r.txn_amount_max_1h == 50.0


def test_dual_write_stores_agree(spark, events):
    root = new_work_dir(spark, "test-consistency")
    batch = windows.card_features(events)
    now = online.ts_literal("2024-01-02 01:00:00")
    dual_write(spark, batch, 7, f"{root}/on", f"{root}/off", now)
    dual_write(spark, batch, 7, f"{root}/on", f"{root}/off", now)
    on = online.feature_records(online.read_online_table(spark, f"{root}/on"))
    off = offline.latest_per_entity(offline.read_offline_store(spark, f"{root}/off"))
    summary = audit.audit_summary(audit.audit_consistency(on, off)).first()
    assert summary.cards_both == 2 and summary.match_rate == 1.0
    keys = sorted(r.key for r in online.read_online_table(spark, f"{root}/on").collect())
    assert keys == ["features:a", "features:b"]
    newest = {r.card_id: str(r.window_start) for r in off.collect()}
    assert newest["a"] == "2024-01-02 00:00:00"


def test_late_update_to_old_window_does_not_replace_newer(spark, events):
    root = new_work_dir(spark, "test-online-order")
    now = online.ts_literal("2024-01-02 01:00:00")
    rows = windows.card_features(events)
    dual_write(spark, rows, 1, f"{root}/on", f"{root}/off", now)
    old = rows.filter((F.col("card_id") == "a") & (F.col("window_start") == "2024-01-01 10:00:00"))
    dual_write(spark, old.withColumn("txn_count_1h", F.lit(99).cast("long")), 2, f"{root}/on", f"{root}/off", now)
    rec = online.feature_records(online.read_online_table(spark, f"{root}/on")).filter("card_id = 'a'").first()
    assert rec.txn_count_1h == 1


class _FileStore:
    """A stand-in key-value store: each partition appends its records to a file."""

    def __init__(self, folder):
        import os
        import uuid

        self.path = os.path.join(folder, f"part-{uuid.uuid4().hex}.jsonl")
        self.lines = []

    def set(self, key, value, expires_at):
        self.lines.append(json.dumps({"key": key, "value": value, "expires_at": str(expires_at)}))

    def flush(self):
        with open(self.path, "a") as f:
            for line in self.lines:
                f.write(line + "\n")
        self.lines = []


def test_online_client_hook_receives_every_record(spark, events, tmp_path):
    import glob

    folder = str(tmp_path)
    recs = online.online_records(offline.latest_per_entity(
        windows.card_features(events).withColumn("batch_id", F.lit(0).cast("long"))
    ), online.ts_literal("2024-01-02 01:00:00")).repartition(3)
    online.write_online_client(recs, lambda: _FileStore(folder), chunk=1)
    got = [json.loads(line) for p in glob.glob(f"{folder}/*.jsonl") for line in open(p)]
    assert sorted(r["key"] for r in got) == ["features:a", "features:b"]
    assert all(r["expires_at"].startswith("2024-01-03 01:00:00") for r in got)
