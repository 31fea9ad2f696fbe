import json

import pytest
from pyspark.sql import functions as F

from cardsentry.plans import ingest, scoring, stores
from cardsentry.schema import FEATURE_COLUMNS
from cardsentry.session import new_work_dir
from tests.frames import check_against_sql, duck

SQL_CASES = [
    ("latest_per_entity", stores.run_latest_per_entity, stores.LATEST_PER_ENTITY_SQL, []),
    ("read_offline_latest", stores.run_read_offline_latest, stores.READ_OFFLINE_LATEST_SQL, []),
    ("read_offline_day", stores.run_read_offline_day, stores.READ_OFFLINE_DAY_SQL, []),
    ("read_online", stores.run_read_online, stores.READ_ONLINE_SQL, []),
    ("validate_requests", scoring.run_validate_requests, scoring.VALIDATE_REQUESTS_SQL, ["errors"]),
    ("lookup_features", stores.run_lookup_features, scoring.LOOKUP_FEATURES_SQL, []),
    ("cold_start_rate", stores.run_cold_start_rate, scoring.COLD_START_RATE_SQL, []),
    ("score_transactions", scoring.run_score_transactions, scoring.SCORE_TRANSACTIONS_SQL, []),
    ("decision_volume_by_day", scoring.run_decision_volume_by_day, scoring.DECISION_VOLUME_BY_DAY_SQL, []),
    ("batch_scoring_job", scoring.run_batch_scoring_job, scoring.SCORE_TRANSACTIONS_SQL, []),
    ("offline_compaction", stores.run_offline_compaction, stores.READ_OFFLINE_LATEST_SQL, []),
]


# Queries that pick one of several versions; where versions tie on the
# ordering but differ in values, any one of them is right.
TIE_KEYS = {
    "latest_per_entity": ["card_id", "window_start", "batch_id"],
    "read_offline_latest": ["card_id", "window_start", "batch_id", "available_at"],
    "read_offline_day": ["card_id", "window_start", "batch_id", "available_at"],
    "offline_compaction": ["card_id", "window_start", "batch_id", "available_at"],
}


@pytest.mark.parametrize("name,run,sql,skip", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_store_queries_match_sql(spark, request, which, name, run, sql, skip):
    data_dir = request.getfixturevalue(which)
    out = run(spark, data_dir).drop(*skip)
    if name in TIE_KEYS:
        keys = TIE_KEYS[name]
        keyed_sql = f"SELECT {', '.join(keys)} FROM ({sql})"
        check_against_sql(out.select(*keys), keyed_sql, data_dir)
        source = spark.read.parquet(f"{data_dir}/offline_features.parquet").select(*out.columns)
        assert out.exceptAll(source).count() == 0
    else:
        check_against_sql(out, sql, data_dir, rel=1e-9, abs_tol=1e-9)


def test_online_records_payload_round_trip(spark, odd):
    recs = stores.run_online_records(spark, odd).toPandas()
    latest = stores.run_latest_per_entity(spark, odd).toPandas().set_index("card_id")
    assert len(recs) == len(latest)
    for r in recs.itertuples():
        p = json.loads(r.payload)
        assert set(p) == set(FEATURE_COLUMNS) | {"_updated_at"}
        row = latest.loc[r.key[len("features:"):]]
        for c in FEATURE_COLUMNS:
            v = row[c]
            if v is None or v != v:
                assert p[c] is None
            else:
                assert p[c] == pytest.approx(float(v), rel=1e-12)
        assert p["_updated_at"].startswith("2025-03-31T00:00:00")
        assert str(r.expires_at) == "2025-04-01 00:00:00"


def test_feature_vector_defaults(spark, odd):
    vec = stores.run_feature_vector(spark, odd).toPandas().set_index("card_id")
    live = stores.run_read_online(spark, odd).toPandas().set_index("card_id")
    defaults = [1, 50, 50, 50, 3, 50, 1, 0]
    assert len(vec) == len(live)
    for card, row in live.iterrows():
        got = list(vec.loc[card, "features"])
        nd = 0
        for i, c in enumerate(FEATURE_COLUMNS):
            v = row[c]
            if v is None or v != v:
                nd += 1
                assert got[i] == defaults[i]
            else:
                assert got[i] == pytest.approx(float(v))
        assert vec.loc[card, "n_defaulted"] == nd


def test_event_replay_reads_back_every_row(spark, odd):
    out = ingest.run_event_replay_job(spark, odd)
    assert out.count() == spark.read.parquet(f"{odd}/card_txns.parquet").count()
    assert out.columns == ["key", "value", "timestamp"]


def test_backfill_rerun_is_idempotent(spark, odd):
    from cardsentry.plans.features import CARD_FEATURES_SQL

    root = new_work_dir(spark, "test-backfill")
    txns = spark.read.parquet(f"{odd}/card_txns.parquet")
    first = stores.feature_backfill(spark, txns, f"{root}/offline", f"{root}/q", batch_id=0).count()
    again = stores.feature_backfill(spark, txns, f"{root}/offline", f"{root}/q", batch_id=0)
    assert again.count() == first
    assert again.filter(F.col("available_at") != F.col("window_end")).count() == 0
    check_against_sql(
        again.drop("batch_id", "available_at"), CARD_FEATURES_SQL, odd, rel=1e-9, abs_tol=1e-7
    )
    assert spark.read.parquet(f"{root}/q").filter("is_valid").count() == 0


def test_dual_write_batch_counts_and_retry(spark, odd):
    from cardsentry.operators import windows
    from cardsentry.plans.features import landed_valid
    from cardsentry.sources import offline, online

    root = new_work_dir(spark, "test-dual")
    batch = windows.card_features(landed_valid(spark, odd))
    rep1 = stores.dual_write(spark, batch, 0, f"{root}/on", f"{root}/off", stores.snapshot_time()).first()
    rep2 = stores.dual_write(spark, batch, 0, f"{root}/on", f"{root}/off", stores.snapshot_time()).first()
    assert rep1 == rep2
    assert rep1.offline_rows == batch.count()
    assert rep1.online_keys == batch.select("card_id").distinct().count()
    assert offline.read_offline_store(spark, f"{root}/off").count() == rep1.offline_rows
    assert online.read_online_table(spark, f"{root}/on").count() == rep1.online_keys
    empty = stores.dual_write(spark, batch.limit(0), 1, f"{root}/on", f"{root}/off", stores.snapshot_time()).first()
    assert (empty.offline_rows, empty.online_keys) == (0, 0)


def test_online_refresh_replaces_only_cards_with_offline_rows(spark, odd):
    out = stores.run_online_store_refresh(spark, odd).toPandas().set_index("key")
    snap = spark.read.parquet(f"{odd}/online_snapshot.parquet").toPandas().set_index("key")
    recs = stores.run_online_records(spark, odd).toPandas().set_index("key")
    assert set(out.index) == set(snap.index) | set(recs.index)
    assert (out["written"] == len(recs)).all()
    for k in out.index:
        expected = recs.loc[k, "payload"] if k in recs.index else snap.loc[k, "payload"]
        assert out.loc[k, "payload"] == expected


def test_warehouse_export_appends(spark, sf0001):
    from cardsentry.plans.features import CARD_FEATURES_SQL

    out = stores.run_warehouse_export(spark, sf0001)
    expected = duck(sf0001).execute(CARD_FEATURES_SQL).df().drop(columns=["event_date"])
    assert out.count() == len(expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_events_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(ingest.run_parse_events(spark, data_dir), ingest.PARSE_EVENTS_SQL, data_dir)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feature_vector_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(stores.run_feature_vector(spark, data_dir), stores.FEATURE_VECTOR_SQL, data_dir)


def test_read_offline_day_prunes_partitions(spark, sf001, capsys):
    from cardsentry.sources import offline

    compacted = stores.run_offline_compaction(spark, sf001)
    day = offline.read_offline_day(compacted, stores.OFFLINE_DAY)
    capsys.readouterr()
    day.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters" in plan and "event_date" in plan.split("PartitionFilters")[1].split("\n")[0]
    want = stores.run_read_offline_day(spark, sf001)
    cols = ["card_id", "window_start", "batch_id", "available_at"]
    assert day.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(day.select(*cols)).count() == 0
