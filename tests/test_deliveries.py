"""Merged transactions, the landing audit, feature skew, live freshness and purging against SQL and by law."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import audit, transactions
from cardsentry.operators.validate import valid_events
from cardsentry.plans import deliveries
from cardsentry.sources import offline, online


def test_merging_in_several_runs_equals_merging_once(spark, odd, tmp_path):
    rows = valid_events(spark.read.parquet(f"{odd}/card_txns.parquet"))
    whole = transactions.current_transactions(transactions.transaction_states(rows))
    for run in (2, 0, 1):
        arrivals = rows.filter(F.pmod(F.xxhash64("kafka_timestamp", "txn_id"), F.lit(3)) == run)
        transactions.merge_into(spark, arrivals, f"{tmp_path}/merged", parts=4)
    merged = transactions.read_transactions(spark, f"{tmp_path}/merged")
    assert merged.exceptAll(whole).count() == whole.exceptAll(merged).count() == 0
    assert whole.agg(F.sum("deliveries")).first()[0] == rows.count()


def test_a_small_run_rewrites_only_its_parts(spark, odd, tmp_path):
    rows = valid_events(spark.read.parquet(f"{odd}/card_txns.parquet"))
    path = tmp_path / "merged"
    transactions.merge_into(spark, rows, str(path), parts=8)
    before = set(path.glob("part=*/*.parquet"))
    transactions.merge_into(spark, rows.limit(1), str(path), parts=8)
    kept = before & set(path.glob("part=*/*.parquet"))
    assert len(before) - len(kept) == 1


def test_landing_audit_counts_repeated_rows(spark):
    columns = "txn_id string, card_id string, amount double, merchant string, merchant_category string, timestamp string, is_fraud_label int"
    a, b = ("c", 1.0, "m", "g", "t", None), ("c", float("nan"), "m", "g", "t", 1)  # made up for the test
    messages = [("1", *a), ("1", *a), ("1", *b), ("2", *a), ("2", *b), ("3", *a), (None, *a)]
    landed = [("1", *b), ("1", *a), ("1", *a), ("2", *a), ("2", *a), ("4", *a)]
    found = audit.audit_landing(spark.createDataFrame(messages, columns), spark.createDataFrame(landed, columns))
    assert sorted(map(tuple, found.collect())) == [
        ("1", 3, 3, "match"),
        ("2", 2, 2, "changed"),
        ("3", 1, 0, "not_landed"),
        ("4", 0, 1, "missing_message"),
    ]


def test_purged_records_leave_storage_and_do_not_come_back(spark, tmp_path):
    t = dt.datetime(2025, 3, 31)
    path, hour = str(tmp_path / "online"), dt.timedelta(hours=1)

    def write(batch, *records):
        schema = "key string, payload string, expires_at timestamp, window_start timestamp"
        online.write_online(spark.createDataFrame([(k, f"{k}{batch}", e, w) for k, e, w in records], schema), path, batch)

    write(0, ("expired", t, t), ("renewed", t - hour, t), ("shortened", t + hour, t), ("live", t + hour, t))
    write(1, ("renewed", t + hour, t), ("shortened", t - hour, t))
    assert online.purge_online(spark, path, online.ts_literal(t)) == 4
    for _ in range(2):
        assert sorted(r.payload for r in online.read_online_table(spark, path).collect()) == ["live0", "renewed1"]
        assert online.purge_online(spark, path, online.ts_literal(t)) == 0
    stored = spark.read.schema("payload string").option("recursiveFileLookup", "true").parquet(f"{path}/data")
    assert stored.filter("payload is not null").count() == 2
    write(2, ("live", t + 2 * hour, t + hour), ("renewed", t + 2 * hour, t - hour))
    assert sorted(r.payload for r in online.read_online_table(spark, path).collect()) == ["live2", "renewed1"]


def test_compacted_store_holds_each_hour_once(spark, odd, tmp_path):
    offline.write_offline(spark.read.parquet(f"{odd}/offline_features.parquet"), str(tmp_path), 0)
    stored = offline.compact_offline(spark, str(tmp_path))
    hours = offline.read_offline_store(spark, str(tmp_path)).select("card_id", "window_start")
    assert stored.count() == hours.distinct().count()
