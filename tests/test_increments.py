"""Daily runs over arrived transactions against SQL and by law."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cardsentry.operators import windows
from cardsentry.operators.validate import valid_events
from cardsentry.plans import increments
from cardsentry.sources import offline
from tests.frames import assert_frames_match, check_against_sql, spark_pandas


def test_every_version_matches_sql(spark, sf001, tmp_path):
    txns = spark.read.parquet(f"{sf001}/card_txns.parquet").filter("kafka_timestamp < '2025-03-08'")
    pq.write_table(txns.toArrow(), tmp_path / "card_txns.parquet")
    found = increments.run_feature_increment_job(spark, str(tmp_path))
    check_against_sql(found, increments.FEATURE_INCREMENT_SQL, str(tmp_path), rel=1e-6, abs_tol=1e-6)


def test_last_versions_are_the_features_of_all_rows_and_repeats_change_nothing(spark, odd, tmp_path):
    txns = spark.read.parquet(f"{odd}/card_txns.parquet").filter("kafka_timestamp < '2025-03-08'")
    path = str(tmp_path)
    store = increments.add_all_arrivals(spark, txns, path)
    before = spark_pandas(store)
    whole = windows.card_features(valid_events(txns))
    assert_frames_match(spark_pandas(offline.latest_versions(store).select(*whole.columns)), spark_pandas(whole), rel=1e-6, abs_tol=1e-6)
    increments.add_arrivals(spark, txns, dt.date(2025, 3, 7), path)
    assert_frames_match(spark_pandas(offline.read_offline_store(spark, f"{path}/offline")), before)
    rejected = spark.read.parquet(f"{path}/quarantine")
    assert rejected.count() == txns.count() - valid_events(txns).count() > 0
    assert rejected.filter(F.col("reject_reason").isNull()).count() == 0


def test_a_run_without_valid_rows_adds_none(spark, odd, tmp_path):
    txns = spark.read.parquet(f"{odd}/card_txns.parquet")
    assert increments.add_all_arrivals(spark, txns.limit(0), f"{tmp_path}/none").count() == 0
    assert increments.add_all_arrivals(spark, txns.filter("card_id is null").limit(3), f"{tmp_path}/bad").count() == 0


def test_a_run_reads_the_arrivals_of_its_date_only(spark, tmp_path, monkeypatch):
    read = {}
    monkeypatch.setattr(increments, "add_arrivals", lambda spark, txns, date, path: read.update({date: (txns.inputFiles(), txns.count())}))
    times = ["2025-03-01 23:59:59", "2025-03-02 00:00:00", "2025-03-02 12:00:00", None]
    txns = spark.createDataFrame([(f"c{i}", t) for i, t in enumerate(times)], "card_id string, t string")
    increments.add_all_arrivals(spark, txns.select("card_id", F.col("t").cast("timestamp").alias("kafka_timestamp")), str(tmp_path))
    assert {date.day: rows for date, (_, rows) in read.items()} == {1: 1, 2: 2}
    assert all(f"={date}/" in file for date, (files, _) in read.items() for file in files)
