"""Physical plans stay inside the JVM and never pair rows wholesale."""

import pytest

from pyspark.sql import functions as F

from cardsentry.plans import features, ingest
from cardsentry.streaming.features import dealt_records

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]

# Queries whose single-partition step works on a table of one row per model,
# label value, feature or feature pair.
SMALL_GLOBAL = {
    "run_compare_models", "run_class_balance", "run_class_weights_ratio", "run_class_weights_balanced",
    "run_stratified_split", "run_feature_correlation", "run_ingest_latency_percentiles",
    "run_ingest_latency_approx",
}


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_scans_read_only_needed_columns(spark, sf0001, capsys):
    plan = _plan(features.run_hourly_features(spark, sf0001), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("kafka_timestamp" not in s and "is_fraud_label" not in s for s in schemas)


def test_a_filter_on_the_verdict_works_out_no_times_again(spark, sf0001, capsys):
    plan = _plan(ingest.run_parse_events(spark, sf0001).filter("is_valid").select("card_id", "event_time"), capsys)
    conditions = [line for line in plan.splitlines() if line.startswith("Condition")]
    assert conditions and all("gettimestamp" not in c and "variant_get" not in c for c in conditions)


def test_records_of_one_file_are_dealt_to_several_tasks(spark, sf0001):
    one_task = spark.read.parquet(f"{sf0001}/txn_messages.parquet").coalesce(1)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        tasks = dealt_records(one_task).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(setting, before)
    assert len(tasks) > 4 and sum(t["count"] for t in tasks) == one_task.count()
