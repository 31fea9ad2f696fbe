"""Compaction in place, incomplete JSON and quantiles that fall on a value."""

from pyspark.sql import functions as F

from cardsentry.functions.scalar import complete_object
from cardsentry.operators.ranking import exact_quantiles
from cardsentry.sources import offline


def test_store_takes_batches_after_compaction_in_place(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/offline_features.parquet").dropDuplicates(["card_id", "window_start"])
    store = f"{tmp_path}/store"
    for batch in (10_001, 10_002):
        offline.write_offline(rows.withColumn("batch_id", F.lit(batch).cast("long")), store, batch)
    assert offline.compact_offline(spark, store).count() == rows.count()
    offline.write_offline(rows.limit(5).withColumn("batch_id", F.lit(10_003).cast("long")), store, 10_003)
    for turn in (2, 3):
        latest = offline.latest_versions(offline.read_offline_store(spark, store))
        assert latest.count() == rows.count()
        assert {r.batch_id: r["count"] for r in latest.groupBy("batch_id").count().collect()} == {
            10_002: rows.count() - 5,
            10_003: 5,
        }
        assert offline.compact_offline(spark, store).count() == rows.count()


def test_only_one_complete_object_passes(spark):
    # Deliberately broken text, made up for the test.
    texts = ['{"a": 1}', ' {"a": {"b": []}} ', '{"a": 1} xyz', '{"a": 1}, {"a": 2}', '{"a": 1', "[1]", "3", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.i for r in rows.filter(complete_object(F.col("t")).isNotNull()).orderBy("i").collect()] == [0, 1]


def test_quantile_on_a_rank_is_the_value_there(spark):
    values = spark.range(91).select(F.lit("m").alias("model"), (F.col("id") / 91).alias("score"))
    found = exact_quantiles(values, "score", ["model"], [i / 10 for i in range(11)])
    assert [r.value for r in found.orderBy("q").collect()] == [9 * i / 91 for i in range(11)]
