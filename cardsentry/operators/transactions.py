"""One current row per transaction from its deliveries, whatever their order.

A transaction's state holds the newest delivery, the newest known label and the
counts.  States merge like sums: any grouping and order gives the same result, so
arrivals can be merged as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.sources.versioned import read_if_stored

#: Parts of the stored table; a run rewrites those that its transactions fall into.
PARTS = 256

_NEWEST = ("kafka_timestamp", "event_time", "amount", "card_id", "merchant", "merchant_category")


def transaction_states(valid_events: DataFrame) -> DataFrame:
    """A state for each txn_id from valid deliveries (see `merge_states`)."""
    one = valid_events.select(
        "txn_id",
        F.struct(*_NEWEST).alias("newest"),
        F.when(F.col("is_fraud_label").isNotNull(), F.struct("kafka_timestamp", "is_fraud_label")).alias("label"),
        F.lit(1).cast("long").alias("deliveries"),
        F.col("kafka_timestamp").alias("first_arrival"),
        F.col("kafka_timestamp").alias("last_arrival"),
    )
    return merge_states(one)


def merge_states(states: DataFrame) -> DataFrame:
    """States of the same transaction made one.

    The newest delivery gives all values, ties going to the greatest event time,
    then amount, card, merchant and category; the label is the newest known one.
    """
    return states.groupBy("txn_id").agg(
        F.max("newest").alias("newest"),
        F.max("label").alias("label"),
        F.sum("deliveries").alias("deliveries"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


def current_transactions(states: DataFrame) -> DataFrame:
    """The public columns of transaction states."""
    return states.select(
        "txn_id",
        *[f"newest.{c}" for c in ("card_id", "amount", "merchant", "merchant_category", "event_time")],
        "label.is_fraud_label",
        "deliveries",
        "first_arrival",
        "last_arrival",
    )


def merge_into(spark: SparkSession, arrivals: DataFrame, path: str, parts: int = PARTS) -> None:
    """Merge valid arrivals, each once, into the states stored at `path`.

    Transactions are stored by a hash of their id; only the parts that the
    arrivals fall into are read and rewritten.
    """
    part = F.pmod(F.xxhash64("txn_id"), F.lit(parts)).cast("int")
    new = transaction_states(arrivals).withColumn("part", part)
    stored = read_if_stored(spark, path, new.schema)
    if stored is not None:
        touched = [r.part for r in arrivals.select(part.alias("part")).distinct().collect()]
        stored = stored.filter(F.col("part").isin(touched))
        new = merge_states(stored.unionByName(new)).withColumn("part", part)
    writer = new.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("part").parquet(path)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    return current_transactions(spark.read.parquet(path))
