"""Scoring requests as they arrive.

Each micro-batch validates its requests (invalid ones go to a quarantine
table with their errors), re-reads the online table as it is at that moment,
scores, and writes decisions under its `batch_id`.  Decisions of a retried
batch replace their own partition, and the checkpoint makes a restart resume
after the last committed batch, so every request is scored exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from cardsentry.operators import validate
from cardsentry.operators.scoring import SCORE_COLUMNS, ModelNotLoaded, score_transactions

TRIGGER_INTERVAL = "5 seconds"


def score_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    live_online: Callable[[SparkSession], DataFrame],
    model,
    decisions_path: str,
    quarantine_path: str,
) -> None:
    requests = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if requests.isEmpty():
            return
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        checked = validate.validate_requests(requests)
        checked.filter(~F.col("is_valid")).select("*", tag).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(quarantine_path)
        scored = score_transactions(requests, live_online(spark), model).select(*SCORE_COLUMNS, tag)
        scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            decisions_path
        )
    finally:
        requests.unpersist()


def start_scoring_stream(
    requests: DataFrame,
    live_online: Callable[[SparkSession], DataFrame],
    model,
    decisions_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Score a stream of requests; `live_online(spark)` returns the live online features.

    Fails before starting when no model is given.
    """
    if model is None:
        raise ModelNotLoaded("no model is loaded; refusing to start scoring")
    spark = requests.sparkSession
    return (
        requests.writeStream.foreachBatch(
            lambda df, b: score_batch(spark, df, b, live_online, model, decisions_path, quarantine_path)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
        .start()
    )


def read_decisions(spark: SparkSession, decisions_path: str) -> DataFrame:
    return spark.read.parquet(decisions_path).select(*SCORE_COLUMNS)
