"""Writing one feature batch to both stores from a single computation.

The two stores share no transaction.  Both writes are idempotent per
`batch_id` (each is one write of its table, replaced on a rerun), so retrying a
batch that failed between the two writes repairs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.schema import ENTITY_KEY
from cardsentry.sources import offline
from cardsentry.sources.sinks import OfflineStore, OnlineTable, write_to_sinks


def dual_write(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    online_path: str,
    offline_path: str,
    now,
    available_at=None,
) -> DataFrame:
    """Write one feature batch to the online and then the offline store.

    Online goes the newest window of each card with a 24-hour expiry, offline
    every row under its batch_id.  Returns one row: batch_id, offline_rows and
    online_keys.  An empty batch writes nothing.
    """
    sinks = [OnlineTable(online_path), OfflineStore(offline_path)]
    n_rows = write_to_sinks(batch, batch_id, sinks, now, available_at)
    stored = offline.offline_table(offline_path).read(spark, lambda name: name == f"batch-{batch_id}")
    n_keys = stored.select(ENTITY_KEY).distinct().count() if n_rows else 0
    return spark.createDataFrame(
        [(int(batch_id), int(n_rows), int(n_keys))], "batch_id bigint, offline_rows bigint, online_keys bigint"
    )
