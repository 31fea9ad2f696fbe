"""The offline feature store: append-only feature history in Parquet.

Each batch is one write of a versioned table, partitioned by `event_date`.  Every
emitted version of a card-hour is kept, stamped with the `batch_id` that wrote
it and its `available_at` time, until the store is compacted.  A retried batch
replaces its own write and never duplicates rows.

`event_date` is the UTC date of `window_end`; the 23:00 hour is therefore
filed under the next day, and reading day d means partitions d and d + 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.schema import ENTITY_KEY, FEATURE_ROW_COLUMNS, OFFLINE_COLUMNS, feature_type
from cardsentry.sources.versioned import VersionedTable

#: Files that the rows of one date are spread over when the store is compacted.
FILES_PER_DATE = 8

OFFLINE_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
    + [
        T.StructField(c, feature_type(c) if c != "txn_amount_stddev_24h" else T.DoubleType())
        for c in FEATURE_ROW_COLUMNS[3:]
    ]
    + [
        T.StructField("event_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("available_at", T.TimestampType()),
    ]
)


def stamp_batch(features: DataFrame, batch_id: int, available_at: Column | None = None) -> DataFrame:
    """Add `batch_id` and `available_at` (default: the window's end) to feature rows."""
    when = available_at if available_at is not None else F.col("window_end")
    out = features
    if "event_date" not in out.columns:
        out = out.withColumn("event_date", F.to_date("window_end"))
    return out.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("available_at", when)


def offline_table(path: str) -> VersionedTable:
    return VersionedTable(path, OFFLINE_SCHEMA, ("event_date",))


def write_offline(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add stamped feature rows as one batch; the same batch again replaces them."""
    offline_table(path).write(rows, f"batch-{batch_id}")


def read_offline_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored version, in the column order of a stored feature row."""
    return offline_table(path).read(spark).select(*OFFLINE_COLUMNS)


def latest_versions(features: DataFrame) -> DataFrame:
    """The last version of each card-hour: greatest batch_id, then available_at.

    An aggregate with `max_by`, not a window, so a card with a huge history is
    reduced map-side instead of being sorted in one task.
    """
    cols = [c for c in features.columns]
    best = F.max_by(F.struct(*cols), F.struct("batch_id", "available_at"))
    return features.groupBy(ENTITY_KEY, "window_start").agg(best.alias("_r")).select("_r.*")


def latest_per_entity(features: DataFrame) -> DataFrame:
    """One current row per card: the newest window, and within it the newest batch.

    An older window never replaces a newer one, whatever its batch_id.
    """
    cols = [c for c in features.columns]
    best = F.max_by(F.struct(*cols), F.struct("window_start", "batch_id"))
    return features.groupBy(ENTITY_KEY).agg(best.alias("_r")).select("_r.*")


def day_filter(day: dt.date) -> Column:
    """Rows of hours starting on `day`: partition filter first, then the exact test.

    The partition predicate lets Spark prune the store to the two
    `event_date` folders that can hold such hours.
    """
    in_partitions = F.col("event_date").isin(day, day + dt.timedelta(days=1))
    return in_partitions & (F.to_date("window_start") == F.lit(day))


def read_offline_day(features: DataFrame, day: dt.date) -> DataFrame:
    """Last version per card-hour of the hours starting on one UTC day."""
    return latest_versions(features.filter(day_filter(day)))


def compact_offline(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite the store at `path` with only the last version of each card-hour; returns it.

    Rows are gathered by date before they are written, each date into at most
    FILES_PER_DATE files.  The batches that went in leave the storage once the
    new rows count; later batches add to them as before.
    """
    table = offline_table(path)
    names = table.names(spark)
    last = latest_versions(table.read(spark))
    gathered = last.repartition("event_date", F.pmod(F.xxhash64(ENTITY_KEY), F.lit(FILES_PER_DATE)))
    table.replace(names, {"compacted": gathered})
    return read_offline_store(spark, path)
