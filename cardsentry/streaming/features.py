"""The streaming feature job: topic in, online and offline stores out.

Two queries share one source:

* the feature query runs the stateful hourly and daily aggregates
  (`stream_window_features`, update mode) and, per micro-batch, turns the
  changed windows into feature rows and writes them to both stores;
* the record query is stateless: it quarantines invalid records with their
  reason and counts the valid events of each card and hour.  What is missing
  from the hourly aggregate in the end arrived after the watermark had passed
  the hour.

Everything that batch b writes is tagged with b, and the batch's `available_at`
is stored the first time the batch runs, so a retried or replayed batch rewrites
exactly its own output.  Restarting from the checkpoints resumes without loss or
duplicates.

The window log, from which changed days are put together, is compacted while the
stream runs: a batch reads a bounded number of writes, and of those only days
that the watermark has not closed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from cardsentry.functions.scalar import amount_zscore
from cardsentry.operators.windows import stddev_guard
from cardsentry.schema import ENTITY_KEY, FEATURE_ROW_COLUMNS
from cardsentry.sources import offline, online
from cardsentry.sources.events import parse_events
from cardsentry.sources.sinks import FeatureSink, OfflineStore, OnlineTable, write_to_sinks
from cardsentry.sources.versioned import VersionedTable, read_if_stored
from cardsentry.streaming.windows import STATE_COLUMNS, WATERMARK, final_state, stream_window_features

TRIGGER_INTERVAL = "5 seconds"

#: Writes of the window log that a batch may have to read before they are compacted.
MOST_OPEN_WRITES = 32

_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "timestamp": T.TimestampType()}

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("grain", T.StringType()),
        T.StructField(ENTITY_KEY, T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
    + [T.StructField(c, _TYPES[t]) for c, t in STATE_COLUMNS.items()]
    + [T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())]
)


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one feature stream deployment, all under a shared root."""

    root: str

    @property
    def window_log(self) -> str:
        return f"{self.root}/window_log"

    @property
    def offline(self) -> str:
        return f"{self.root}/offline"

    @property
    def online(self) -> str:
        return f"{self.root}/online"

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def freshness(self) -> str:
        return f"{self.root}/freshness"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def arrivals(self) -> str:
        return f"{self.root}/arrivals"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def wall_clock(batch: DataFrame) -> dt.datetime:
    """Commit time of a live stream: now, in UTC."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def broker_clock(batch: DataFrame) -> dt.datetime:
    """Commit time of a replay: the newest broker time in the batch.

    Replaying stored records at full speed, the stream's 'now' is the broker
    time of the last record it has taken in.
    """
    return batch.agg(F.max("last_arrival")).first()[0]


def batch_time(spark: SparkSession, paths: StreamPaths, batch_id: int, batch: DataFrame, clock) -> dt.datetime:
    """The batch's available_at, fixed the first time the batch runs."""
    folder = f"{paths.batches}/batch_id={batch_id}"
    stored = read_if_stored(spark, folder, "available_at timestamp")
    if stored is not None:
        return stored.first()["available_at"]
    when = clock(batch)
    spark.createDataFrame([(when,)], "available_at timestamp").coalesce(1).write.mode("overwrite").parquet(folder)
    return when


def window_log(paths: StreamPaths) -> VersionedTable:
    """Every emitted version of the stream's windows, one write for each batch."""
    return VersionedTable(paths.window_log, _LOG_SCHEMA, ("day",))


def _latest_windows(log: DataFrame) -> DataFrame:
    best = F.max_by(F.struct(*log.columns), F.col("batch_id"))
    return log.groupBy("grain", ENTITY_KEY, "window_start").agg(best.alias("_r")).select("_r.*")


def compact_window_log(
    spark: SparkSession, paths: StreamPaths, batch_id: int, most: int = MOST_OPEN_WRITES, delay: str = WATERMARK
) -> bool:
    """Fold the batches before `batch_id` into their windows' last versions, if there are `most` of them.

    Days that can't change any more, as the watermark has passed their end, are
    put apart and not read by later batches.  The batch itself is left alone: it
    may be retried.  Returns whether anything was folded.
    """
    log = window_log(paths)
    names = [n for n in log.names(spark) if not n.startswith("closed") and n != f"batch-{batch_id}"]
    if len(names) < most:
        return False
    latest = _latest_windows(log.read(spark, lambda n: n in names)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The watermark is at least the start of the newest hour less the delay.
        newest = latest.filter("grain = '1h'").agg(F.max("window_start").alias("t"))
        passed = newest.select(F.to_date(F.col("t") - F.expr(f"interval {delay}"))).first()[0]
        closed = F.coalesce(F.col("day") < F.lit(passed), F.lit(False))
        parts = {"open": latest.filter(~closed)}
        if not latest.filter(closed).isEmpty():
            parts["closed"] = latest.filter(closed)
        log.replace(names, parts)
    finally:
        latest.unpersist()
    return True


def feature_rows_for(log: DataFrame, changed: DataFrame) -> DataFrame:
    """Feature rows of every hour of the changed (card, day)s, from the log's latest versions."""
    latest = _latest_windows(log.join(changed, [ENTITY_KEY, "day"], "left_semi"))
    hours = latest.filter(F.col("grain") == "1h").select(
        ENTITY_KEY,
        "day",
        "window_start",
        "window_end",
        F.col("txn_count").alias("txn_count_1h"),
        F.col("amount_sum").alias("txn_amount_sum_1h"),
        F.col("amount_avg").alias("txn_amount_avg_1h"),
        F.col("amount_max").alias("txn_amount_max_1h"),
        F.col("distinct_categories").alias("distinct_merchant_categories_1h"),
    )
    days = latest.filter(F.col("grain") == "24h").select(
        ENTITY_KEY,
        "day",
        F.col("txn_count").alias("txn_count_24h"),
        F.col("amount_avg").alias("txn_amount_avg_24h"),
        stddev_guard(F.col("amount_stddev"), F.col("amount_min"), F.col("day_max")).alias("txn_amount_stddev_24h"),
    )
    rows = hours.join(days, [ENTITY_KEY, "day"], "left")
    return rows.withColumn(
        "amount_zscore_vs_24h", amount_zscore("txn_amount_max_1h", "txn_amount_avg_24h", "txn_amount_stddev_24h")
    ).withColumn("event_date", F.to_date("window_end")).select(*FEATURE_ROW_COLUMNS, "event_date")


def write_feature_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    paths: StreamPaths,
    clock: Callable = wall_clock,
    sinks: list[FeatureSink] | None = None,
    most_open: int = MOST_OPEN_WRITES,
) -> None:
    """Handle one micro-batch of changed windows (the `foreachBatch` body)."""
    rows = batch.withColumn("day", F.to_date("window_start")).withColumn(
        "batch_id", F.lit(batch_id).cast("long")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        if not days:
            return
        when = batch_time(spark, paths, batch_id, rows, clock)
        compact_window_log(spark, paths, batch_id, most_open)
        log = window_log(paths)
        log.write(rows, f"batch-{batch_id}")
        kept = log.read(spark, lambda n: not n.startswith("closed"))
        changed = rows.select(ENTITY_KEY, "day").distinct()
        features = feature_rows_for(kept.filter(F.col("day").isin(days) & (F.col("batch_id") <= batch_id)), changed)
        now = online.ts_literal(when)
        write_to_sinks(features, batch_id, default_sinks(paths) if sinks is None else sinks, now, available_at=now)
        log_online_writes(rows, batch_id, now, paths)
    finally:
        rows.unpersist()


def default_sinks(paths: StreamPaths) -> list[FeatureSink]:
    return [OnlineTable(paths.online), OfflineStore(paths.offline)]


def log_online_writes(rows: DataFrame, batch_id: int, now, paths: StreamPaths) -> None:
    """One row per card-hour written: when, and up to which arrival time the batch had read."""
    read_until = rows.agg(F.max("last_arrival")).first()[0] + dt.timedelta(microseconds=1)
    rows.filter(F.col("grain") == "1h").select(
        ENTITY_KEY,
        "window_start",
        "last_arrival",
        online.ts_literal(read_until).alias("read_until"),
        now.alias("written_at"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(paths.freshness)


def write_record_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    """Quarantine the invalid records of one micro-batch and count the valid ones per card and hour."""
    parsed = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).persist(StorageLevel.MEMORY_AND_DISK)

    def store(rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)

    try:
        store(parsed.filter(~F.col("is_valid")), paths.quarantine)
        hours = parsed.filter("is_valid").groupBy("batch_id", ENTITY_KEY, F.window("event_time", "1 hour").alias("_w"))
        arrived = hours.agg(F.count(F.lit(1)).alias("arrived"))
        store(
            arrived.select(ENTITY_KEY, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "arrived", "batch_id"),
            paths.arrivals,
        )
    finally:
        parsed.unpersist()


def dealt_records(messages: DataFrame) -> DataFrame:
    """The records dealt out to all tasks by card and day of arrival.

    One task reads a whole file or topic partition.  Parsing takes much longer than
    reading, so it must not be left to that task.  A card's day stays together, so
    that its amounts are added up in the order in which they were read.
    """
    return messages.repartition("key", F.to_date("timestamp"))


def shared_events(valid: DataFrame) -> DataFrame:
    """What the hourly and the daily aggregate need of valid transactions, dealt out by card and day.

    Both read the output of this one exchange, so that records are not parsed for
    each of them.  The columns travel as one, as each aggregate would otherwise ask
    for an exchange with its own columns only.
    """
    row = F.struct(ENTITY_KEY, "amount", "merchant_category", "event_time", "kafka_timestamp")
    packed = valid.select(ENTITY_KEY, F.to_date("event_time").alias("day"), F.array(row).alias("rows"))
    return packed.repartition(ENTITY_KEY, "day").select(F.inline("rows"))


def start_feature_stream(
    messages: DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
    clock: Callable = wall_clock,
    sinks: list[FeatureSink] | None = None,
    most_open: int = MOST_OPEN_WRITES,
) -> list[StreamingQuery]:
    """Start the feature and record queries over a stream of broker records.

    Feature rows go to `sinks`, by default the online table and the offline store
    under `paths`.  The window log is compacted whenever `most_open` writes have
    gathered in it.

    `trigger` defaults to a 5-second processing-time trigger; pass
    `{"availableNow": True}` to drain what is there and stop.
    """
    spark = messages.sparkSession
    trig = trigger or {"processingTime": TRIGGER_INTERVAL}
    parsed = parse_events(dealt_records(messages))
    windows = stream_window_features(shared_events(parsed.filter("is_valid")), watermark=WATERMARK)
    feature_q = (
        windows.writeStream.outputMode("update")
        .foreachBatch(lambda df, b: write_feature_batch(spark, df, b, paths, clock, sinks, most_open))
        .option("checkpointLocation", paths.checkpoint("features"))
        .trigger(**trig)
        .start()
    )
    record_q = (
        parsed.writeStream.foreachBatch(lambda df, b: write_record_batch(spark, df, b, paths))
        .option("checkpointLocation", paths.checkpoint("records"))
        .trigger(**trig)
        .start()
    )
    return [feature_q, record_q]


def read_feature_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The offline table written by the stream, last version per card-hour."""
    stored = offline.read_offline_store(spark, paths.offline)
    return offline.latest_versions(stored).select(*FEATURE_ROW_COLUMNS, "event_date")


def read_window_state(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return final_state(window_log(paths).read(spark))


def read_late_events(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Events per card and hour that the hourly aggregate dropped as late.

    They are the valid events that arrived less those the aggregate counts, so
    both queries must have read the topic up to the same record.
    """
    schema = "card_id string, window_start timestamp, window_end timestamp, arrived bigint, batch_id bigint"
    arrivals = read_if_stored(spark, paths.arrivals, schema)
    if arrivals is None:
        return spark.createDataFrame([], "card_id string, window_start timestamp, window_end timestamp, dropped_events bigint")
    keys = [ENTITY_KEY, "window_start", "window_end"]
    arrived = arrivals.groupBy(*keys).agg(F.sum("arrived").alias("arrived"))
    counted = read_window_state(spark, paths).filter("grain = '1h'").select(*keys, "txn_count")
    dropped = F.col("arrived") - F.coalesce("txn_count", F.lit(0))
    return arrived.join(counted, keys, "left").select(*keys, dropped.alias("dropped_events")).filter("dropped_events > 0")


def read_freshness(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """p50 / p95 / p99 seconds from a window's newest broker arrival to its online write."""
    from cardsentry.operators.profiling import latency_percentiles

    fresh = spark.read.parquet(paths.freshness)
    return latency_percentiles(fresh, "last_arrival", "written_at", exact=True).withColumnRenamed("n_rows", "writes")
