"""Where feature batches go: stores that the caller hands to a job.

A sink has `write(rows, batch_id, now)`.  `rows` are the stamped feature rows of
one batch, computed once for all sinks.  Writing a batch again must leave the
store as it was, so a retry after a failure between two sinks repairs the second
one and doesn't change the first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.storagelevel import StorageLevel

from cardsentry.sources import offline, online, warehouse


class FeatureSink(Protocol):
    def write(self, rows: DataFrame, batch_id: int, now: Column) -> None: ...


def current_records(rows: DataFrame, now: Column) -> DataFrame:
    """The online record of each card's newest hour, with that hour's start."""
    return online.online_records(offline.latest_per_entity(rows), now, keep=("window_start",))


@dataclass(frozen=True)
class OnlineTable:
    """The Parquet-backed online table."""

    path: str

    def write(self, rows: DataFrame, batch_id: int, now: Column) -> None:
        online.write_online(current_records(rows, now), self.path, batch_id)


@dataclass(frozen=True)
class OfflineStore:
    """The Parquet feature history."""

    path: str

    def write(self, rows: DataFrame, batch_id: int, now: Column) -> None:
        offline.write_offline(rows, self.path, batch_id)


@dataclass(frozen=True)
class KeyValueStore:
    """A key-value store outside Spark, reached from the executors through a client.

    See `online.write_online_client` for what the client must do.
    """

    client_factory: Callable[[], object]

    def write(self, rows: DataFrame, batch_id: int, now: Column) -> None:
        online.write_online_client(current_records(rows, now), self.client_factory)


@dataclass(frozen=True)
class Warehouse:
    """An append-only table of any Spark data source, with the batch_id of each row.

    Rows of the batch that are there already are not appended again, so the table
    itself tells what a broken-off attempt has written.
    """

    target_format: str
    options: dict[str, str] = field(default_factory=dict)
    table: str | None = None

    def write(self, rows: DataFrame, batch_id: int, now: Column) -> None:
        warehouse.append_batch(rows, batch_id, self.target_format, self.options, self.table)


def write_to_sinks(
    batch: DataFrame, batch_id: int, sinks: list[FeatureSink], now: Column, available_at: Column | None = None
) -> int:
    """Compute one feature batch, hand it to each sink in order, and return its number of rows."""
    rows = offline.stamp_batch(batch, batch_id, available_at).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = rows.count()
        if n:
            for sink in sinks:
                sink.write(rows, batch_id, now)
        return n
    finally:
        rows.unpersist()
