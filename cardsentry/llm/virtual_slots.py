"""Sharding through a fixed number of virtual slots and a stored slot-to-shard map.

A record's slot depends on the record alone.  Only the small map says which
shard holds a slot, so rebalancing edits the map and moves whole slots, and
every version of the map stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardsentry.llm.texts import read_documents
from cardsentry.session import new_work_dir

SLOTS = 4096


def with_slots(docs: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Add `virtual_slot`, from the key and, where that is null, from the text, and `size`.

    The size is the UTF-8 bytes of the text, none for a null, plus one for the
    record's end.  Older columns of these names are replaced.
    """
    return docs.withColumns(
        {
            "virtual_slot": F.pmod(
                F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key)), F.lit(slots)
            ).cast("int"),
            "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1,
        }
    )


def rebalanced(shard_of: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map: slots move from the fullest to the emptiest shard while that evens them out."""
    edited = dict(shard_of)
    held = [0] * shards
    for slot, shard in edited.items():
        held[shard] += sizes.get(slot, 0)
    while True:
        full, empty = held.index(max(held)), held.index(min(held))
        gap = held[full] - held[empty]
        movable = [s for s, shard in edited.items() if shard == full and 0 < sizes.get(s, 0) < gap]
        if not movable:
            return edited
        slot = min(movable, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        edited[slot] = empty
        held[full] -= sizes[slot]
        held[empty] += sizes[slot]


def write_slot_map(spark: SparkSession, path: str, version: int, shard_of: dict[int, int]) -> None:
    """Append one version of the map to the table at `path`."""
    rows = [(version, slot, shard) for slot, shard in sorted(shard_of.items())]
    spark.createDataFrame(rows, "version int, virtual_slot int, shard int").coalesce(1).write.mode("append").parquet(path)


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of the map: virtual_slot, shard."""
    return spark.read.parquet(path).filter(F.col("version") == version).drop("version")


def shard_documents(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """Spread documents over shards of nearly equal bytes.

    Version 1 of the map at `map_path` deals slots out in turn; version 2 is
    version 1 rebalanced by the bytes of each slot.  Adds `virtual_slot`, `size`,
    `shard` (0 to shards - 1, by version 2) and `slot`, the record's place in its
    shard, gapless from 0.  Every row gets a place, repeated ones their own; an
    empty table gives no rows.  Only per-slot totals, `slots` rows at most, reach
    the driver or are broadcast.
    """
    spark = docs.sparkSession
    placed = with_slots(docs, slots=slots)
    totals = placed.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    first = {slot: slot % shards for slot in range(slots)}
    balanced = rebalanced(first, {t.virtual_slot: t.bytes for t in totals}, shards)
    write_slot_map(spark, map_path, 1, first)
    write_slot_map(spark, map_path, 2, balanced)
    # Where each slot begins in its shard; the table has one row for each slot.
    begins, filled = [], [0] * shards
    for t in sorted(totals, key=lambda t: t.virtual_slot):
        shard = balanced[t.virtual_slot]
        begins.append((t.virtual_slot, filled[shard]))
        filled[shard] += t.rows
    begins = spark.createDataFrame(begins, "virtual_slot int, slot_begin long")
    current = read_slot_map(spark, map_path, 2).join(begins, "virtual_slot")
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "size")
    return (
        placed.drop("shard", "slot", "slot_begin")
        .join(F.broadcast(current), "virtual_slot")
        .withColumn("slot", F.col("slot_begin") + F.row_number().over(in_slot) - 1)
        .drop("slot_begin")
    )


def run_sharding(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and place, for shards of nearly equal bytes."""
    docs = read_documents(spark, data_dir)
    docs = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    sharded = shard_documents(docs, shards, new_work_dir(spark, "slot-map"))
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
