"""Reading text columns inside tasks: bounded blocks of texts and their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.session import new_work_dir, read_table

BLOCK_BYTES = 1 << 20

#: A-Z to a-z; every other byte stays, so UTF-8 stays valid.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `documents` table: doc_id, text and what else it has."""
    return read_table(spark, data_dir, "documents")


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about `block_bytes` each.

    A longer text makes a list of its own, so a task holds the Python objects
    of one block at a time however large the Arrow batch is.
    """
    if not len(texts):
        return
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // block_bytes)) + 1).tolist(), len(texts)]
    for begin, end in zip(cuts, cuts[1:]):
        yield texts.slice(begin, end - begin).to_pylist()


def lower_words(text: str) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z in lower case."""
    return text.encode().translate(LOWER_ASCII).split()


class WordHashes(dict):
    """64-bit hashes by word, the same in every process; forgets at `most` words."""

    def __init__(self, most: int = 300_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes | str) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once into the session's shared folder and read it from there.

    Later steps then scan the columns they need, and a lost executor reads the
    table again instead of computing it anew.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the largest bitmap of keys: 32 MB.
MOST_BITS = 1 << 28


def _key_bits(wanted: DataFrame, key: str) -> tuple[int, DataFrame]:
    """The size of a bitmap with a bit set for each whole number `key`, and its parts of 32,768 bits."""
    bits = min(MOST_BITS, 1 << max(15, (16 * wanted.count()).bit_length()))
    at = F.pmod(F.col(key), F.lit(bits)) + 1  # bitmap positions count from 1
    return bits, wanted.groupBy(F.bitmap_bucket_number(at).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("_bitmap")
    )


def key_bitmap(wanted: DataFrame, key: str) -> np.ndarray:
    """A bitmap of the keys, 32 MB at most, for use inside tasks: see `in_bitmap`."""
    bits, parts = _key_bits(wanted, key)
    bitmap = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in parts.collect():
        bitmap[row._part - 1] = np.frombuffer(row._bitmap, np.uint8)
    return bitmap.ravel()


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where an unsigned key is surely not among those of the bitmap."""
    at = keys & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def maybe_in(rows: DataFrame, wanted: DataFrame, key: str, name: str) -> DataFrame:
    """`rows` with a boolean column `name`: false where the whole number `key` is surely not in `wanted`.

    Only a bitmap of the wanted keys is broadcast.  Rows marked false then need
    no join, so their texts no shuffle.
    """
    bits, bitmap = _key_bits(wanted, key)
    at = F.pmod(F.col(key), F.lit(bits)) + 1
    place = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring("_bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1, F.lit(False))
    found = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(at) == F.col("_part"), "left")
    return found.withColumn(name, is_set).drop("_part", "_bitmap")
