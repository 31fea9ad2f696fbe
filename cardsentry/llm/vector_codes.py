"""Short codes for vectors: each part is replaced by the number of its nearest codebook entry.

The space of a part is laid out in a grid.  For each cell that occurs, the
entries that can be nearest to some point of the cell are kept: all but those
whose least distance to the cell exceeds another's greatest.  Only these are
compared with the parts in the cell.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.texts import written
from cardsentry.llm.vectors import common_length, complete_vectors, scaled
from cardsentry.session import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

#: Cells remembered for each part before they are forgotten.
MOST_CELLS = 100_000


class NearestEntry:
    """Exact nearest entries of one part's codebook, by remembered grid cells."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        spread = int(entries.std(axis=0).mean()) if entries.size else 0
        self.shift = max(spread.bit_length(), 1)  # a cell is about as wide as the entries are spread
        self.cells: dict[bytes, np.ndarray] = {}

    def _possible(self, cells: np.ndarray) -> np.ndarray:
        """For each cell the entries that may be nearest somewhere in it."""
        low = (cells << self.shift)[:, None]
        high = low + (1 << self.shift) - 1
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        greatest = (np.maximum(np.abs(high - self.entries), np.abs(self.entries - low)) ** 2).sum(axis=2)
        return least <= greatest.min(axis=1)[:, None]

    def _candidates(self, parts: np.ndarray) -> np.ndarray:
        cells = np.ascontiguousarray(parts >> self.shift)
        names = cells.view([("", cells.dtype)] * cells.shape[1]).ravel()
        _, first, cell = np.unique(names, return_index=True, return_inverse=True)
        keys = [c.tobytes() for c in cells[first]]
        if len(self.cells) > MOST_CELLS:
            self.cells.clear()
        new = [i for i, key in enumerate(keys) if key not in self.cells]
        for i, possible in zip(new, self._possible(cells[first[new]])):
            self.cells[keys[i]] = possible
        return np.stack([self.cells[key] for key in keys])[cell]

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, ties to the first, and its squared distance."""
        if not parts.shape[1]:
            return np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        nearest = np.zeros(len(parts), np.int64)
        error = np.full(len(parts), np.iinfo(np.int64).max)
        for entry, candidate in enumerate(self._candidates(parts).T):
            rows = np.flatnonzero(candidate)
            away = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = away < error[rows]
            nearest[rows[nearer]], error[rows[nearer]] = entry, away[nearer]
        return nearest, error


def _parts(vectors: pa.Array, books: np.ndarray) -> np.ndarray:
    """Vectors as (part, row, component)."""
    values = scaled(vectors, SCALE)
    return values.reshape(len(values), len(books), -1).transpose(1, 0, 2)


def _sum_parts(books: np.ndarray):
    """A task's sums of the parts nearest to each entry, one row for each component."""

    def sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(book) for book in books]
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for part, values in enumerate(_parts(batch["vector"], books)):
                entry, _ = nearest[part](values)
                np.add.at(sums[part], entry, values)
                counts[part] += np.bincount(entry, minlength=books.shape[1])
        part, entry, place = np.nonzero(np.broadcast_to(counts[:, :, None], sums.shape))
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(a.astype(np.int32)) for a in (part, entry, place)), pa.array(sums[part, entry, place]), pa.array(counts[part, entry])],
            ["part", "entry", "place", "total", "n"],
        )

    return sum_parts


def _encode(books: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(book) for book in books]
        for batch in batches:
            found = [nearest[part](values) for part, values in enumerate(_parts(batch["vector"], books))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([c.tobytes().hex() for c in codes]), pa.array(sum(e for _, e in found))],
                ["vec_id", "label", "code", "error"],
            )

    return encode


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as whole numbers (part, entry, component), from all rows (vec_id, vector).

    They start as the parts of the rows with the smallest vec_ids, null ids
    last, ties by vector.  In each round an entry becomes the mean, rounded
    down, of the parts nearest to it.  Fewer rows than entries give fewer.
    Only sums for each entry reach the driver.
    """
    length = common_length(vectors, "vector")
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    first = vectors.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toArrow()
    books = scaled(first["vector"], SCALE).reshape(first.num_rows, parts, length // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds if books.size else 0):
        sums = vectors.select("vector").mapInArrow(_sum_parts(books), "part int, entry int, place int, total long, n long")
        exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]  # totals may pass 64 bits
        for row in sums.groupBy("part", "entry", "place").agg(*exact).collect():
            books[row.part, row.entry, row.place] = int(row.total) // int(row.n)
    return books


def compress_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every row with a complete vector.

    `rows` has vec_id, label and the vector column.  Components become
    floor(4096 * x).  `code` has two hex digits for each part, `error` is the
    squared distance to the entries, `label_error` its sum over the rows with an
    equal label, nulls together.  Rows whose vector is null or has a null or
    non-finite component are left out; vectors of several lengths, or of one
    that has no 8 equal parts, are an error.  Repeated rows count each time.
    """
    vectors = written(complete_vectors(rows, vector).select("vec_id", "label", F.col(vector).alias("vector")), "code-vectors")
    books = learn_codebooks(vectors)
    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"
    encoded = written(vectors.mapInArrow(_encode(books), schema), "vector-codes")
    totals = written(encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "code-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return encoded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def run_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))
