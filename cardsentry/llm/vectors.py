"""Vector columns as whole numbers, for steps that must give the same result everywhere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest size of a scaled component: sums of squares then stay exact in 64 bits.
MOST = 1 << 26


def complete_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has only finite components; a null vector or component drops the row."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col(vector).isNotNull() & finite)


def common_length(rows: DataFrame, vector: str) -> int:
    """The length of all vectors, 0 for an empty table; a ValueError if they differ."""
    least, most = rows.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if least != most:
        raise ValueError(f"{vector} holds vectors of {least} to {most} components; compare one length at a time")
    return least or 0


def scaled(vectors: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component in double precision, one row for each vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(flat) and np.abs(flat).max() > MOST:
        raise ValueError(f"components over {MOST / scale:g} can't be compared exactly")
    return flat.astype(np.int64).reshape(len(vectors), len(flat) // max(len(vectors), 1))
