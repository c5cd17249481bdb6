"""Small helpers for tables of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector has components, none of them null, NaN or infinite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~broken


def matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as one array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def pick_pivots(vectors: DataFrame, count: int, draw: int = 0) -> np.ndarray:
    """``count`` vectors at most, picked by hash, so reruns pick the same; each ``draw`` picks others."""
    rows = vectors.select("vector").orderBy(F.xxhash64("vector", F.lit("pivot"), *[F.lit(draw)] * (draw > 0)), "vector").limit(count).collect()
    return np.array([list(row[0]) for row in rows], dtype=np.float64)
