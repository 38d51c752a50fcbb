"""Vectors as whole numbers, for results that don't depend on the order of floating-point sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 2**63 - 1


def finite_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null and holds neither nulls nor NaN nor infinities."""
    inside = lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))  # Spark takes NaN for larger than infinity
    return vectors.where(F.col(vector).isNotNull() & F.forall(vector, inside))


def width(vectors: DataFrame, vector: str) -> int:
    """Components of the longest vector."""
    return vectors.agg(F.max(F.size(vector))).first()[0] or 0


def whole_numbers(column: pa.Array | pa.ChunkedArray, scale: int, components: int, safe: float) -> np.ndarray:
    """Rows of floor(scale * x); shorter vectors end with zeros.

    Numbers of at most `safe` are int64. If any is larger, all are Python's integers, which have no limit.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    small = np.abs(values).max(initial=0) <= safe
    out = np.zeros((len(column), components), np.int64 if small else object)
    out[np.arange(components) < lengths[:, None]] = values.astype(np.int64) if small else [int(v) for v in values]
    return out


def as_long(value: Column) -> Column:
    """A decimal as a long, or the nearest long."""
    limit = F.lit(LARGEST).cast("decimal(38,0)")
    return F.least(F.greatest(value, -limit), limit).cast("long")
