"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that are not null and hold neither null nor non-finite entries."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(F.forall(F.col(vector), finite), F.lit(False))


def widest(df: DataFrame, vector: str) -> int:
    """Entries of the longest vector (0 for an empty table)."""
    return df.agg(F.max(F.size(vector))).first()[0] or 0


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out
