"""Mergeable sketches for approximate answers at scale.

Distinct counts use the HyperLogLog sketch aggregate: a fixed-size state per
group (2^lg_k registers) that merges across tasks.  At small cardinalities
the sketch keeps a list of hashed values, so small groups come out exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14  # relative standard error about 0.8 %


def distinct_estimate(col: str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``col`` in a group."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))).cast("long")


def heavy_hitters(df: DataFrame, item: str, min_share: float, max_error: float) -> DataFrame:
    """Values of ``item`` that make up at least ``min_share`` of all rows, with an
    estimated ``count``.

    Each task keeps a frequent-items sketch of a fixed size, and the sketches are
    merged, so memory does not grow with the number of different values.  A count
    is never too low, and too high by ``max_error`` of all rows at most.  Values
    below ``min_share - max_error`` are never reported.
    """
    # The sketch errs by 3.5 / size of all rows at most.
    size, most = math.ceil(3.5 / max_error), math.ceil(1 / (min_share - max_error))
    found = df.agg(F.expr(f"approx_top_k(`{item}`, {most}, {max(size, most)})").alias("_top"), F.count(item).alias("_rows"))
    return found.select("_rows", F.inline("_top")).where(F.col("count") >= F.col("_rows") * min_share).select(
        F.col("item").alias(item), "count")
