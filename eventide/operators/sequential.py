"""Ordered scans that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sorts every row of a key in one
task.  The operators here cut each key's sequence into buckets (of time or of
arrival offset), scan every bucket in its own task, and fix up each bucket
from a small per-bucket summary of the buckets before it.  The summary has one
row per (key, bucket), so its size follows the length of the period, not the
number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"

# Session settings that size the pieces of the ordered scans.
ROWS_PER_BUCKET_CONF = "eventide.scan.rowsPerBucket"
ROWS_PER_CHUNK_CONF = "eventide.scan.rowsPerChunk"


def _setting(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value else default


def _cols(names):
    return [F.col(n) if isinstance(n, str) else n for n in names]


def previous_row(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                 carry: list[str], prefix: str = "prev_",
                 summary_source: DataFrame | None = None) -> DataFrame:
    """Adds ``prefix + c`` for every ``c`` in ``carry``: the value of the row
    just before this one within its key, in ``order`` (null for a key's first row).

    ``bucket`` must not decrease along ``order`` (e.g. the hour of an event
    time, or an arrival offset divided by a chunk size).  The last row of each
    non-empty bucket is handed to the next non-empty bucket of its key as an
    extra leading row, so one partitioned scan answers every row.

    ``summary_source`` may name cheaper rows with the same last row per (key,
    bucket) as ``df`` (for instance the raw rows ``df`` was de-duplicated
    from); the summary is then taken from it with a map-side combine.
    """
    b = df.withColumn(_BUCKET, bucket)
    src = b if summary_source is None else summary_source.withColumn(_BUCKET, bucket)
    packed = F.struct(*[F.col(c) for c in carry])
    last = src.groupBy(*keys, _BUCKET).agg(
        F.max_by(packed, F.struct(*_cols(order))).alias("_p"))
    handoff = (last.withColumn("_p", F.lag("_p").over(Window.partitionBy(*keys).orderBy(_BUCKET)))
                   .where(F.col("_p").isNotNull())
                   .withColumn("_k", F.lit(0)))
    rows = b.withColumn("_p", packed).withColumn("_k", F.lit(1))
    scan = Window.partitionBy(*keys, _BUCKET).orderBy("_k", *_cols(order))
    out = (rows.unionByName(handoff, allowMissingColumns=True)
               .withColumn("_prev", F.lag("_p").over(scan))
               .where(F.col("_k") == 1))
    for c in carry:
        out = out.withColumn(prefix + c, F.col("_prev." + c))
    return out.drop("_p", "_k", "_prev", _BUCKET)


def running_aggregate(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                      sums: dict[str, Column] | None = None,
                      mins: dict[str, Column] | None = None,
                      maxs: dict[str, Column] | None = None,
                      include_current: bool = True) -> DataFrame:
    """Running sums / minima / maxima per key in ``order``.

    Each output column aggregates the rows of the key up to this row (or up to
    the row before it when ``include_current`` is false).  Ties in ``order``
    must not occur.  ``bucket`` must not decrease along ``order``.

    Every bucket gets one extra leading row holding the aggregates of all
    earlier buckets of its key (from a per-bucket summary), so a single scan
    partitioned by (key, bucket) yields the running values.
    """
    sums, mins, maxs = sums or {}, mins or {}, maxs or {}
    specs = ([(n, e, F.sum) for n, e in sums.items()] + [(n, e, F.min) for n, e in mins.items()]
             + [(n, e, F.max) for n, e in maxs.items()])
    b = df.withColumn(_BUCKET, bucket)
    for n, e, _ in specs:
        b = b.withColumn("_v_" + n, e)
    totals = b.groupBy(*keys, _BUCKET).agg(*[agg("_v_" + n).alias("_v_" + n)
                                            for n, _, agg in specs])
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(
        *keys, _BUCKET, F.count(F.lit(1)).over(before).alias("_n"),
        *[agg("_v_" + n).over(before).alias("_v_" + n) for n, _, agg in specs])
    carry = earlier.where(F.col("_n") > 0).drop("_n").withColumn("_k", F.lit(0))
    rows = b.withColumn("_k", F.lit(1))
    end = 0 if include_current else -1
    scan = (Window.partitionBy(*keys, _BUCKET).orderBy("_k", *_cols(order))
            .rowsBetween(Window.unboundedPreceding, end))
    out = rows.unionByName(carry, allowMissingColumns=True)
    for n, _, agg in specs:
        out = out.withColumn(n, agg("_v_" + n).over(scan))
    if sums:
        out = out.fillna(0, subset=list(sums))
    return out.where(F.col("_k") == 1).drop("_k", _BUCKET, *["_v_" + n for n, _, _ in specs])


def time_bucket_seconds(df: DataFrame, ts: str, rows_per_bucket: int | None = None,
                        hot_share: float = 1 / 3, min_seconds: int = 1,
                        max_seconds: int = 86_400) -> int:
    """A time-bucket width for ordered scans, sized from the data.

    Chosen so that a key holding ``hot_share`` of all rows, spread evenly over
    the period, has about ``rows_per_bucket`` rows per bucket.  Reads the time
    range and the row count of ``df`` once (pass the raw table, not a derived
    frame, so nothing is computed twice).  ``rows_per_bucket`` defaults to the
    session setting ``eventide.scan.rowsPerBucket`` or 2,000,000.
    """
    if rows_per_bucket is None:
        rows_per_bucket = _setting(df, ROWS_PER_BUCKET_CONF, 2_000_000)
    lo, hi, n = df.agg(F.min(ts), F.max(ts), F.count(F.lit(1))).first()
    if not n or lo is None:
        return max_seconds
    span = (hi - lo).total_seconds() + 1
    width = span * rows_per_bucket / max(n * hot_share, 1.0)
    return int(min(max_seconds, max(min_seconds, width)))


def arrival_chunk(df: DataFrame, order_col: str, rows_per_chunk: int | None = None) -> Column:
    """A chunk number over an arrival offset so that chunks hold about
    ``rows_per_chunk`` rows (default: the session setting
    ``eventide.scan.rowsPerChunk`` or 1,000,000).  Reads the offset's range and
    the row count once."""
    if rows_per_chunk is None:
        rows_per_chunk = _setting(df, ROWS_PER_CHUNK_CONF, 1_000_000)
    lo, hi, n = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
    if lo is None:
        return F.lit(0).cast("long")
    chunks = max(1, math.ceil(n / rows_per_chunk))
    width = max(1, math.ceil((hi - lo + 1) / chunks))
    return F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("long")


def max_before(df: DataFrame, order_col: str, value: Column, out_col: str,
               keys: list[str] | None = None, chunk: Column | None = None,
               rows_per_chunk: int | None = None) -> DataFrame:
    """``out_col`` = greatest ``value`` over the rows that come strictly before
    this one in ``order_col`` (within ``keys`` if given); null for the first.

    This is an event-time watermark as a stream would see it: the largest event
    time delivered before a record.  ``order_col`` must be unique (within keys).
    ``chunk`` cuts the order into pieces scanned in parallel; by default it is
    derived from ``df`` itself (pass one computed on a cheaper source table to
    avoid evaluating ``df`` twice).
    """
    if chunk is None:
        chunk = arrival_chunk(df, order_col, rows_per_chunk)
    return running_aggregate(df, keys or [], [order_col], chunk,
                             maxs={out_col: value}, include_current=False)

