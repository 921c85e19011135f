"""Event-time window aggregation: tumbling, sliding, rollups, running totals.

Windows are epoch-aligned and half-open; empty windows produce no row.  All of
them are ``groupBy(key, window(...))`` so the aggregate is partial on the map
side and shuffles only one row per (key, window, map task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import floor_time
from eventide.operators.sequential import running_aggregate


def _window(ts: str, length: str, slide: str | None) -> Column:
    return F.window(ts, length, slide) if slide else F.window(ts, length)


def window_sums(df: DataFrame, keys: list[str], ts: str, length: str,
                measures: dict[str, Column], slide: str | None = None) -> DataFrame:
    """Sum each measure per key and window; adds ``window_start``/``window_end``."""
    return (df.groupBy(*keys, _window(ts, length, slide).alias("w"))
              .agg(*[F.sum(expr).cast("long").alias(name) for name, expr in measures.items()])
              .select(*keys, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), *measures.keys()))


def rollup_by_end(results: DataFrame, keys: list[str], length_seconds: int,
                  measures: list[str]) -> DataFrame:
    """Re-window window results into tumbling buckets by their last instant.

    A result belongs to the bucket holding ``window_end - 1 ms``; overlapping
    input windows are added as they are.
    """
    last_instant = F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")
    start = floor_time(last_instant, length_seconds)
    return (results.withColumn("_bucket_start", start)
            .groupBy(*keys, "_bucket_start")
            .agg(*[F.sum(m).cast("long").alias(m) for m in measures])
            .select(*keys, F.col("_bucket_start").alias("window_start"),
                    (F.col("_bucket_start") + F.expr(f"INTERVAL {length_seconds} SECONDS"))
                    .alias("window_end"), *measures))


def running_window_totals(results: DataFrame, keys: list[str], measures: list[str],
                          bucket_seconds: int = 86_400) -> DataFrame:
    """For each window result, the key's totals so far in ``window_end`` order:
    earliest start, this end, and measure sums over windows ending no later.

    Each (key, window_end) must be unique.  Keys are scanned in pieces of
    ``bucket_seconds`` (size it with ``time_bucket_seconds``), so a key with
    most of the windows is still spread over tasks.
    """
    out = running_aggregate(
        results, keys, ["window_end"], floor_time("window_end", bucket_seconds),
        sums={"_run_" + m: F.col(m) for m in measures},
        mins={"_run_start": F.col("window_start")},
    )
    return out.select(*keys, F.col("_run_start").alias("window_start"), "window_end",
                      *[F.col("_run_" + m).cast("long").alias(m) for m in measures])
