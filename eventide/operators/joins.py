"""Temporal joins: as-of lookups and bounded interval joins.

Neither join ever compares all pairs of a key.  Both add a time bucket to the
equi-join key, so the work of one key (one stock, one vehicle) is spread over
as many tasks as it has buckets, and AQE can split what is still skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import MICROS

_LEFT, _RIGHT = "_left_row", "_right_row"


def asof_within(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str,
                right_ts: str, right_tiebreak: str, right_cols: dict[str, str],
                tolerance_seconds: float, inclusive: bool = False,
                bucket_seconds: float = 900, matched_ts: str | None = None,
                distinct_inputs: bool = False) -> DataFrame:
    """Gives every left row the newest right row of its key within a lookback.

    The match is the right row with the greatest ``(right_ts, right_tiebreak)``
    among those with ``left_ts - tolerance <= right_ts < left_ts`` (``<=`` when
    ``inclusive``).  Left rows without one keep null right columns.

    Plan: one tagged union of both sides, shuffled on (key, time bucket), and a
    running ``last(..., ignorenulls)`` in time order.  A right row is copied to
    the following bucket when it lies within ``tolerance`` of that bucket's
    start, so every candidate of a left row is in the left row's bucket.  At
    most two copies of a right row exist; no pair of rows is ever enumerated.

    With ``distinct_inputs``, exact repeats on either side are dropped first,
    by an aggregate that combines copies on the map side, so even a record
    delivered a great many times costs one row per map task before any
    shuffle on its key.
    """
    if distinct_inputs:
        left, right = left.distinct(), right.distinct()
    width = int(max(bucket_seconds, tolerance_seconds) * MICROS["s"])
    tol = int(tolerance_seconds * MICROS["s"])
    left_tag, right_tag = (1, 0) if inclusive else (0, 1)

    left_type = T.StructType([f for f in left.schema.fields])
    right_fields = [T.StructField("_ts", T.TimestampType())] + [
        T.StructField(out, right.schema[src].dataType) for out, src in right_cols.items()]
    right_type = T.StructType(right_fields)

    lts = F.unix_micros(F.col(left_ts))
    lhs = left.select(
        *[F.col(k) for k in keys],
        F.floor(lts / width).cast("long").alias("_b"),
        F.col(left_ts).alias("_t"),
        F.lit(left_tag).alias("_tag"),
        F.lit(None).cast(right.schema[right_tiebreak].dataType).alias("_tie"),
        F.struct(*[F.col(c) for c in left.columns]).alias(_LEFT),
        F.lit(None).cast(right_type).alias(_RIGHT),
    )
    rts = F.unix_micros(F.col(right_ts))
    rb = F.floor(rts / width).cast("long")
    copies = F.when(rts >= (rb + 1) * width - tol, F.array(rb, rb + 1)).otherwise(F.array(rb))
    rhs = right.select(
        *[F.col(k) for k in keys],
        F.explode(copies).alias("_b"),
        F.col(right_ts).alias("_t"),
        F.lit(right_tag).alias("_tag"),
        F.col(right_tiebreak).alias("_tie"),
        F.lit(None).cast(left_type).alias(_LEFT),
        F.struct(F.col(right_ts).alias("_ts"),
                 *[F.col(src).alias(out) for out, src in right_cols.items()]).alias(_RIGHT),
    )
    w = (Window.partitionBy(*keys, "_b").orderBy("_t", "_tag", "_tie")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = lhs.unionByName(rhs).withColumn(
        "_m", F.last(_RIGHT, ignorenulls=True).over(w))
    hit = F.col("_m").isNotNull() & (
        F.unix_micros(F.col("_m._ts")) >= F.unix_micros(F.col("_t")) - tol)
    out = scanned.where(F.col("_tag") == left_tag).select(
        F.col(_LEFT + ".*"),
        *[F.when(hit, F.col("_m." + out)).alias(out) for out in right_cols],
        *([F.when(hit, F.col("_m._ts")).alias(matched_ts)] if matched_ts else []),
    )
    return out


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str,
                  right_ts: str, lower_seconds: float, upper_seconds: float,
                  bucket_seconds: float = 60, distinct_inputs: bool = False) -> DataFrame:
    """Inner join of rows with equal keys and
    ``left_ts + lower <= right_ts <= left_ts + upper`` (both bounds inclusive).

    The right side is keyed by its time bucket; a left row is sent to every
    bucket its range touches (two at most when the bucket is wider than the
    range), so each matching pair meets in exactly one bucket.

    With ``distinct_inputs``, exact repeats on either side are dropped first
    by an aggregate that combines copies on the map side.
    """
    if distinct_inputs:
        left, right = left.distinct(), right.distinct()
    width = int(max(bucket_seconds, upper_seconds - lower_seconds) * MICROS["s"])
    lo = int(lower_seconds * MICROS["s"])
    hi = int(upper_seconds * MICROS["s"])
    lt = F.unix_micros(F.col(left_ts))
    l_b = left.withColumn(
        "_b", F.explode(F.sequence(F.floor((lt + lo) / width).cast("long"),
                                   F.floor((lt + hi) / width).cast("long"))))
    r_b = right.withColumn("_b", F.floor(F.unix_micros(F.col(right_ts)) / width).cast("long"))
    l_al, r_al = l_b.alias("l"), r_b.alias("r")
    cond = [F.col("l._b") == F.col("r._b")]
    cond += [F.col("l." + k) == F.col("r." + k) for k in keys]
    rt = F.unix_micros(F.col("r." + right_ts))
    lt2 = F.unix_micros(F.col("l." + left_ts))
    cond += [rt >= lt2 + lo, rt <= lt2 + hi]
    return l_al.join(r_al, on=cond, how="inner")


def broadcast_if_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Marks ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count is taken first, so the broadcast side has a proven bound; beyond
    it the join stays a shuffled sort-merge join.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(df) if small else df), small


def validity_intervals(entries: DataFrame, keys: list[str], ts: str, tiebreak: str,
                       value_cols: list[str]) -> DataFrame:
    """Turns timestamped entries of a slowly changing dimension into
    ``[valid_from, valid_to)`` intervals per key.

    An entry is in force from its time until the next entry of its key (the
    greatest ``(ts, tiebreak)`` wins at equal times, so superseded entries get
    an empty interval and are dropped); the last one never expires
    (``valid_to`` null).  One task per key sorts that key's entries, which is
    fine for dimensions whose size follows the period length (rate lists,
    reference data), not the fact volume.
    """
    w = Window.partitionBy(*keys).orderBy(ts, tiebreak)
    return (entries.select(*keys, ts, tiebreak, *value_cols)
                   .withColumn("valid_to", F.lead(ts).over(w))
                   .withColumnRenamed(ts, "valid_from")
                   .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))


def intervals_by_bucket(intervals: DataFrame, horizon: Column, bucket_seconds: float) -> DataFrame:
    """One row per interval and time bucket it overlaps (adds ``_b``).

    Open intervals are cut at ``horizon`` (the newest interval's start), so the
    result is bounded by (number of buckets in the period) x (keys) plus the
    number of intervals.
    """
    width = int(bucket_seconds * MICROS["s"])
    first = F.floor(F.unix_micros("valid_from") / width).cast("long")
    last_us = F.coalesce(F.unix_micros("valid_to") - 1, F.unix_micros(horizon))
    last = F.floor(last_us / width).cast("long")
    buckets = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<long>"))
    return intervals.withColumn("_b", F.explode(buckets))


def asof_dimension(facts: DataFrame, intervals: DataFrame, keys: list[str], fact_ts: Column,
                   value_cols: list[str], bucket_seconds: float = 60,
                   broadcast_rows: int = 2_000_000) -> DataFrame:
    """Left-joins each fact to the interval of its key in force at ``fact_ts``
    (``valid_from <= t < valid_to``).

    Facts and intervals meet on (key, time bucket); each fact sees only the
    few intervals of its bucket.  The bucketed intervals are broadcast when a
    count proves them small enough, else both sides are shuffled.  Facts later
    than the newest interval's start meet the open intervals in its bucket, so
    a time far in the future adds no buckets.  With no
    ``keys``, a fact matches one interval per dimension key in force.
    """
    width = int(bucket_seconds * MICROS["s"])
    horizon = intervals.select(F.max("valid_from")).scalar()
    dim = intervals_by_bucket(intervals, horizon, bucket_seconds).select(
        *[F.col(k).alias("_d_" + k) for k in keys], "_b", "valid_from", "valid_to",
        *[F.col(c).alias("_d_" + c) if c in keys else F.col(c) for c in value_cols])
    dim, _ = broadcast_if_small(dim, broadcast_rows)
    f = facts.withColumn("_t", fact_ts).withColumn(
        "_fb", F.when(F.col("_t").isNotNull(), F.floor(F.least(
            F.unix_micros("_t"), F.unix_micros(horizon)) / width).cast("long")))
    cond = [F.col("_fb") == F.col("_b")]
    cond += [F.col(k) == F.col("_d_" + k) for k in keys]
    cond += [F.col("valid_from") <= F.col("_t"),
             F.col("valid_to").isNull() | (F.col("_t") < F.col("valid_to"))]
    joined = f.join(dim, on=cond, how="left")
    return joined.drop("_fb", "_b", *["_d_" + k for k in keys])
