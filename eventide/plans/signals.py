"""Traffic-signal phase events: window metrics, ordering and cycle checks.

Every event counts as one phase change, and as an emergency when its phase is
0.  Sliding windows are 5 minutes long every minute, so each event is counted
in five of them; rollups and running totals of those results add overlapping
windows as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.signals import breaks_cycle, emergency_flag, out_of_range, phase_count
from eventide.functions.time import bucket_of, floor_time, millis_between, utc_day
from eventide.operators.sequential import (arrival_chunk, max_before, previous_row,
                                           running_aggregate, time_bucket_seconds)
from eventide.operators.windows import rollup_by_end, running_window_totals, window_sums
from eventide.plans.inputs import raw, records

KEY = "intersection_id"
MEASURES = ["phases", "emergency_phases"]
TUMBLING = "5 minutes"
SLIDE = "1 minute"
ROLLUP_SECONDS = 900
DISORDER_SECONDS = 600
GAP_LIMIT_SECONDS = 60
EVENT_COLUMNS = ["intersection_id", "event_id", "event_ts", "phase", "seq"]
VIOLATION_COLUMNS = ["intersection_id", "from_event_id", "to_event_id", "from_phase",
                     "to_phase", "event_ts"]


def _measures():
    return {"phases": phase_count(), "emergency_phases": emergency_flag()}


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    return records(spark, base_dir, "phase_events")


def scan_bucket_seconds(spark: SparkSession, base_dir: str) -> int:
    """Width of the time buckets the ordered scans of phase events use."""
    return time_bucket_seconds(raw(spark, base_dir, "phase_events"), "event_ts")


def phase_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event as a one-phase metric record with its emergency flag."""
    e = events(spark, base_dir)
    return e.select(KEY, "event_id", "event_ts", phase_count().alias("phases"),
                    emergency_flag().alias("emergency_phases"))


def tumbling_metrics(e: DataFrame) -> DataFrame:
    return window_sums(e, [KEY], "event_ts", TUMBLING, _measures())


def sliding_metrics(e: DataFrame) -> DataFrame:
    return window_sums(e, [KEY], "event_ts", TUMBLING, _measures(), slide=SLIDE)


def tumbling_phase_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phase and emergency counts per intersection and 5-minute tumbling window, all events."""
    return tumbling_metrics(events(spark, base_dir))


def sliding_phase_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phase and emergency counts per intersection in 5-minute windows every minute."""
    return sliding_metrics(events(spark, base_dir))


def window_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sliding results summed into 15-minute buckets by their last instant."""
    return rollup_by_end(sliding_metrics(events(spark, base_dir)), [KEY], ROLLUP_SECONDS, MEASURES)


def running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals over the sliding results (each event ends up counted five times)."""
    return running_window_totals(sliding_metrics(events(spark, base_dir)), [KEY], MEASURES,
                                 scan_bucket_seconds(spark, base_dir))


def true_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals over tumbling results, so each event counts once."""
    return running_window_totals(tumbling_metrics(events(spark, base_dir)), [KEY], MEASURES,
                                 scan_bucket_seconds(spark, base_dir))


def emergency_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per intersection and UTC day: phase changes, emergency phases and their share."""
    e = events(spark, base_dir)
    return (e.groupBy(KEY, utc_day("event_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("phases"),
                  F.sum(emergency_flag()).alias("emergency_phases"))
             .withColumn("share", F.col("emergency_phases") / F.col("phases")))


def one_per_instant(e: DataFrame) -> DataFrame:
    """Of events of one intersection at one instant, the latest arrival wins.

    Redelivered copies share their ``seq``, so this also drops them; no
    separate de-duplication is needed before it.
    """
    return (e.groupBy(KEY, "event_ts")
             .agg(F.max_by(F.struct(*[c for c in EVENT_COLUMNS if c not in (KEY, "event_ts")]),
                           "seq").alias("_e"))
             .select(KEY, F.col("_e.event_id").alias("event_id"), "event_ts",
                     F.col("_e.phase").alias("phase"), F.col("_e.seq").alias("seq")))


def event_time_reorder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events in event-time order per intersection, with their 1-based position.

    The position is a running count scanned per (intersection, day), so one
    busy intersection does not end up in a single task.
    """
    kept = one_per_instant(raw(spark, base_dir, "phase_events"))
    width = scan_bucket_seconds(spark, base_dir)
    ranked = running_aggregate(kept, [KEY], ["event_ts"], bucket_of("event_ts", width),
                               sums={"position": F.lit(1).cast("long")})
    return ranked.select(*EVENT_COLUMNS, F.col("position").cast("long"))


def _with_previous(kept: DataFrame, order: str, bucket) -> DataFrame:
    return previous_row(kept, [KEY], [order], bucket, ["event_id", "phase", "event_ts"])


def _in_time_order(spark, base_dir) -> DataFrame:
    """Each intersection's events in event-time order, the latest arrival per
    instant kept, with the previous kept event's id, phase and time.

    The per-instant choice combines copies on the map side before any
    shuffle.  The scan's per-hour summary (the hour's last kept event) is the
    same over the raw rows, so it is taken from them with a map-side combine
    instead of from the de-duplicated events a second time.
    """
    e = raw(spark, base_dir, "phase_events")
    width = time_bucket_seconds(e, "event_ts")
    return previous_row(one_per_instant(e), [KEY], ["event_ts", "seq"],
                        bucket_of("event_ts", width), ["event_id", "phase", "event_ts"],
                        summary_source=e)


def _violations(paired: DataFrame) -> DataFrame:
    bad = breaks_cycle(F.col("prev_phase"), F.col("phase"))
    return paired.where(bad).select(
        KEY, F.col("prev_event_id").alias("from_event_id"),
        F.col("event_id").alias("to_event_id"), F.col("prev_phase").alias("from_phase"),
        F.col("phase").alias("to_phase"), "event_ts")


def phase_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cycle-rule breaks between consecutive events in arrival (seq) order."""
    chunk = arrival_chunk(raw(spark, base_dir, "phase_events"), "seq")
    return _violations(_with_previous(events(spark, base_dir), "seq", chunk))


def signal_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cycle-rule breaks after putting each intersection's events in event-time order."""
    return _violations(_in_time_order(spark, base_dir))


def _consecutive(spark, base_dir):
    return _in_time_order(spark, base_dir).where(F.col("prev_event_id").isNotNull())


def phase_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time spent in each phase per intersection, from consecutive events."""
    pairs = _consecutive(spark, base_dir).withColumn(
        "_ms", millis_between("event_ts", "prev_event_ts").cast("long"))
    return (pairs.groupBy(KEY, F.col("prev_phase").alias("phase"))
                 .agg(F.count(F.lit(1)).alias("transitions"), F.sum("_ms").alias("total_ms"),
                      F.max("_ms").alias("max_ms"))
                 .withColumn("avg_ms", F.col("total_ms") / F.col("transitions"))
                 .select(KEY, "phase", "transitions", "total_ms", "avg_ms", "max_ms"))


def signal_gaps(spark: SparkSession, base_dir: str,
                limit_seconds: float = GAP_LIMIT_SECONDS) -> DataFrame:
    """Consecutive events of an intersection more than ``limit_seconds`` apart."""
    pairs = _consecutive(spark, base_dir).withColumn(
        "gap_ms", millis_between("event_ts", "prev_event_ts").cast("long"))
    return pairs.where(F.col("gap_ms") > int(limit_seconds * 1000)).select(
        KEY, F.col("prev_event_id").alias("from_event_id"),
        F.col("event_id").alias("to_event_id"), F.col("prev_event_ts").alias("from_ts"),
        F.col("event_ts").alias("to_ts"), "gap_ms")


def with_arrival_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events with ``watermark_ts``: the newest event time delivered before each."""
    chunk = arrival_chunk(raw(spark, base_dir, "phase_events"), "seq")
    return max_before(events(spark, base_dir), "seq", F.col("event_ts"), "watermark_ts",
                      chunk=chunk)


def _tumbling_start():
    return floor_time("event_ts", 300)


def late_data_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events a zero-delay 5-minute job loses: their window closed before they came."""
    e = with_arrival_watermark(spark, base_dir).withColumn("window_start", _tumbling_start())
    dropped = (F.unix_micros("window_start") + 300_000_000) <= F.unix_micros("watermark_ts")
    return e.where(dropped).select(*EVENT_COLUMNS, "window_start", "watermark_ts")


def signal_metrics_no_delay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-minute tumbling counts with zero allowed disorder (late events lost)."""
    e = with_arrival_watermark(spark, base_dir)
    end = F.unix_micros(_tumbling_start()) + 300_000_000
    kept = e.where(F.col("watermark_ts").isNull() | (end > F.unix_micros("watermark_ts")))
    return tumbling_metrics(kept.drop("watermark_ts"))


def signal_metrics(e_with_wm: DataFrame, disorder_seconds: float = DISORDER_SECONDS,
                   bucket_seconds: int = 3600) -> DataFrame:
    """Sliding counts as a stream with ``disorder_seconds`` of allowed lateness
    would produce them, then both published outputs: running totals and rollups."""
    minute = F.floor(F.unix_micros("event_ts") / 60_000_000).cast("long")
    starts = F.transform(F.sequence(F.lit(0), F.lit(4)), lambda k: minute - k)
    ex = e_with_wm.withColumn("_start_min", F.explode(starts))
    end_us = (F.col("_start_min") + 5) * 60_000_000
    ex = ex.where(F.col("watermark_ts").isNull() |
                  (end_us > F.unix_micros("watermark_ts") - int(disorder_seconds * 1e6)))
    sliding = (ex.groupBy(KEY, "_start_min")
                 .agg(F.count(F.lit(1)).alias("phases"),
                      F.sum(emergency_flag()).alias("emergency_phases"))
                 .select(KEY, F.timestamp_micros(F.col("_start_min") * 60_000_000).alias("window_start"),
                         F.timestamp_micros((F.col("_start_min") + 5) * 60_000_000).alias("window_end"),
                         *MEASURES))
    running = running_window_totals(sliding, [KEY], MEASURES, bucket_seconds).withColumn(
        "output", F.lit("running"))
    rollup = rollup_by_end(sliding, [KEY], ROLLUP_SECONDS, MEASURES).withColumn("output", F.lit("rollup"))
    cols = ["output", KEY, "window_start", "window_end", *MEASURES]
    return running.select(*cols).unionByName(rollup.select(*cols))


def signal_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals and 15-minute rollups of sliding counts with 10 minutes of allowed disorder."""
    return signal_metrics(with_arrival_watermark(spark, base_dir),
                          bucket_seconds=scan_bucket_seconds(spark, base_dir))


def phase_events_ingest_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events marked valid, or flagged with the reason they are not."""
    e = events(spark, base_dir)
    latest = (e.groupBy(KEY, "event_ts").agg(F.max("seq").alias("_max_seq")))
    j = e.join(latest, on=[KEY, "event_ts"], how="left")
    reason = (F.when(out_of_range(F.col("phase")), F.lit("phase_out_of_range"))
               .when(F.col("seq") < F.col("_max_seq"), F.lit("same_time_overwritten")))
    return j.select("event_id", KEY, "event_ts", "phase", "seq",
                    reason.isNull().alias("valid"), reason.alias("reason"))


# DuckDB statements stating what the queries above return.
_E = "e AS (SELECT * FROM phase_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)"
_K = _E + """, k AS (SELECT * FROM e QUALIFY row_number() OVER
         (PARTITION BY intersection_id, event_ts ORDER BY seq DESC) = 1)"""
_TS = "to_timestamp({x})"

PHASE_FLAGS_SQL = f"""WITH {_E}
SELECT intersection_id, event_id, event_ts, CAST(1 AS BIGINT) AS phases,
       CAST(CASE WHEN phase = 0 THEN 1 ELSE 0 END AS BIGINT) AS emergency_phases FROM e"""

TUMBLING_PHASE_METRICS_SQL = f"""WITH {_E}
SELECT intersection_id, to_timestamp(floor(epoch_ms(event_ts) / 300000) * 300) AS window_start,
       to_timestamp(floor(epoch_ms(event_ts) / 300000) * 300 + 300) AS window_end,
       count(*) AS phases, count(*) FILTER (WHERE phase = 0) AS emergency_phases
FROM e GROUP BY ALL"""

_SLIDING = _E + """, s AS (
  SELECT intersection_id, to_timestamp((floor(epoch_ms(event_ts) / 60000) - n) * 60) AS window_start,
         to_timestamp((floor(epoch_ms(event_ts) / 60000) - n) * 60 + 300) AS window_end,
         count(*) AS phases, count(*) FILTER (WHERE phase = 0) AS emergency_phases
  FROM e, range(5) AS r(n) GROUP BY ALL)"""

SLIDING_PHASE_METRICS_SQL = f"WITH {_SLIDING} SELECT * FROM s"

WINDOW_ROLLUP_SQL = f"""WITH {_SLIDING}
SELECT intersection_id,
       to_timestamp(floor((epoch_ms(window_end) - 1) / 900000) * 900) AS window_start,
       to_timestamp(floor((epoch_ms(window_end) - 1) / 900000) * 900 + 900) AS window_end,
       CAST(sum(phases) AS BIGINT) AS phases, CAST(sum(emergency_phases) AS BIGINT) AS emergency_phases
FROM s GROUP BY 1, 2, 3"""

_RUNNING = """
SELECT intersection_id,
  min(window_start) OVER w AS window_start, window_end,
  CAST(sum(phases) OVER w AS BIGINT) AS phases,
  CAST(sum(emergency_phases) OVER w AS BIGINT) AS emergency_phases
FROM s WINDOW w AS (PARTITION BY intersection_id ORDER BY window_end
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

RUNNING_TOTALS_SQL = f"WITH {_SLIDING}" + _RUNNING

TRUE_RUNNING_TOTALS_SQL = f"""WITH {_E}, s AS (
  SELECT intersection_id, to_timestamp(floor(epoch_ms(event_ts) / 300000) * 300) AS window_start,
         to_timestamp(floor(epoch_ms(event_ts) / 300000) * 300 + 300) AS window_end,
         count(*) AS phases, count(*) FILTER (WHERE phase = 0) AS emergency_phases
  FROM e GROUP BY ALL)""" + _RUNNING

EMERGENCY_SHARE_DAILY_SQL = f"""WITH {_E}
SELECT intersection_id, DATE '1970-01-01' + CAST(floor(epoch_ms(event_ts) / 86400000) AS INTEGER) AS day,
       count(*) AS phases, count(*) FILTER (WHERE phase = 0) AS emergency_phases,
       count(*) FILTER (WHERE phase = 0) / count(*) AS share
FROM e GROUP BY ALL"""

EVENT_TIME_REORDER_SQL = f"""WITH {_K}
SELECT intersection_id, event_id, event_ts, phase, seq,
       row_number() OVER (PARTITION BY intersection_id ORDER BY event_ts) AS position FROM k"""

_VIOL = """
SELECT intersection_id, prev_id AS from_event_id, event_id AS to_event_id, prev_phase AS from_phase,
       phase AS to_phase, event_ts
FROM p WHERE prev_phase IS NOT NULL AND (phase < 0 OR phase > 8 OR
  (prev_phase <> 0 AND phase <> 0 AND phase - (prev_phase % 8) > 1))"""

PHASE_VIOLATIONS_SQL = f"""WITH {_E}, p AS (
  SELECT *, lag(event_id) OVER w AS prev_id, lag(phase) OVER w AS prev_phase FROM e
  WINDOW w AS (PARTITION BY intersection_id ORDER BY seq))""" + _VIOL

SIGNAL_AUDIT_JOB_SQL = f"""WITH {_K}, p AS (
  SELECT *, lag(event_id) OVER w AS prev_id, lag(phase) OVER w AS prev_phase FROM k
  WINDOW w AS (PARTITION BY intersection_id ORDER BY event_ts))""" + _VIOL

_PAIRS = f"""WITH {_K}, p AS (
  SELECT *, lag(event_id) OVER w AS prev_id, lag(phase) OVER w AS prev_phase,
         lag(event_ts) OVER w AS prev_ts FROM k
  WINDOW w AS (PARTITION BY intersection_id ORDER BY event_ts))"""

PHASE_DURATIONS_SQL = _PAIRS + """
SELECT intersection_id, prev_phase AS phase, count(*) AS transitions,
       CAST(sum(epoch_ms(event_ts) - epoch_ms(prev_ts)) AS BIGINT) AS total_ms,
       sum(epoch_ms(event_ts) - epoch_ms(prev_ts)) / count(*) AS avg_ms,
       max(epoch_ms(event_ts) - epoch_ms(prev_ts)) AS max_ms
FROM p WHERE prev_id IS NOT NULL GROUP BY 1, 2"""

SIGNAL_GAPS_SQL = _PAIRS + """
SELECT intersection_id, prev_id AS from_event_id, event_id AS to_event_id, prev_ts AS from_ts,
       event_ts AS to_ts, epoch_ms(event_ts) - epoch_ms(prev_ts) AS gap_ms
FROM p WHERE prev_id IS NOT NULL AND epoch_ms(event_ts) - epoch_ms(prev_ts) > 60000"""

_WM = f"""WITH {_E}, m AS (
  SELECT *, max(event_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS watermark_ts,
         to_timestamp(floor(epoch_ms(event_ts) / 300000) * 300) AS window_start FROM e)"""

LATE_DATA_DROP_SQL = _WM + """
SELECT intersection_id, event_id, event_ts, phase, seq, window_start, watermark_ts
FROM m WHERE window_start + INTERVAL 5 MINUTE <= watermark_ts"""

SIGNAL_METRICS_NO_DELAY_JOB_SQL = _WM + """
SELECT intersection_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS phases, count(*) FILTER (WHERE phase = 0) AS emergency_phases
FROM m WHERE watermark_ts IS NULL OR window_start + INTERVAL 5 MINUTE > watermark_ts
GROUP BY ALL"""

SIGNAL_METRICS_JOB_SQL = f"""WITH {_E}, m AS (
  SELECT *, max(event_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM e),
x AS (SELECT m.*, floor(epoch_ms(event_ts) / 60000) - n AS sm FROM m, range(5) AS r(n)),
s AS (
  SELECT intersection_id, to_timestamp(sm * 60) AS window_start, to_timestamp(sm * 60 + 300) AS window_end,
         count(*) AS phases, count(*) FILTER (WHERE phase = 0) AS emergency_phases
  FROM x WHERE wm IS NULL OR to_timestamp(sm * 60 + 300) > wm - INTERVAL 10 MINUTE GROUP BY ALL)
SELECT 'running' AS output, * FROM ({_RUNNING})
UNION ALL
SELECT 'rollup', intersection_id,
       to_timestamp(floor((epoch_ms(window_end) - 1) / 900000) * 900),
       to_timestamp(floor((epoch_ms(window_end) - 1) / 900000) * 900 + 900),
       CAST(sum(phases) AS BIGINT), CAST(sum(emergency_phases) AS BIGINT)
FROM s GROUP BY 1, 2, 3, 4"""

PHASE_EVENTS_INGEST_VALIDATE_SQL = f"""WITH {_E}, r AS (
  SELECT e.*, CASE WHEN phase < 0 OR phase > 8 THEN 'phase_out_of_range'
                   WHEN seq < max(seq) OVER (PARTITION BY intersection_id, event_ts)
                   THEN 'same_time_overwritten' END AS reason FROM e)
SELECT event_id, intersection_id, event_ts, phase, seq, reason IS NULL AS valid, reason FROM r"""
