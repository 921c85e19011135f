"""The zero-delay 5-minute signal job as a stream that loses late events.

Phase events are read under their schema, redelivered events dropped, and
counted per intersection in 5-minute tumbling windows with a watermark of
zero delay: an event whose window has already closed when it arrives is
dropped and only its number is reported.  Closed windows are appended as UTF-8
JSON lines (nulls kept) in hourly folders; the checkpoint makes a restart count
each event once.
"""

from __future__ import annotations

import logging
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from eventide.functions.signals import emergency_flag
from eventide.plans.inputs import raw
from eventide.plans.signals import SIGNAL_METRICS_NO_DELAY_JOB_SQL
from eventide.session import run_dir, small_state, write_once
from eventide.sources.replay import FolderFeed, stage_batches
from eventide.sources.sinks import read_hourly_json, write_stream_hourly_json
from eventide.sources.tables import SCHEMAS, read_stream
from eventide.streaming.arrivals import judge_batch, late_records, new_records, on_time_stream
from eventide.streaming.ordered import append_new

METRIC_SCHEMA = T.StructType([
    T.StructField("intersection_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("phases", T.LongType()),
    T.StructField("emergency_phases", T.LongType()),
])
WINDOW_SECONDS = 300
DISORDER_SECONDS = 600
END_INTERSECTION = "\u0000end-of-replay"


def _phase_counts(events: DataFrame, window: Column) -> DataFrame:
    """Phases per intersection and window of events without copies.  The state
    holds one row for each open window, however many events it has."""
    return (events.groupBy("intersection_id", window.alias("w"))
                  .agg(F.count(F.lit(1)).alias("phases"), F.sum(emergency_flag()).cast("long").alias("emergency_phases"))
                  .select("intersection_id", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "phases", "emergency_phases"))


def no_delay_stream(events: DataFrame) -> DataFrame:
    return _phase_counts(events.withWatermark("event_ts", "0 seconds"), F.window("event_ts", "5 minutes"))


def run_no_delay_job(spark: SparkSession, base_dir: str, batches: int = 8) -> tuple[DataFrame, int]:
    """Replays the events in arrival (seq) order in ``batches`` micro-batches,
    restarting between them.  Returns the exported windows and the number of
    events whose window had closed before they arrived."""
    root = run_dir(spark, "signal-no-delay")
    ev = raw(spark, base_dir, "phase_events")
    lo, hi, end = ev.agg(F.min("seq"), F.max("seq"), F.max("event_ts")).first()
    width = max(1, -(-((hi or 0) - (lo or 0) + 1) // batches))
    stage_batches(ev, F.floor((F.col("seq") - F.lit(lo or 0)) / width), f"{root}/staged")
    feed = FolderFeed(spark, f"{root}/staged", f"{root}/source", SCHEMAS["phase_events"].fieldNames())
    closes = F.window("event_ts", "5 minutes").end

    def count():
        on_time = on_time_stream(spark, "phase_events", f"{root}/arrivals")
        with small_state(spark):
            (write_stream_hourly_json(no_delay_stream(on_time), "window_start", f"{root}/metrics", f"{root}/checkpoint")
                .trigger(availableNow=True).start().awaitTermination())

    def judge(batch, number):
        fresh = new_records(batch, number, "event_id", WINDOW_SECONDS, f"{root}/arrivals")
        judge_batch(fresh, number, "seq", closes, 0, f"{root}/arrivals")

    def run_once():
        (read_stream(spark, f"{root}/source", "phase_events").writeStream.foreachBatch(judge)
            .option("checkpointLocation", f"{root}/arrivals/checkpoint").trigger(availableNow=True).start().awaitTermination())
        count()

    for k in range(batches if hi is not None else 0):
        feed.push(k)
        run_once()
    # Close the open windows with one far-future event of a marker intersection.
    feed.push_rows(spark.createDataFrame([(END_INTERSECTION, "", end, 1, (hi or 0) + 1)],
                                         SCHEMAS["phase_events"])
                   .withColumn("event_ts", F.col("event_ts") + F.expr("INTERVAL 1 DAY")))
    run_once()
    count()
    out = read_hourly_json(spark, f"{root}/metrics", METRIC_SCHEMA).drop("hour")
    dropped = late_records(spark, "phase_events", "event_id", f"{root}/arrivals")
    return out.where(F.col("intersection_id") != END_INTERSECTION), dropped


def signal_metrics_no_delay_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported windows of the live zero-delay job; logs how many events it dropped."""
    windows, dropped = run_no_delay_job(spark, base_dir)
    logging.getLogger(__name__).warning("%d phase events came after their window had closed", dropped)
    return windows


SIGNAL_METRICS_NO_DELAY_STREAM_SQL = SIGNAL_METRICS_NO_DELAY_JOB_SQL


# --- Sliding counts, running totals and rollups as three chained streams ---

SLIDING_SCHEMA = METRIC_SCHEMA
RUNNING_SCHEMA = METRIC_SCHEMA


class RunningTotals(StatefulProcessor):
    """Per intersection: earliest window start and phase sums so far."""

    def init(self, handle) -> None:
        self.totals = handle.getValueState("totals", "start timestamp, phases long, emergency long")

    def handleInputRows(self, key, rows, timerValues):
        out = pd.concat(list(rows), ignore_index=True).sort_values("window_end", kind="stable", ignore_index=True)
        out["window_start"] = out["window_start"].cummin()
        for name in ("phases", "emergency_phases"):
            out[name] = out[name].cumsum()
        if self.totals.exists():
            start, phases, emergency = self.totals.get()
            out["window_start"] = out["window_start"].clip(upper=pd.Timestamp(start))
            out["phases"] += phases
            out["emergency_phases"] += emergency
        last = out.iloc[-1]
        self.totals.update((last["window_start"], int(last["phases"]), int(last["emergency_phases"])))
        yield out[RUNNING_SCHEMA.fieldNames()]

    def close(self) -> None:
        pass


def sliding_stream(events: DataFrame) -> DataFrame:
    return _phase_counts(events.withWatermark("event_ts", f"{DISORDER_SECONDS} seconds"), F.window("event_ts", "5 minutes", "1 minute"))


def running_stream(sliding: DataFrame) -> DataFrame:
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (sliding.groupBy("intersection_id")
                   .transformWithStateInPandas(RunningTotals(), RUNNING_SCHEMA, "Append", "None"))


def rollup_stream(sliding: DataFrame) -> DataFrame:
    last = F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")
    return (sliding.withColumn("last_instant", last)
                   .withWatermark("last_instant", "1 minute")
                   .groupBy("intersection_id", F.window("last_instant", "15 minutes").alias("b"))
                   .agg(F.sum("phases").alias("phases"),
                        F.sum("emergency_phases").alias("emergency_phases"))
                   .select("intersection_id", F.col("b.start").alias("window_start"),
                           F.col("b.end").alias("window_end"), "phases", "emergency_phases"))


def signal_metrics_stream(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Sliding counts staged once and fanned out to running totals and rollups.

    Four queries: the first drops repeated deliveries; the sliding-window count (10 minutes of allowed disorder)
    appends closed windows to a parquet stage; a keyed-state query turns them
    into running totals; a watermarked 15-minute window rolls them up by
    their last instant.  The phase events are replayed in arrival order with
    restarts between micro-batches; two far-future marker events at the end
    close every real window.  Returns both outputs, told apart by ``output``.
    """
    root = run_dir(spark, "signal-metrics")
    ev = raw(spark, base_dir, "phase_events")
    lo, hi = ev.agg(F.min("seq"), F.max("seq")).first()
    width = max(1, -(-((hi or 0) - (lo or 0) + 1) // batches))
    stage_batches(ev, F.floor((F.col("seq") - F.lit(lo or 0)) / width), f"{root}/staged")
    feed = FolderFeed(spark, f"{root}/staged", f"{root}/source", SCHEMAS["phase_events"].fieldNames())

    def run(df, name, provider="HDFSBackedStateStoreProvider"):
        with small_state(spark, provider):
            append_new(df, f"{root}/{name}", f"{root}/ck_{name}")

    def keep_new(batch, number):
        path = f"{root}/events/{number}"
        fresh = new_records(batch, number, "event_id", DISORDER_SECONDS + WINDOW_SECONDS, f"{root}/arrivals")
        write_once(fresh, path).parquet(path)

    def step():
        (read_stream(spark, f"{root}/source", "phase_events").writeStream.foreachBatch(keep_new)
            .option("checkpointLocation", f"{root}/ck_events").trigger(availableNow=True).start().awaitTermination())
        events = spark.readStream.schema(SCHEMAS["phase_events"]).option("recursiveFileLookup", "true").parquet(f"{root}/events")
        run(sliding_stream(events), "sliding")
        run(rollup_stream(spark.readStream.schema(SLIDING_SCHEMA).parquet(f"{root}/sliding")), "rollup")
        run(running_stream(spark.readStream.schema(SLIDING_SCHEMA).parquet(f"{root}/sliding")), "running", "RocksDBStateStoreProvider")

    for k in range(batches):
        feed.push(k)
        step()
    end = ev.agg(F.max("event_ts")).first()[0]
    for days, n in ((1, 1), (2, 2)):
        feed.push_rows(spark.createDataFrame([(END_INTERSECTION, f"end{n}", end, 1, (hi or 0) + n)],
                                             SCHEMAS["phase_events"])
                       .withColumn("event_ts", F.col("event_ts") + F.expr(f"INTERVAL {days} DAYS")))
        step()
    step()
    cols = ["output", "intersection_id", "window_start", "window_end", "phases", "emergency_phases"]
    running = spark.read.schema(RUNNING_SCHEMA).parquet(f"{root}/running").withColumn(
        "output", F.lit("running"))
    rollup = spark.read.schema(METRIC_SCHEMA).parquet(f"{root}/rollup").withColumn(
        "output", F.lit("rollup"))
    both = running.select(*cols).unionByName(rollup.select(*cols))
    return both.where(F.col("intersection_id") != END_INTERSECTION)
