"""A live validator of signal phase changes.

Phase events arrive as a stream; a ``transformWithStateInPandas`` processor
keyed by intersection keeps the last event seen (a value state) and checks
each arriving event against it, in arrival (``seq``) order within a
micro-batch.  Every event becomes the new "previous" one, violation or not.
No event is dropped for lateness, and the state in the checkpoint carries
the comparison across micro-batches and restarts.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from eventide.functions.signals import CYCLE_LENGTH, EMERGENCY_PHASE
from eventide.operators.sequential import arrival_chunk
from eventide.plans.inputs import raw
from eventide.plans.signals import PHASE_VIOLATIONS_SQL
from eventide.session import keep_state_in_rocksdb, run_dir
from eventide.sources.replay import BATCH, FolderFeed, stage_batches
from eventide.sources.tables import SCHEMAS, read_stream

VIOLATION_SCHEMA = T.StructType([
    T.StructField("intersection_id", T.StringType()),
    T.StructField("from_event_id", T.StringType()),
    T.StructField("to_event_id", T.StringType()),
    T.StructField("from_phase", T.IntegerType()),
    T.StructField("to_phase", T.IntegerType()),
    T.StructField("event_ts", T.TimestampType()),
])


def _java_rem(a: int, b: int) -> int:
    """Remainder with the sign of the dividend (as in the batch rule)."""
    r = abs(a) % b
    return -r if a < 0 else r


def breaks_cycle(prev: int, cur: int) -> bool:
    if cur < 0 or cur > CYCLE_LENGTH:
        return True
    return (prev != EMERGENCY_PHASE and cur != EMERGENCY_PHASE
            and cur - _java_rem(prev, CYCLE_LENGTH) > 1)


class LastPhase(StatefulProcessor):
    """Per intersection: the last event seen, to compare the next one with."""

    def init(self, handle) -> None:
        self.last = handle.getValueState("last", "event_id string, phase int, seq long")

    def handleInputRows(self, key, rows, timerValues):
        events = (pd.concat(list(rows), ignore_index=True)
                    .drop_duplicates("event_id").sort_values("seq", kind="stable"))
        prev = self.last.get() if self.last.exists() else None
        out = []
        for r in events.itertuples(index=False):
            if prev is not None and int(r.seq) <= int(prev[2]):
                continue    # a redelivery of an event already checked
            if prev is not None and breaks_cycle(int(prev[1]), int(r.phase)):
                out.append((r.intersection_id, prev[0], r.event_id, int(prev[1]), int(r.phase),
                            r.event_ts))
            prev = (r.event_id, int(r.phase), int(r.seq))
        if prev is not None:
            self.last.update(prev)
        yield pd.DataFrame(out, columns=VIOLATION_SCHEMA.fieldNames())

    def close(self) -> None:
        pass


def violation_stream(events: DataFrame) -> DataFrame:
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (events.groupBy("intersection_id")
                  .transformWithStateInPandas(LastPhase(), VIOLATION_SCHEMA, "Append", "None"))


def live_phase_violations(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Replays phase events in arrival order through the live validator."""
    keep_state_in_rocksdb(spark)
    root = run_dir(spark, "phase-validator")
    ev = raw(spark, base_dir, "phase_events")
    stage_batches(ev, arrival_chunk(ev, "seq", -(-ev.count() // batches)), f"{root}/staged")
    order = [r[0] for r in spark.read.parquet(f"{root}/staged").select(BATCH).distinct()
             .orderBy(BATCH).collect()]
    feed = FolderFeed(spark, f"{root}/staged", f"{root}/source", SCHEMAS["phase_events"].fieldNames())
    for b in order:
        feed.push(b)
        q = (violation_stream(read_stream(spark, f"{root}/source", "phase_events"))
             .writeStream.format("parquet").outputMode("append")
             .option("path", f"{root}/violations").option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return spark.read.schema(VIOLATION_SCHEMA).parquet(f"{root}/violations")


# The live validator ends with the batch check in arrival order.
LIVE_PHASE_VIOLATIONS_SQL = PHASE_VIOLATIONS_SQL
