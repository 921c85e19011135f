"""Releasing phase events in event-time order as the watermark passes them.

An aggregate that Spark keeps in its state holds the latest arrival (by ``seq``)
of each intersection and instant until the watermark passes that instant.  Every
micro-batch of released events is therefore newer than the one before, and only
each intersection's last position passes on to it.  Unlike the batch ordering, a
stream cannot wait for events behind the watermark: Spark drops those on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import bucket_of
from eventide.operators.sequential import running_aggregate, time_bucket_seconds
from eventide.plans.inputs import raw
from eventide.session import keep_state_in_rocksdb, run_dir, write_once
from eventide.sources.replay import FolderFeed, stage_batches
from eventide.sources.tables import SCHEMAS, read_stream
from eventide.streaming.ordered import append_new

RELEASED_SCHEMA = T.StructType([
    T.StructField("intersection_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("phase", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("position", T.LongType()),
])
KEPT_SCHEMA = T.StructType(RELEASED_SCHEMA.fields[:-1])
END_INTERSECTION = "\u0000end-of-replay"


def reorder_stream(events: DataFrame, disorder: str = "10 minutes") -> DataFrame:
    """One event per intersection and instant, once the watermark has passed it."""
    return (events.withWatermark("event_ts", disorder).groupBy("intersection_id", "event_ts")
                  .agg(F.max(F.struct("seq", "event_id", "phase")).alias("e"))
                  .select("intersection_id", "e.event_id", "event_ts", "e.phase", "e.seq"))


def number_batch(batch: DataFrame, number: int, path: str) -> None:
    """Writes released events with their positions, which go on from the last micro-batch."""
    session = batch.sparkSession
    bucket = bucket_of("event_ts", time_bucket_seconds(batch, "event_ts"))
    placed = running_aggregate(batch, ["intersection_id"], ["event_ts"], bucket, sums={"position": F.lit(1)})
    lasts = session.createDataFrame([], "intersection_id string, last long")
    if number:
        lasts = session.read.schema(lasts.schema).parquet(f"{path}/last/{number - 1}")
    placed = placed.join(lasts, "intersection_id", "left").withColumn(
        "position", F.col("position") + F.coalesce("last", F.lit(0)))
    released = f"{path}/released/batch={number}"
    write_once(placed.select(*RELEASED_SCHEMA.fieldNames()), released).parquet(released)
    reached = session.read.schema(RELEASED_SCHEMA).parquet(released).select("intersection_id", F.col("position").alias("last"))
    lasts = reached.unionByName(lasts).groupBy("intersection_id").agg(F.max("last").alias("last"))
    write_once(lasts, f"{path}/last/{number}").parquet(f"{path}/last/{number}")


def event_time_reorder_stream(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Replays phase events in arrival order; returns the released sequence."""
    keep_state_in_rocksdb(spark)
    root = run_dir(spark, "reorder")
    ev = raw(spark, base_dir, "phase_events")
    lo, hi = ev.agg(F.min("seq"), F.max("seq")).first()
    width = max(1, -(-((hi or 0) - (lo or 0) + 1) // batches))
    stage_batches(ev, F.floor((F.col("seq") - F.lit(lo or 0)) / width), f"{root}/staged")
    feed = FolderFeed(spark, f"{root}/staged", f"{root}/source", SCHEMAS["phase_events"].fieldNames())

    def step():
        append_new(reorder_stream(read_stream(spark, f"{root}/source", "phase_events")), f"{root}/kept", f"{root}/checkpoint")
        kept = spark.readStream.schema(KEPT_SCHEMA).parquet(f"{root}/kept")
        (kept.writeStream.foreachBatch(lambda batch, number: number_batch(batch, number, root))
             .option("checkpointLocation", f"{root}/numbering").trigger(availableNow=True).start().awaitTermination())

    for k in range(batches):
        feed.push(k)
        step()
    end = ev.agg(F.max("event_ts")).first()[0]
    feed.push_rows(spark.createDataFrame([(END_INTERSECTION, "end", end, 1, (hi or 0) + 1)],
                                         SCHEMAS["phase_events"])
                   .withColumn("event_ts", F.col("event_ts") + F.expr("INTERVAL 1 DAY")))
    step()
    return (spark.read.schema(RELEASED_SCHEMA).parquet(f"{root}/released").select(*RELEASED_SCHEMA.fieldNames())
                 .where(F.col("intersection_id") != END_INTERSECTION))
