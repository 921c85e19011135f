"""Message counts per user name and 5-second window as a restartable stream.

The stream reads message files under their schema, drops redelivered ids,
allows 5 seconds of disorder with an event-time watermark, and appends each
window to a parquet sink once it has closed.  The sink and the checkpoint
make the result independent of how often the query is stopped and resumed:
the file sink commits each micro-batch's files exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.inputs import raw
from eventide.plans.messages import MESSAGE_COUNTS_JOB_SQL
from eventide.session import run_dir
from eventide.sources.replay import FolderFeed, stage_batches
from eventide.sources.tables import SCHEMAS
from eventide.streaming.arrivals import judge_arrivals, on_time_stream

WINDOW = "5 seconds"
DELAY = "5 seconds"
DELAY_SECONDS = 5
FLUSH_USER = "\u0000end-of-replay"


def count_stream(messages: DataFrame) -> DataFrame:
    """Streaming counts; rows whose window closed before they arrived are dropped.

    Copies of a message are dropped within its window, so a late message counts
    while its window is open, and the state is gone once the window closes.
    """
    return (messages.withWatermark("event_ts", DELAY)
                    .groupBy("user_name", "id", F.window("event_ts", WINDOW).alias("w"))
                    .agg(F.count(F.lit(1)).alias("copies"))
                    .groupBy("user_name", "w")
                    .agg(F.count(F.lit(1)).alias("count"))
                    .select("user_name", F.col("w.start").alias("window_start"),
                            F.col("w.end").alias("window_end"), "count"))


def checkpoint_resume(spark: SparkSession, base_dir: str, batches: int = 6) -> DataFrame:
    """Replays the messages in id order in ``batches`` micro-batches, stopping the
    stream after each and resuming it from its checkpoint, and returns the sink."""
    root = run_dir(spark, "message-counts")
    messages = raw(spark, base_dir, "messages")
    lo, hi, end = messages.agg(F.min("id"), F.max("id"), F.max("event_ts")).first()
    width = max(1, -(-((hi or 0) - (lo or 0) + 1) // batches))
    stage_batches(messages, F.floor((F.col("id") - F.lit(lo or 0)) / width), f"{root}/staged")
    feed = FolderFeed(spark, f"{root}/staged", f"{root}/source", SCHEMAS["messages"].fieldNames())

    def count():
        (count_stream(on_time_stream(spark, "messages", f"{root}/arrivals"))
            .writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/sink")
            .trigger(availableNow=True).start().awaitTermination())

    def run_once():
        judge_arrivals(spark, f"{root}/source", "messages", "id", F.window("event_ts", WINDOW).end,
                       DELAY_SECONDS, f"{root}/arrivals")
        count()

    for k in range(batches if hi is not None else 0):
        feed.push(k)
        run_once()
    feed.push_rows(spark.createDataFrame([((hi or 0) + 1, "", FLUSH_USER, end)], SCHEMAS["messages"])
                   .withColumn("event_ts", F.col("event_ts") + F.expr("INTERVAL 1 DAY")))
    run_once()
    count()   # the watermark moved past every real window: emit them
    return (spark.read.schema("user_name string, window_start timestamp, window_end timestamp, "
                              "count long").parquet(f"{root}/sink")
                 .where(F.col("user_name").isNull() | (F.col("user_name") != FLUSH_USER)))


# The replay must end with what the batch job computes over the same rows.
CHECKPOINT_RESUME_SQL = MESSAGE_COUNTS_JOB_SQL
