"""Word counts per 10-second window of the wall-clock time lines are ingested.

Lines arrive as a stream of files.  Each micro-batch stamps its lines with the
batch's processing time, tokenizes them like the batch word counts, and writes
its per-(window, word) counts to its own folder once (a re-run batch finds
its folder and writes nothing).  A window that spans several micro-batches is
the sum of their folders, which ``read_counts`` adds up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.inputs import raw
from eventide.plans.words import words_per_wall_clock_window
from eventide.session import run_dir, write_once
from eventide.sources.replay import FolderFeed, stage_batches
from eventide.sources.tables import SCHEMAS, read_stream

COUNT_SCHEMA = "window_start timestamp, window_end timestamp, word string, count long, batch_id long"


def write_batch_counts(lines: DataFrame, batch_id: int, out: str) -> None:
    counts = words_per_wall_clock_window(lines, F.current_timestamp())
    path = f"{out}/batch_id={batch_id}"
    write_once(counts, path).parquet(path)


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    parts = spark.read.schema(COUNT_SCHEMA).parquet(out)
    return (parts.groupBy("window_start", "window_end", "word")
                 .agg(F.sum("count").alias("count")))


def processing_time_window(spark: SparkSession, base_dir: str, batches: int = 3) -> DataFrame:
    """Replays the sentences in a few micro-batches and returns the window counts."""
    root = run_dir(spark, "wall-clock-words")
    lines = raw(spark, base_dir, "sentences")
    lo, hi = lines.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = max(1, -(-((hi or 0) - (lo or 0) + 1) // batches))
    stage_batches(lines, F.floor((F.col("doc_id") - F.lit(lo or 0)) / width), f"{root}/staged")
    feed = FolderFeed(spark, f"{root}/staged", f"{root}/source", SCHEMAS["sentences"].fieldNames())
    for k in range(batches):
        feed.push(k)
        q = (read_stream(spark, f"{root}/source", "sentences").writeStream
             .foreachBatch(lambda df, bid: write_batch_counts(df, bid, f"{root}/counts"))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return read_counts(spark, f"{root}/counts")
