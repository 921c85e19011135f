"""Live invoice conversion at the rate list current when each batch is processed.

Invoices arrive as a stream; rate lists are published as files to a folder.
Every micro-batch re-reads the published lists (a static read sees files
added since the last batch), takes each currency's newest entry, and
converts the batch with a size-checked broadcast join.  Each batch writes its
own folder once; a batch run again finds it and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.inputs import raw
from eventide.plans.invoices import CONVERTED_COLUMNS, convert_at_latest, rate_list_entries
from eventide.session import keep_state_in_rocksdb, run_dir, write_once
from eventide.sources.replay import FolderFeed, stage_batches
from eventide.sources.tables import SCHEMAS, read_stream

OUT_SCHEMA = ("organization_id string, id string, source_currency string, source_amount double, "
              "converted_currency string, converted_amount double, created_at timestamp, "
              "settled_at timestamp, rate_found boolean, batch_id long")


def convert_batch(batch: DataFrame, batch_id: int, rates_path: str, out_path: str) -> None:
    spark = batch.sparkSession
    lists = spark.read.schema(SCHEMAS["rate_snapshots"]).parquet(rates_path).distinct()
    entries = rate_list_entries(lists).where(F.col("ratio").isNotNull())
    converted = convert_at_latest(batch, entries).select(*CONVERTED_COLUMNS)
    path = f"{out_path}/batch_id={batch_id}"
    write_once(converted, path).parquet(path)


def invoice_conversion_stream(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """Replays invoices and rate lists side by side; returns every converted batch."""
    keep_state_in_rocksdb(spark)
    root = run_dir(spark, "invoice-conversion")
    inv = raw(spark, base_dir, "invoices").withColumn("_arrival", F.monotonically_increasing_id())
    lists = raw(spark, base_dir, "rate_snapshots")

    def slices_of(df, col):
        lo, hi = df.agg(F.min(col), F.max(col)).first()
        width = max(1, -(-((hi or 0) - (lo or 0) + 1) // slices))
        return F.floor((F.col(col) - F.lit(lo or 0)) / width)

    stage_batches(inv, slices_of(inv, "_arrival"), f"{root}/invoices_staged")
    stage_batches(lists, slices_of(lists, "snapshot_id"), f"{root}/rates_staged")
    inv_feed = FolderFeed(spark, f"{root}/invoices_staged", f"{root}/invoices",
                          SCHEMAS["invoices"].fieldNames())
    rate_feed = FolderFeed(spark, f"{root}/rates_staged", f"{root}/rates",
                           SCHEMAS["rate_snapshots"].fieldNames())
    rate_feed.push_rows(lists.limit(0))   # the folder exists before the first batch
    for k in range(slices):
        rate_feed.push(k)
        inv_feed.push(k)
        # Rows seen before are known from the state, so each is converted once.
        q = (read_stream(spark, f"{root}/invoices", "invoices").dropDuplicates().writeStream
             .foreachBatch(lambda df, bid: convert_batch(df, bid, f"{root}/rates", f"{root}/out"))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return spark.read.schema(OUT_SCHEMA).parquet(f"{root}/out")
