"""The invoice table: one current row per invoice id, merged from a stream.

The table is a folder of versions: each micro-batch writes the merged
state of the id buckets it touches as a new version (``batch=<id>``,
partitioned by ``id_bucket``), and a reader takes every bucket from its
newest version.  Only the touched buckets are read and merged with the
batch's rows (the settled version wins over the open one; see
``current_versions``).  Nothing is overwritten or deleted: a batch run again
finds its version written and leaves it.  The merge is a deterministic
choice over all versions seen, so splitting the input into batches
differently gives the same table.  Superseded bucket versions stay on
storage until a compaction removes them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans.invoices import INVOICE_COLUMNS, current_versions, with_status
from eventide.plans.inputs import raw
from eventide.session import run_dir, write_once
from eventide.sources.replay import BATCH, FolderFeed, stage_batches
from eventide.sources.tables import SCHEMAS, read_stream

BUCKETS = 64
BUCKET = "id_bucket"
TABLE_COLUMNS = ["id", "organization_id", "currency", "amount", "created_at", "settled_at",
                 "status"]


VERSION = "batch"
TABLE_SCHEMA = T.StructType(list(SCHEMAS["invoices"].fields)
                            + [T.StructField(VERSION, T.LongType()),
                               T.StructField(BUCKET, T.IntegerType())])


def id_bucket(buckets: int = BUCKETS):
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def merge_into(table: str, batch: DataFrame, batch_id: int, buckets: int = BUCKETS) -> None:
    """Merges one batch of invoice rows into the table at ``table`` as version ``batch_id``."""
    spark = batch.sparkSession
    incoming = current_versions(batch.select(*INVOICE_COLUMNS)).withColumn(BUCKET, id_bucket(buckets))
    touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
    if not touched:
        return
    current = _latest(spark, table)
    if current is None:
        both = incoming.select(*INVOICE_COLUMNS)
    else:
        both = (current.where(F.col(BUCKET).isin(touched)).select(*INVOICE_COLUMNS)
                       .unionByName(incoming.select(*INVOICE_COLUMNS)))
    merged = current_versions(both).withColumn(BUCKET, id_bucket(buckets))
    path = f"{table}/{VERSION}={batch_id}"
    write_once(merged, path).partitionBy(BUCKET).parquet(path)


def _latest(spark: SparkSession, table: str) -> DataFrame | None:
    """Every bucket's rows from its newest version, or None before the first."""
    try:
        versions = spark.read.schema(TABLE_SCHEMA).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = versions.groupBy(BUCKET).agg(F.max(VERSION).alias(VERSION))
    return versions.join(F.broadcast(newest), [BUCKET, VERSION])


def read_table(spark: SparkSession, table: str) -> DataFrame:
    t = _latest(spark, table)
    if t is None:
        return spark.createDataFrame([], TABLE_SCHEMA).transform(with_status).select(*TABLE_COLUMNS)
    return with_status(t).select(*TABLE_COLUMNS)


def upsert_stream(invoices: DataFrame, table: str, checkpoint: str):
    return (invoices.writeStream
                    .foreachBatch(lambda df, batch_id: merge_into(table, df, batch_id))
                    .option("checkpointLocation", checkpoint))


def invoice_upsert(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Streams the invoices in arrival order into the table; returns the table."""
    root = run_dir(spark, "invoice-table")
    inv = raw(spark, base_dir, "invoices")
    # Rows of the stored table are in arrival order; number them in that order.
    arrival = inv.withColumn("_arrival", F.monotonically_increasing_id())
    n = max(1, arrival.count())
    lo, hi = arrival.agg(F.min("_arrival"), F.max("_arrival")).first()
    width = max(1, -(-((hi or 0) - (lo or 0) + 1) // batches))
    stage_batches(arrival, F.floor((F.col("_arrival") - F.lit(lo or 0)) / width), f"{root}/staged")
    order = [r[0] for r in spark.read.parquet(f"{root}/staged").select(BATCH).distinct()
             .orderBy(BATCH).collect()] if n else []
    feed = FolderFeed(spark, f"{root}/staged", f"{root}/source", SCHEMAS["invoices"].fieldNames())
    for b in order:
        feed.push(b)
        q = upsert_stream(read_stream(spark, f"{root}/source", "invoices"), f"{root}/table",
                          f"{root}/checkpoint").trigger(availableNow=True).start()
        q.awaitTermination()
    return read_table(spark, f"{root}/table")


INVOICE_UPSERT_SQL = """WITH cur AS (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY settled_at IS NOT NULL DESC, settled_at DESC, amount IS NOT NULL DESC, amount DESC,
             organization_id DESC, currency DESC, created_at DESC) = 1)
SELECT id, organization_id, currency, amount, created_at, settled_at,
       CASE WHEN settled_at IS NOT NULL THEN 'settled' ELSE 'open' END AS status FROM cur"""
