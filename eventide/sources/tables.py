"""Record schemas of the input tables and readers that apply them.

Every job reads its inputs under an explicit schema: no inference, so a file
with a drifting type fails loudly instead of silently changing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_RATE = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("ratio", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "trades": T.StructType([
        T.StructField("account_id", T.StringType()),
        T.StructField("stock_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]),
    "prices": T.StructType([
        T.StructField("stock_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]),
    "phase_events": T.StructType([
        T.StructField("intersection_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("phase", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]),
    "logins": T.StructType([
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]),
    "login_history": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("locations", T.ArrayType(T.StringType())),
        T.StructField("devices", T.ArrayType(T.StringType())),
    ]),
    "history_updates": T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("locations", T.ArrayType(T.StringType())),
        T.StructField("devices", T.ArrayType(T.StringType())),
        T.StructField("login_seq", T.LongType()),
    ]),
    "login_outcomes": T.StructType([
        T.StructField("transaction_id", T.StringType()),
        T.StructField("fraud", T.BooleanType()),
    ]),
    "feed_deliveries": T.StructType([
        T.StructField("delivery_id", T.LongType()),
        T.StructField("delivered_ts", T.TimestampType()),
        T.StructField("trade_seq", T.LongType()),
        T.StructField("price_seq", T.LongType()),
        T.StructField("snapshot_id", T.LongType()),
    ]),
    "invoices": T.StructType([
        T.StructField("organization_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("settled_at", T.TimestampType()),
    ]),
    "rate_snapshots": T.StructType([
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("published_ts", T.TimestampType()),
        T.StructField("rates", T.ArrayType(_RATE)),
    ]),
    "vehicle_events": T.StructType([
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
    ]),
    "vehicle_telemetry": T.StructType([
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("telemetry_ts", T.TimestampType()),
    ]),
    "messages": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
    ]),
    "sentences": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("sentence", T.StringType()),
    ]),
}

# The column (or columns) naming one record of each event table: rows that
# share it are redeliveries of that record.
RECORD_KEYS: dict[str, list[str]] = {
    "trades": ["seq"],
    "prices": ["seq"],
    "phase_events": ["event_id"],
    "logins": ["transaction_id"],
    "messages": ["id"],
    "rate_snapshots": ["snapshot_id"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files of one table as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
