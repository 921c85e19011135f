"""Sinks: JSON lines in hourly folders, and labelled console / discarding sinks.

JSON lines are UTF-8, one object per line, with every column present (nulls
written as null).  Files go to one folder per UTC hour of a time column,
named ``hour=YYYY-MM-DDTHH``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from eventide.functions.time import utc_day
from eventide.session import write_once

HOUR = "hour"
# Times keep their microseconds.
_LINES = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def hour_folder(ts: str) -> F.Column:
    """``YYYY-MM-DDTHH`` of the UTC hour of ``ts``, whatever the session zone."""
    hour_of_day = F.pmod(F.floor(F.unix_micros(F.col(ts)) / 3_600_000_000), F.lit(24))
    return F.concat_ws("T", utc_day(ts).cast("string"), F.lpad(hour_of_day.cast("string"), 2, "0"))


def _with_hour(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(HOUR, hour_folder(ts))


def write_hourly_json(df: DataFrame, ts: str, path: str, keep_time: bool = True) -> None:
    """Writes JSON lines in hourly folders; an existing export is left as it is.

    Without ``keep_time``, ``ts`` only names the folders and is not in the lines.
    The rows of an hour are brought together first: otherwise every task writes
    a file into every folder.
    """
    rows = _with_hour(df, ts) if keep_time else _with_hour(df, ts).drop(ts)
    # Adaptive execution also splits an hour with very many rows; micro-batches run without it.
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    write_once(rows.hint("rebalance", F.col(HOUR)) if adaptive else rows.repartition(HOUR), path).partitionBy(HOUR).options(encoding="UTF-8", **_LINES).json(path)


def write_stream_hourly_json(df: DataFrame, ts: str, path: str, checkpoint: str) -> DataStreamWriter:
    return (_with_hour(df, ts).repartition(HOUR).writeStream.format("json").outputMode("append")
              .partitionBy(HOUR).options(**_LINES)
              .option("path", path).option("checkpointLocation", checkpoint))


def read_hourly_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads JSON lines back under ``schema``; ``hour`` is the folder's hour start."""
    full = T.StructType(list(schema.fields) + [T.StructField(HOUR, T.StringType())])
    df = spark.read.schema(full).json(path)
    return df.withColumn(HOUR, F.to_timestamp(F.concat(F.col(HOUR), F.lit(":00:00Z")),
                                              "yyyy-MM-dd'T'HH:mm:ssX"))


def labelled(df: DataFrame, label: str) -> DataFrame:
    """Tags every row with the name of the sink it is published to."""
    return df.select(F.lit(label).alias("sink"), "*")


def to_console(df: DataFrame, label: str, num_rows: int = 20) -> None:
    """Prints a labelled sample of a batch result (a small, bounded peek)."""
    labelled(df, label).show(num_rows, truncate=False)


def discard(df: DataFrame) -> None:
    """Runs a batch result to completion and drops it."""
    df.write.format("noop").mode("overwrite").save()
