"""Chat messages: a typed scan, a per-user filter and per-user window counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.sequential import arrival_chunk, max_before
from eventide.plans.inputs import raw, records

COUNT_WINDOW_SECONDS = 5
DISORDER_SECONDS = 5
DEFAULT_USER = "dispatch_relay"


def typed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages exactly as stored, under the declared schema (repeats kept)."""
    return raw(spark, base_dir, "messages")


def messages_by_user(messages: DataFrame, user: str) -> DataFrame:
    return messages.where(F.col("user_name") == F.lit(user)).select("message", "user_name")


def message_filter_job(spark: SparkSession, base_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """The text of every distinct message sent under ``user`` (exact match)."""
    return messages_by_user(records(spark, base_dir, "messages"), user)


def count_messages(messages: DataFrame, chunk=None,
                   disorder_seconds: float = DISORDER_SECONDS,
                   window_seconds: int = COUNT_WINDOW_SECONDS) -> DataFrame:
    """Messages per user name and tumbling window, as a stream in id order with
    ``disorder_seconds`` of allowed lateness counts them; redeliveries once."""
    m = max_before(messages.distinct(), "id", F.col("event_ts"), "_wm", chunk=chunk)
    w = F.window("event_ts", f"{window_seconds} seconds")
    m = m.withColumn("_w", w)
    kept = m.where(F.col("_wm").isNull() | (
        F.unix_micros("_w.end") > F.unix_micros("_wm") - int(disorder_seconds * 1e6)))
    return (kept.groupBy("user_name", "_w").agg(F.count(F.lit(1)).alias("count"))
                .select("user_name", F.col("_w.start").alias("window_start"),
                        F.col("_w.end").alias("window_end"), "count"))


def message_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per user name and 5-second window, late messages dropped as a stream would."""
    chunk = arrival_chunk(raw(spark, base_dir, "messages"), "id")
    return count_messages(raw(spark, base_dir, "messages"), chunk=chunk)


_M = "m AS (SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY id) = 1)"

TYPED_SCAN_SQL = "SELECT id, message, user_name, event_ts FROM messages"

MESSAGE_FILTER_JOB_SQL = f"WITH {_M} SELECT message, user_name FROM m WHERE user_name = '{DEFAULT_USER}'"

MESSAGE_COUNTS_JOB_SQL = f"""WITH {_M}, w AS (
  SELECT *, max(event_ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
         to_timestamp(floor(epoch_ms(event_ts) / 5000) * 5) AS window_start FROM m)
SELECT user_name, window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS count
FROM w WHERE wm IS NULL OR window_start + INTERVAL 5 SECOND > wm - INTERVAL 5 SECOND GROUP BY ALL"""
