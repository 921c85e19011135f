"""Stream health: redelivered records and records later than their job allows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.records import delivery_stats
from eventide.operators.sequential import arrival_chunk, max_before
from eventide.plans.inputs import raw, records
from eventide.sources.tables import RECORD_KEYS

REDELIVERY_TABLES = ["trades", "prices", "phase_events", "logins", "messages", "rate_snapshots"]

# table -> (arrival order column, allowed disorder in ms) of the job reading it
ALLOWED_DISORDER = {
    "phase_events": ("seq", 600_000),
    "logins": ("seq", 60_000),
    "messages": ("id", 5_000),
    "trades": ("seq", 0),
    "prices": ("seq", 0),
}


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table: rows, distinct records, redelivered rows, most deliveries of one record."""
    parts = [delivery_stats(raw(spark, base_dir, t), RECORD_KEYS[t], t) for t in REDELIVERY_TABLES]
    return reduce(DataFrame.unionByName, parts)


def lateness_of(df: DataFrame, name: str, order_col: str, delay_ms: int, chunk) -> DataFrame:
    wm = max_before(df.select(order_col, "event_ts"), order_col, F.col("event_ts"), "_wm",
                    chunk=chunk)
    behind_ms = (F.unix_micros("_wm") - F.unix_micros("event_ts")) / 1000
    return wm.agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((behind_ms > delay_ms).cast("long")).alias("late_records"),
        F.max(F.greatest(behind_ms, F.lit(0))).alias("max_behind_ms"),
    ).select(F.lit(name).alias("table_name"), F.lit(delay_ms).cast("long").alias("delay_ms"),
             "records", F.coalesce("late_records", F.lit(0)).cast("long").alias("late_records"),
             F.coalesce("max_behind_ms", F.lit(0)).cast("long").alias("max_behind_ms"))


def lateness_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stream: records arriving later than the disorder its job allows."""
    parts = []
    for name, (order_col, delay_ms) in ALLOWED_DISORDER.items():
        chunk = arrival_chunk(raw(spark, base_dir, name), order_col)
        parts.append(lateness_of(records(spark, base_dir, name), name, order_col, delay_ms, chunk))
    return reduce(DataFrame.unionByName, parts)


def _redelivery_sql(table, key):
    return f"""SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS records,
       CAST(sum(n) - count(*) AS BIGINT) AS redelivered, max(n) AS max_deliveries
FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""


REDELIVERY_REPORT_SQL = "\nUNION ALL\n".join(
    _redelivery_sql(t, ", ".join(RECORD_KEYS[t])) for t in REDELIVERY_TABLES)


def _lateness_sql(table, key, order_col, delay_ms):
    return f"""SELECT '{table}' AS table_name, CAST({delay_ms} AS BIGINT) AS delay_ms, count(*) AS records,
       count(*) FILTER (WHERE b > {delay_ms}) AS late_records, CAST(coalesce(max(greatest(b, 0)), 0) AS BIGINT)
       AS max_behind_ms
FROM (SELECT epoch_ms(max(event_ts) OVER (ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
             - epoch_ms(event_ts) AS b
      FROM (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key}) = 1))"""


LATENESS_AUDIT_SQL = "\nUNION ALL\n".join(
    _lateness_sql(t, RECORD_KEYS[t][0], o, d) for t, (o, d) in ALLOWED_DISORDER.items())
