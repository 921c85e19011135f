"""Live login alerts: each login is judged against what arrived before it.

The state is an aggregate that Spark keeps in the checkpoint: for every value a
user has logged in with, or that history names, the first row that brought it.
History comes before the first login.  A login raises an alert if it is the
first row of its location or its device.  A restarted query neither repeats nor
misses an alert: each micro-batch writes its JSON lines, in hourly folders, once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.firstseen import determination
from eventide.operators.sequential import arrival_chunk
from eventide.plans.inputs import raw
from eventide.plans.logins import ALERT_COLUMNS, LOGIN_ALERTS_IN_ARRIVAL_ORDER_SQL
from eventide.session import keep_state_in_rocksdb, run_dir, write_once
from eventide.sources.replay import BATCH, FolderFeed, stage_batches
from eventide.sources.sinks import read_hourly_json, write_hourly_json
from eventide.sources.tables import SCHEMAS, read_stream
from eventide.streaming.ordered import AT

ALERT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("determination", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("known_location", T.BooleanType()),
    T.StructField("known_device", T.BooleanType()),
])
# What a user was seen with, or is known to use (then without a transaction).
VALUES_SCHEMA = "user_id string, at timestamp, transaction_id string, event_ts timestamp, locations array<string>, devices array<string>"
_FIRST_PLACE = 86_400_000  # places are times after that of an empty watermark


def place(seq: str, after: bool = False) -> Column:
    """The place of a login in the order of arrival, or the one right after it."""
    return F.timestamp_millis(2 * F.col(seq) + F.lit(_FIRST_PLACE + after))


def login_values(logins: DataFrame) -> DataFrame:
    return logins.select("user_id", place("seq").alias(AT), "transaction_id", "event_ts",
                         F.array("location_id").alias("locations"), F.array("device_id").alias("devices"))


def history_values(history: DataFrame, at: Column | None = None) -> DataFrame:
    """Stored history, by default from before the first login."""
    return history.select("user_id", (F.timestamp_millis(F.lit(0)) if at is None else at).alias(AT),
                          F.lit(None).cast("string").alias("transaction_id"), F.lit(None).cast("timestamp").alias("event_ts"),
                          F.array_compact("locations").alias("locations"), F.array_compact("devices").alias("devices"))


def first_rows(values: DataFrame) -> DataFrame:
    """Per user, kind and value: the first row with it."""
    def each(column, kind):
        return F.transform(F.coalesce(column, F.array().cast("array<string>")),
                           lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    named = values.select("user_id", AT, "transaction_id", "event_ts", F.inline(F.concat(
        each(F.col("locations"), "location"), each(F.col("devices"), "device"))))
    first = F.min(F.struct(AT, "transaction_id", "event_ts")).alias("first")
    return named.groupBy("user_id", "kind", "value").agg(first).select("user_id", "kind", "first.*")


def write_alerts(values: DataFrame, path: str) -> None:
    """Judges what is new in a stream of ``VALUES_SCHEMA``.  Micro-batches must
    follow the order of ``at``; each writes to a folder of its own."""
    def judge(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        earlier = session.read.parquet(f"{path}/newest/{number - 1}").first()[0] if number else None
        # Values of earlier micro-batches come again when a login repeats them.
        fresh = batch.where(F.col("transaction_id").isNotNull() & (F.col(AT) > F.coalesce(F.lit(earlier).cast("timestamp"), F.timestamp_millis(F.lit(0)))))
        # Every attempt writes anew, as the state is updated by reading the batch, and once only.
        firsts = f"{path}/firsts/{number}-{uuid.uuid4().hex[:12]}"
        fresh.write.parquet(firsts)
        fresh = session.read.schema(fresh.schema).parquet(firsts)
        alerts = fresh.groupBy("user_id", "transaction_id").agg(
            F.min("event_ts").alias("event_ts"), (~F.bool_or(F.col("kind") == "location")).alias("known_location"),
            (~F.bool_or(F.col("kind") == "device")).alias("known_device"))
        alerts = alerts.withColumn("determination", determination(F.col("known_location"), F.col("known_device")))
        write_hourly_json(alerts.select(*ALERT_COLUMNS), "event_ts", f"{path}/alerts/batch={number}")
        newest = fresh.agg(F.greatest(F.max(AT), F.lit(earlier).cast("timestamp")).alias(AT))
        write_once(newest, f"{path}/newest/{number}").parquet(f"{path}/newest/{number}")

    (first_rows(values).writeStream.outputMode("update").foreachBatch(judge)
        .option("checkpointLocation", f"{path}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return read_hourly_json(spark, f"{path}/alerts", ALERT_SCHEMA).select(*ALERT_COLUMNS)


def stage_history(history: DataFrame, path: str) -> DataFrame:
    """Stored history as a stream that ends after its first micro-batch."""
    history_values(history).write.parquet(path)
    return history.sparkSession.readStream.schema(VALUES_SCHEMA).parquet(path)


def login_alerts_stream(spark: SparkSession, base_dir: str, batches: int = 5) -> DataFrame:
    """Replays the logins in arrival order over several restarts; returns the alerts."""
    keep_state_in_rocksdb(spark)
    root = run_dir(spark, "login-alerts")
    logins = raw(spark, base_dir, "logins")
    history = stage_history(raw(spark, base_dir, "login_history"), f"{root}/history")
    stage_batches(logins, arrival_chunk(logins, "seq", max(1, -(-logins.count() // batches))),
                  f"{root}/staged")
    order = [r[0] for r in spark.read.parquet(f"{root}/staged").select(BATCH).distinct()
             .orderBy(BATCH).collect()]
    feed = FolderFeed(spark, f"{root}/staged", f"{root}/source", SCHEMAS["logins"].fieldNames())
    for b in order:
        feed.push(b)
        write_alerts(login_values(read_stream(spark, f"{root}/source", "logins")).unionByName(history), f"{root}/judged")
    return read_alerts(spark, f"{root}/judged")


# The live judge must end with the arrival-order alerts of the batch job.
LOGIN_ALERTS_STREAM_SQL = LOGIN_ALERTS_IN_ARRIVAL_ORDER_SQL
