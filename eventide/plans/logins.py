"""Login alerts: flag logins from a location or device new to the user.

Known values are seeded from the stored login history and grow with every
login; they never expire.  Batch jobs judge logins in event-time order
(``event_ts`` then ``seq``); the live job judges them in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_time
from eventide.operators.firstseen import determination, mark_known
from eventide.operators.graph import connected_components
from eventide.operators.sketches import distinct_estimate
from eventide.plans.inputs import raw, records

TRACKED = {"location_id": ("locations", "known_location"),
           "device_id": ("devices", "known_device")}
ALERT_COLUMNS = ["transaction_id", "user_id", "determination", "event_ts",
                 "known_location", "known_device"]
EVENT_TIME_ORDER = ["event_ts", "seq"]
ARRIVAL_ORDER = ["seq"]


def judge_logins(logins: DataFrame, history: DataFrame | None,
                 order: list[str] = EVENT_TIME_ORDER) -> DataFrame:
    """Every login with ``known_location``, ``known_device`` and its label."""
    marked = mark_known(logins, history, "user_id", TRACKED, order)
    return marked.withColumn("determination",
                             determination(F.col("known_location"), F.col("known_device")))


def alerts_of(judged: DataFrame) -> DataFrame:
    return judged.where(~(F.col("known_location") & F.col("known_device"))).select(*ALERT_COLUMNS)


def login_determination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct login with its label, PASSED included."""
    judged = judge_logins(records(spark, base_dir, "logins"), raw(spark, base_dir, "login_history"))
    return judged.select("transaction_id", "user_id", "known_location", "known_device",
                         "determination")


def first_seen_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts with no stored history: every user's first login alerts."""
    return alerts_of(judge_logins(records(spark, base_dir, "logins"), None))


def login_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts after seeding known values from the stored history."""
    return alerts_of(judge_logins(records(spark, base_dir, "logins"),
                                  raw(spark, base_dir, "login_history")))


def login_alerts_in_arrival_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts as a live judge sees them: earlier means arrived earlier."""
    return alerts_of(judge_logins(records(spark, base_dir, "logins"),
                                  raw(spark, base_dir, "login_history"), ARRIVAL_ORDER))


def alert_summary_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts and distinct alerted users per hour and label."""
    a = login_alerts_job(spark, base_dir)
    return (a.groupBy(floor_time("event_ts", 3600).alias("hour_start"), "determination")
             .agg(F.count(F.lit(1)).alias("alerts"),
                  F.count_distinct("user_id").alias("users")))


def login_alert_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well alerts catch fraud: per determination, the logins, those that were
    reviewed, those found to be fraud, and their share of all fraud."""
    outcomes = raw(spark, base_dir, "login_outcomes")
    counts = (login_determination(spark, base_dir).join(outcomes, "transaction_id", "left")
              .groupBy("determination")
              .agg(F.count(F.lit(1)).alias("logins"), F.count("fraud").alias("reviewed"),
                   F.count_if(F.coalesce("fraud", F.lit(False))).alias("frauds")))
    # One row per determination, so this window is over four rows at most.
    return counts.withColumn("fraud_rate", F.try_divide("frauds", "reviewed")).withColumn(
        "fraud_share", F.try_divide("frauds", F.sum("frauds").over(Window.partitionBy())))


def _value_sets(rows: DataFrame) -> DataFrame:
    """(user_id, kind, value) rows -> one row per user with sorted sets."""
    def as_set(kind):
        return F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("value"))))
    return (rows.groupBy("user_id")
                .agg(as_set("location").alias("locations"), as_set("device").alias("devices")))


def _history_rows(history: DataFrame) -> DataFrame:
    loc = history.select("user_id", F.lit("location").alias("kind"),
                         F.explode_outer("locations").alias("value"))
    dev = history.select("user_id", F.lit("device").alias("kind"),
                         F.explode_outer("devices").alias("value"))
    return loc.unionByName(dev)


def bootstrap_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's stored history rows merged into one location and one device set."""
    return _value_sets(_history_rows(raw(spark, base_dir, "login_history")))


def login_history_compaction(spark: SparkSession, base_dir: str, history: DataFrame | None = None) -> DataFrame:
    """History rebuilt from the old one (by default the stored table) plus every login's values."""
    history = raw(spark, base_dir, "login_history") if history is None else history
    logins = raw(spark, base_dir, "logins")
    seen = logins.select("user_id", F.lit("location").alias("kind"),
                         F.col("location_id").alias("value")).unionByName(
        logins.select("user_id", F.lit("device").alias("kind"),
                      F.col("device_id").alias("value")))
    rows = _history_rows(history).unionByName(seen).distinct()
    return _value_sets(rows)


def approx_distinct_users_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per location and hour, with exact login counts."""
    logins = records(spark, base_dir, "logins").where(F.col("location_id").isNotNull())
    return (logins.groupBy("location_id", floor_time("event_ts", 3600).alias("hour_start"))
                  .agg(distinct_estimate("user_id").alias("users_estimate"),
                       F.count(F.lit(1)).alias("logins")))


def shared_device_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users joined through shared devices, in clusters of two or more.

    Only a device used by two or more users links anyone, so the iterative
    components run on those devices' edges alone; every user left in that
    graph shares a device with someone.  A cluster's device count then covers
    all devices its members used, shared or not.
    """
    used = (raw(spark, base_dir, "logins").where(F.col("device_id").isNotNull())
            .select("user_id", "device_id").distinct())
    shared = (used.groupBy("device_id").agg(F.count(F.lit(1)).alias("_users"))
                  .where(F.col("_users") >= 2).select("device_id"))
    edges = (used.join(shared, "device_id")
                 .select(F.concat(F.lit("u:"), "user_id").alias("src"),
                         F.concat(F.lit("d:"), "device_id").alias("dst")))
    comp = connected_components(spark, edges)        # node, component
    members = (comp.where(F.col("node").startswith("u:"))
                   .select(F.expr("substring(node, 3)").alias("user_id"), "component"))
    sizes = members.groupBy("component").agg(F.min("user_id").alias("cluster_id"),
                                             F.count(F.lit(1)).alias("cluster_size"))
    devices = (members.join(used, "user_id").groupBy("component")
                      .agg(F.count_distinct("device_id").alias("devices")))
    return (members.join(sizes, "component").join(devices, "component")
                   .select("user_id", "cluster_id", "cluster_size", "devices"))


_JUDGED_SQL = """
WITH l AS (SELECT * FROM logins QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
hl AS (SELECT DISTINCT user_id, unnest(locations) AS v FROM login_history),
hd AS (SELECT DISTINCT user_id, unnest(devices) AS v FROM login_history),
j AS (
  SELECT l.*,
    (EXISTS (SELECT 1 FROM hl WHERE hl.user_id = l.user_id AND hl.v = l.location_id)
     OR EXISTS (SELECT 1 FROM l AS e WHERE e.user_id = l.user_id
                AND e.location_id IS NOT DISTINCT FROM l.location_id
                AND (e.{o1} < l.{o1} OR (e.{o1} = l.{o1} AND e.seq < l.seq)))) AS known_location,
    (EXISTS (SELECT 1 FROM hd WHERE hd.user_id = l.user_id AND hd.v = l.device_id)
     OR EXISTS (SELECT 1 FROM l AS e WHERE e.user_id = l.user_id
                AND e.device_id IS NOT DISTINCT FROM l.device_id
                AND (e.{o1} < l.{o1} OR (e.{o1} = l.{o1} AND e.seq < l.seq)))) AS known_device
  FROM l),
d AS (SELECT *, CASE WHEN known_location AND known_device THEN 'PASSED'
                     WHEN NOT known_location AND NOT known_device THEN 'UNKNOWN_LOCATION_AND_DEVICE'
                     WHEN known_location THEN 'UNKNOWN_LOCATION' ELSE 'UNKNOWN_DEVICE' END AS determination
      FROM j)
"""

LOGIN_DETERMINATION_SQL = _JUDGED_SQL.format(o1="event_ts") + """
SELECT transaction_id, user_id, known_location, known_device, determination FROM d"""

LOGIN_ALERTS_JOB_SQL = _JUDGED_SQL.format(o1="event_ts") + """
SELECT transaction_id, user_id, determination, event_ts, known_location, known_device
FROM d WHERE determination <> 'PASSED'"""

LOGIN_ALERTS_IN_ARRIVAL_ORDER_SQL = _JUDGED_SQL.format(o1="seq") + """
SELECT transaction_id, user_id, determination, event_ts, known_location, known_device
FROM d WHERE determination <> 'PASSED'"""

FIRST_SEEN_LOGINS_SQL = _JUDGED_SQL.format(o1="event_ts").replace(
    "FROM login_history", "FROM login_history WHERE false") + """
SELECT transaction_id, user_id, determination, event_ts, known_location, known_device
FROM d WHERE determination <> 'PASSED'"""

ALERT_SUMMARY_HOURLY_SQL = _JUDGED_SQL.format(o1="event_ts") + """
SELECT to_timestamp(floor(epoch_ms(event_ts) / 3600000) * 3600) AS hour_start, determination,
       count(*) AS alerts, count(DISTINCT user_id) AS users
FROM d WHERE determination <> 'PASSED' GROUP BY ALL"""

LOGIN_ALERT_QUALITY_SQL = _JUDGED_SQL.format(o1="event_ts") + """
SELECT determination, count(*) AS logins, count(fraud) AS reviewed, count(*) FILTER (WHERE fraud) AS frauds,
       count(*) FILTER (WHERE fraud) / nullif(count(fraud), 0) AS fraud_rate,
       count(*) FILTER (WHERE fraud) / nullif(sum(count(*) FILTER (WHERE fraud)) OVER (), 0) AS fraud_share
FROM d LEFT JOIN login_outcomes USING (transaction_id) GROUP BY determination"""

BOOTSTRAP_HISTORY_SQL = """
SELECT user_id,
  list_sort(list_distinct(list_filter(flatten(list(coalesce(locations, []))), lambda x: x IS NOT NULL))) AS locations,
  list_sort(list_distinct(list_filter(flatten(list(coalesce(devices, []))), lambda x: x IS NOT NULL))) AS devices
FROM login_history GROUP BY user_id"""

LOGIN_HISTORY_COMPACTION_SQL = """
WITH r AS (
  SELECT user_id, 'location' AS kind,
         unnest(CASE WHEN len(locations) > 0 THEN locations ELSE [NULL] END) AS value FROM login_history
  UNION ALL SELECT user_id, 'device',
         unnest(CASE WHEN len(devices) > 0 THEN devices ELSE [NULL] END) FROM login_history
  UNION ALL SELECT user_id, 'location', location_id FROM logins
  UNION ALL SELECT user_id, 'device', device_id FROM logins)
SELECT user_id,
  list_sort(coalesce(list(DISTINCT value) FILTER (WHERE kind = 'location' AND value IS NOT NULL), [])) AS locations,
  list_sort(coalesce(list(DISTINCT value) FILTER (WHERE kind = 'device' AND value IS NOT NULL), [])) AS devices
FROM r GROUP BY user_id"""
