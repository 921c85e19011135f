"""Learned scores over the event tables: signal timing anomalies, login risk,
and next-minute price forecasts.

All three are fitted on the cluster: the anomaly and risk models are
frequency and robust-deviation statistics computed by aggregation; the price
forecast is an MLlib linear regression over lagged bar features, trained on
the earlier part of the period and evaluated on the later part.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import bucket_of, floor_time
from eventide.operators.ranking import global_position
from eventide.operators.sequential import running_aggregate, time_bucket_seconds
from eventide.plans import logins, signals, stocks
from eventide.plans.inputs import raw, records

ROBUST_Z_LIMIT = 3.5
MAD_TO_SIGMA = 1.4826
MIN_SPREAD_SHARE = 0.05
TRAIN_SHARE = 0.8


def _robust_z(df: DataFrame, value: str, group: list[str], out: str) -> DataFrame:
    """Robust z-score of ``value`` against its group's median and MAD."""
    med = df.groupBy(*group).agg(F.percentile_approx(value, 0.5, 10_000).alias("_med"))
    dev = df.join(med, group).withColumn("_dev", F.abs(F.col(value) - F.col("_med")))
    mad = dev.groupBy(*group).agg(F.percentile_approx("_dev", 0.5, 10_000).alias("_mad"))
    scored = dev.join(mad, group)
    # A perfectly regular group has no spread; floor it at a share of the median.
    spread = F.greatest(F.col("_mad"), F.abs(F.col("_med")) * MIN_SPREAD_SHARE, F.lit(1e-9))
    z = (F.col(value) - F.col("_med")) / (spread * MAD_TO_SIGMA)
    return scored.withColumn(out, z).withColumnRenamed("_med", out + "_median").drop("_dev", "_mad")


def signal_anomaly_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per intersection and hour: phase-change timing against the intersection's norm.

    The norm is learned per intersection as the median and median absolute
    deviation of its hourly mean gap between phase changes (events in event
    time, one per instant).  An hour is anomalous beyond a robust z of 3.5; an
    intersection is anomalous when its median gap deviates that far from the
    other intersections' medians.
    """
    pairs = signals._in_time_order(spark, base_dir).where(F.col("prev_event_ts").isNotNull())
    gaps = pairs.withColumn("gap_ms", (F.unix_micros("event_ts") - F.unix_micros("prev_event_ts")) / 1000)
    hourly = (gaps.groupBy("intersection_id", floor_time("event_ts", 3600).alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("changes"), F.avg("gap_ms").alias("mean_gap_ms"),
                       F.avg((F.col("phase") == 0).cast("double")).alias("emergency_share")))
    hours = _robust_z(hourly, "mean_gap_ms", ["intersection_id"], "hour_z")
    per_site = hours.groupBy("intersection_id").agg(F.first("hour_z_median").alias("site_gap_ms"))
    sites = _robust_z(per_site.withColumn("_all", F.lit(0)), "site_gap_ms", ["_all"], "site_z")
    return (hours.join(sites.select("intersection_id", "site_gap_ms", "site_z"), "intersection_id")
                 .select("intersection_id", "hour_start", "changes", "mean_gap_ms", "emergency_share",
                         F.col("hour_z_median").alias("norm_gap_ms"), "hour_z",
                         (F.abs("hour_z") > ROBUST_Z_LIMIT).alias("hour_anomalous"),
                         "site_gap_ms", "site_z",
                         (F.abs("site_z") > ROBUST_Z_LIMIT).alias("site_anomalous")))


def login_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """A risk score per login: how unlikely its location and device are for the user.

    With n earlier logins of the user and k of them at this location (stored
    history counts as one earlier sighting), the location's probability is
    (k + 1) / (n + 2), likewise for the device; the score adds their negative
    logs and the log of how many users share the device.  Logins are ranked
    by score, highest first; alerts carry their label.
    """
    lg = records(spark, base_dir, "logins")
    order = ["event_ts", "seq"]
    piece = bucket_of("event_ts", time_bucket_seconds(raw(spark, base_dir, "logins"), "event_ts"))
    one = F.lit(1).cast("long")
    scored = running_aggregate(lg, ["user_id"], order, piece, sums={"_n": one}, include_current=False)
    scored = running_aggregate(scored, ["user_id", "location_id"], order, piece,
                               sums={"_k_loc": one}, include_current=False)
    scored = running_aggregate(scored, ["user_id", "device_id"], order, piece,
                               sums={"_k_dev": one}, include_current=False)
    hist = raw(spark, base_dir, "login_history")
    hl = hist.select("user_id", F.explode("locations").alias("location_id")).distinct() \
             .withColumn("_h_loc", F.lit(1))
    hd = hist.select("user_id", F.explode("devices").alias("device_id")).distinct() \
             .withColumn("_h_dev", F.lit(1))
    sharing = (lg.where(F.col("device_id").isNotNull()).groupBy("device_id")
                 .agg(F.count_distinct("user_id").alias("device_users")))
    j = (scored.join(hl, ["user_id", "location_id"], "left").join(hd, ["user_id", "device_id"], "left")
               .join(sharing, "device_id", "left"))
    k_loc = F.col("_k_loc") + F.coalesce("_h_loc", F.lit(0))
    k_dev = F.col("_k_dev") + F.coalesce("_h_dev", F.lit(0))
    n = F.col("_n") + F.lit(1)
    score = (-F.log((k_loc + 1) / (n + 2)) - F.log((k_dev + 1) / (n + 2))
             + F.log(F.coalesce("device_users", F.lit(1))))
    judged = logins.judge_logins(lg, hist).select("transaction_id", "determination")
    out = (j.withColumn("risk_score", score).join(judged, "transaction_id")
            .select("transaction_id", "user_id", "event_ts", "determination",
                    F.col("_n").alias("earlier_logins"), k_loc.alias("location_sightings"),
                    k_dev.alias("device_sightings"), F.coalesce("device_users", F.lit(0)).alias("device_users"),
                    "risk_score"))
    return global_position(out, [F.desc("risk_score"), F.asc("transaction_id")], out="risk_rank")


def minute_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock and minute with a quote: close, the two closes before it however
    old (its own where there is none), net flow and trade count, and the next
    minute's close (the label)."""
    bars = stocks.quote_bars(spark, base_dir).withColumn(
        "m", (F.unix_micros("window_start") / 60_000_000).cast("long"))
    flow = (records(spark, base_dir, "trades")
            .groupBy("stock_id", (F.floor(F.unix_micros("event_ts") / 60_000_000)).cast("long").alias("m"))
            .agg(F.sum("quantity").cast("double").alias("net_flow"),
                 F.count(F.lit(1)).cast("double").alias("trades")))
    by_minute = Window.partitionBy("stock_id").orderBy("m")
    f = (bars.select("stock_id", "m", "window_start", "close")
             .withColumn("close_1", F.coalesce(F.lag("close").over(by_minute), "close"))
             .withColumn("close_2", F.coalesce(F.lag("close", 2).over(by_minute), "close_1"))
             .withColumn("next_close", F.when(F.lead("m").over(by_minute) == F.col("m") + 1,
                                              F.lead("close").over(by_minute)))
             .join(flow, ["stock_id", "m"], "left")
             .fillna(0.0, subset=["net_flow", "trades"]))
    return (f.withColumn("ret_0", F.col("close") / F.col("close_1") - 1)
             .withColumn("ret_1", F.col("close_1") / F.col("close_2") - 1)
             .withColumn("next_ret", F.col("next_close") / F.col("close") - 1))


def price_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-minute close per stock and minute from recent returns and trade flow.

    A linear regression on the last two one-minute returns, the signed trade
    flow and the trade count predicts the next return; it is fitted on the
    first 80 % of the period's minutes and applied to all of them (``split``
    tells which).  ``naive_forecast`` is the last close, the baseline a
    forecast has to beat.
    """
    f = minute_features(spark, base_dir).checkpoint()
    lo, hi = f.agg(F.min("m"), F.max("m")).first()
    if lo is None:
        return f.limit(0)
    cut = lo + int((hi - lo) * TRAIN_SHARE)
    f = f.withColumn("split", F.when(F.col("m") <= cut, F.lit("train")).otherwise(F.lit("test")))
    assembler = VectorAssembler(inputCols=["ret_0", "ret_1", "net_flow", "trades"],
                                outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="next_ret", predictionCol="pred_ret",
                           regParam=0.01, elasticNetParam=0.0)
    train = f.where((F.col("split") == "train") & F.col("next_ret").isNotNull())
    model = Pipeline(stages=[assembler, reg]).fit(train)
    scored = model.transform(f)
    return scored.select(
        "stock_id", "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("forecast_for"),
        F.col("close").alias("last_close"),
        (F.col("close") * (1 + F.col("pred_ret"))).alias("forecast"),
        F.col("close").alias("naive_forecast"),
        F.col("next_close").alias("actual"), "split")
