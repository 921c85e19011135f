"""The learned scores: held-out accuracy, an injected anomaly, and risk ordering."""

import datetime as dt

from pyspark.sql import functions as F

from compare import data_dir
from eventide.plans import models, stocks


def test_price_forecast_runs_and_is_held_out(spark):
    out = models.price_forecast(spark, data_dir("sf0.01"))
    test = out.where((F.col("split") == "test") & F.col("actual").isNotNull())
    stats = test.agg(F.count(F.lit(1)).alias("n"),
                     F.sqrt(F.avg((F.col("forecast") - F.col("actual")) ** 2)).alias("rmse"),
                     F.sqrt(F.avg((F.col("naive_forecast") - F.col("actual")) ** 2)).alias("naive")).first()
    assert stats.n > 0
    # Every minute with a valid quote has a forecast, the first of a stock too.
    assert out.where("forecast is not null").count() == stocks.quote_bars(spark, data_dir("sf0.01")).count()
    # A regression on returns must not be much worse than carrying the last close.
    assert stats.rmse <= stats.naive * 1.05


def test_signal_anomaly_flags_an_injected_stall(spark, tmp_path_factory):
    # Made-up signal events: regular 25 s phase changes, one hour slowed to 5 min.
    t0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    rows, seq = [], 0
    for hour in range(12):
        step = 300 if hour == 7 else 25
        for s in range(0, 3600, step):
            rows.append(("x", f"e{seq}", t0 + dt.timedelta(hours=hour, seconds=s), seq % 8 + 1, seq))
            seq += 1
    from eventide.sources.tables import SCHEMAS
    folder = str(tmp_path_factory.mktemp("signals"))
    spark.createDataFrame(rows, SCHEMAS["phase_events"]).write.parquet(folder + "/phase_events.parquet")
    out = models.signal_anomaly_model(spark, folder)
    flagged = {r.hour_start.hour for r in out.where("hour_anomalous").collect()}
    assert flagged == {7}


def test_login_risk_scores_new_values_higher(spark):
    out = models.login_risk_model(spark, data_dir("sf0.01"))
    avg = {r.determination: r.s for r in
           out.groupBy("determination").agg(F.avg("risk_score").alias("s")).collect()}
    assert avg["UNKNOWN_LOCATION_AND_DEVICE"] > avg["PASSED"]
    assert out.select("transaction_id").distinct().count() == out.count()
    ranks = [r.risk_rank for r in out.select("risk_rank").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
