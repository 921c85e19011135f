"""Stock trades: pricing by the latest recent quote and per-minute metrics.

A trade takes the newest quote of its stock from the three minutes strictly
before it (at equal quote times the later arrival wins).  Trades without one
are unpriced: they go to an error output and reach no metric.  Volume is net
quantity per stock and minute; account value sums the unit price of each
priced trade per account and minute (quantity is not part of it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_time, utc_day
from eventide.operators.joins import asof_within, broadcast_if_small
from eventide.operators.sequential import arrival_chunk, max_before
from eventide.operators.sketches import distinct_estimate
from eventide.plans.inputs import raw, records

QUOTE_LOOKBACK_SECONDS = 180
METRIC_WINDOW = "1 minute"
METRIC_WINDOW_MS = 60_000
METRIC_LATENESS_SECONDS = 60
TRADE_COLUMNS = ["seq", "account_id", "stock_id", "quantity", "stock_price",
                 "transaction_amount", "event_ts"]


def _money(c):
    """Prices carry two decimals; summing them as decimals keeps sums exact."""
    return c.cast("decimal(38,2)")


def price_trades(trades: DataFrame, prices: DataFrame,
                 lookback_seconds: float = QUOTE_LOOKBACK_SECONDS) -> DataFrame:
    """Every distinct trade with ``stock_price`` / ``transaction_amount`` (null
    when unpriced) and ``quote_ts``.  Redelivered rows of either input are
    dropped inside the join's single shuffle."""
    priced = asof_within(
        trades, prices, keys=["stock_id"], left_ts="event_ts", right_ts="event_ts",
        right_tiebreak="seq", right_cols={"stock_price": "price"},
        tolerance_seconds=lookback_seconds, matched_ts="quote_ts", distinct_inputs=True)
    return priced.withColumn("transaction_amount",
                             F.col("stock_price") * F.col("quantity"))


def all_trades_priced(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_trades(raw(spark, base_dir, "trades"), raw(spark, base_dir, "prices"))


def asof_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades that found a quote, with price and amount."""
    t = all_trades_priced(spark, base_dir)
    return t.where(F.col("quote_ts").isNotNull()).select(*TRADE_COLUMNS)


def asof_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """The error output of pricing: trades with no quote in the lookback."""
    t = all_trades_priced(spark, base_dir)
    return t.where(F.col("quote_ts").isNull()).select(*TRADE_COLUMNS)


def trade_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trade projected to its volume and unit-value measures (0.0 unpriced)."""
    t = all_trades_priced(spark, base_dir)
    return t.select("seq", "stock_id", "quantity", "account_id",
                    F.coalesce(F.col("stock_price"), F.lit(0.0)).alias("value"), "event_ts")


def _priced(spark, base_dir):
    return all_trades_priced(spark, base_dir).where(F.col("quote_ts").isNotNull())


def stock_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net quantity per stock and minute over priced trades."""
    p = _priced(spark, base_dir)
    return (p.groupBy("stock_id", F.window("event_ts", METRIC_WINDOW).alias("w"))
             .agg(F.sum("quantity").cast("long").alias("quantity"))
             .select("stock_id", "quantity", F.lit(METRIC_WINDOW_MS).cast("long").alias("duration_ms"),
                     F.col("w.start").alias("window_start")))


def account_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of unit prices per account and minute over priced trades."""
    p = _priced(spark, base_dir)
    return (p.groupBy("account_id", F.window("event_ts", METRIC_WINDOW).alias("w"))
             .agg(F.sum(_money(F.col("stock_price"))).cast("double").alias("value"))
             .select("account_id", "value", F.lit(METRIC_WINDOW_MS).cast("long").alias("duration_ms"),
                     F.col("w.start").alias("window_start")))


def account_transaction_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traded amount (price times signed quantity) per account and minute."""
    p = _priced(spark, base_dir)
    amount = _money(F.col("stock_price")) * F.col("quantity")
    return (p.groupBy("account_id", F.window("event_ts", METRIC_WINDOW).alias("w"))
             .agg(F.sum(amount).cast("double").alias("value"),
                  F.count(F.lit(1)).alias("trades"))
             .select("account_id", F.col("w.start").alias("window_start"), "value",
                     "trades", F.lit(METRIC_WINDOW_MS).cast("long").alias("duration_ms")))


def unpriced_trade_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock and hour: trades, unpriced trades and their share."""
    t = all_trades_priced(spark, base_dir)
    return (t.groupBy("stock_id", floor_time("event_ts", 3600).alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("trades"),
                  F.sum(F.col("quote_ts").isNull().cast("long")).alias("unpriced"))
             .withColumn("share", F.col("unpriced") / F.col("trades")))


def stock_metrics(priced: DataFrame, lateness_seconds: float = METRIC_LATENESS_SECONDS,
                  chunk=None) -> DataFrame:
    """Volume and account metrics of priced trades, as a stream with a
    one-minute watermark over priced trades in arrival order would publish them.

    A priced trade is left out when its window has ended at least
    ``lateness_seconds`` before the newest priced trade that arrived before it.
    """
    wm = max_before(priced, "seq", F.col("event_ts"), "_wm", chunk=chunk)
    w_end = floor_time("event_ts", 60) + F.expr("INTERVAL 1 MINUTE")
    kept = wm.where(F.col("_wm").isNull() |
                    (F.unix_micros(w_end) > F.unix_micros("_wm") - int(lateness_seconds * 1e6)))
    kept = kept.withColumn("window_start", floor_time("event_ts", 60))
    volume = (kept.groupBy("stock_id", "window_start")
                  .agg(F.sum("quantity").cast("double").alias("value"))
                  .select(F.lit("volume").alias("metric"), F.col("stock_id").alias("metric_key"),
                          "window_start", "value"))
    account = (kept.groupBy("account_id", "window_start")
                   .agg(F.sum(_money(F.col("stock_price"))).cast("double").alias("value"))
                   .select(F.lit("account").alias("metric"), F.col("account_id").alias("metric_key"),
                           "window_start", "value"))
    return volume.unionByName(account).withColumn(
        "duration_ms", F.lit(METRIC_WINDOW_MS).cast("long"))


def stock_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices every trade and publishes both per-minute metrics."""
    chunk = arrival_chunk(raw(spark, base_dir, "trades"), "seq")
    # Priced trades feed two metrics and the watermark scan: stage them once
    # in the checkpoint folder instead of pricing three times.
    return stock_metrics(_priced(spark, base_dir).checkpoint(), chunk=chunk)


def retained_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes still held when both streams end.

    Event time stands at the smaller of the two streams' newest times; a quote
    is forgotten three minutes after its own time, and a later arrival at the
    same stock and time replaces an earlier one.
    """
    t = records(spark, base_dir, "trades")
    p = records(spark, base_dir, "prices")
    t_max = t.agg(F.max("event_ts")).first()[0]
    p_max = p.agg(F.max("event_ts")).first()[0]
    if t_max is None or p_max is None:
        return p.limit(0).select("stock_id", "event_ts", "price", "seq")
    horizon = min(t_max, p_max)
    held = p.where(F.col("event_ts") + F.expr(f"INTERVAL {QUOTE_LOOKBACK_SECONDS} SECONDS")
                   >= F.lit(horizon))
    return (held.groupBy("stock_id", "event_ts")
                .agg(F.max_by(F.struct("price", "seq"), "seq").alias("q"))
                .select("stock_id", "event_ts", F.col("q.price").alias("price"),
                        F.col("q.seq").alias("seq")))


def trades_ingest_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trades, each marked valid or quarantined with a reason.

    A stock is listed when the quote table names it; the listed-stock set is
    broadcast only after its size is checked.
    """
    t = records(spark, base_dir, "trades")
    listed = raw(spark, base_dir, "prices").select("stock_id").where(
        F.col("stock_id").isNotNull()).distinct().withColumn("_listed", F.lit(True))
    listed, _ = broadcast_if_small(listed, 1_000_000)
    j = t.join(listed, on="stock_id", how="left")
    complete = F.lit(True)
    for c in ["seq", "account_id", "stock_id", "quantity", "event_ts"]:
        complete = complete & F.col(c).isNotNull()
    is_listed = F.col("_listed").isNotNull()
    reason = (F.when(~is_listed, F.lit("unlisted_stock"))
               .when(~complete, F.lit("missing_value")))
    return j.select("seq", "account_id", "stock_id", "quantity", "event_ts",
                    reason.isNull().alias("valid"), reason.alias("reason"))


def approx_quantity_quantiles(spark: SparkSession, base_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile quantity per stock and hour.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy) and merges partial summaries across tasks.
    """
    t = records(spark, base_dir, "trades")
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("stock_id", floor_time("event_ts", 3600).alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("trades"), q.alias("q"))
             .select("stock_id", "hour_start", "trades",
                     F.col("q")[0].cast("int").alias("p50"),
                     F.col("q")[1].cast("int").alias("p90"),
                     F.col("q")[2].cast("int").alias("p99")))


def approx_distinct_accounts_by_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct accounts per stock and UTC day, with exact trade counts."""
    t = records(spark, base_dir, "trades")
    return (t.groupBy("stock_id", utc_day("event_ts").alias("day"))
             .agg(distinct_estimate("account_id").alias("accounts_estimate"),
                  F.count(F.lit(1)).alias("trades")))


def quote_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute price bars per stock from its quotes: open, high, low, close.

    Bad ticks (a price of 0 or below) are left out.  Open and close are the
    first and last quote by (time, arrival offset), so a later arrival at the
    same instant closes the bar.  A partial aggregate per map task keeps the
    shuffle to one row per (stock, minute, task).
    """
    q = records(spark, base_dir, "prices").where(F.col("price") > 0)
    order = F.struct("event_ts", "seq")
    return (q.groupBy("stock_id", floor_time("event_ts", 60).alias("window_start"))
             .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                  F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                  F.count(F.lit(1)).alias("quotes")))


def _each_day(rows: DataFrame, keys: list[str], horizon) -> DataFrame:
    """Repeats each row of a key on every day up to the day before its next row,
    and the last one up to ``horizon``."""
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), horizon)
    held = rows.withColumn("_until", F.least(until, horizon)).where(F.col("day") <= F.col("_until"))
    return held.withColumn("day", F.explode(F.sequence("day", "_until"))).drop("_until")


def portfolio_valuation_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account's holding of each stock at the end of each trading day, at
    the stock's last valid quote so far.

    Trades and quotes are first reduced to one row per day, so the ordered steps
    see at most as many rows of a key as the period has days.
    """
    day = utc_day("event_ts").alias("day")
    trades, prices = raw(spark, base_dir, "trades"), raw(spark, base_dir, "prices")
    trading_days = trades.select(day).distinct()
    horizon = trades.select(F.max(utc_day("event_ts"))).scalar()
    holding = ["account_id", "stock_id"]
    so_far = Window.partitionBy(*holding).orderBy("day")
    positions = (records(spark, base_dir, "trades").groupBy(*holding, day).agg(F.sum("quantity").alias("bought"))
                 .withColumn("position", F.sum("bought").over(so_far)).drop("bought"))
    closes = prices.where("price > 0").groupBy("stock_id", day).agg(
        F.max_by("price", F.struct("event_ts", "seq")).alias("close_price"))
    held = _each_day(positions, holding, horizon).join(trading_days, "day", "left_semi")
    return (held.join(_each_day(closes, ["stock_id"], horizon), ["stock_id", "day"], "left")
                .select(*holding, "day", "position", "close_price",
                        (F.col("position") * F.col("close_price")).alias("market_value")))



# DuckDB statements stating what the queries above return (brute force).
_PRICED_SQL = """
WITH t AS (SELECT DISTINCT * FROM trades), p AS (SELECT DISTINCT * FROM prices),
c AS (
  SELECT t.seq AS tseq, p.price, p.event_ts AS quote_ts,
         row_number() OVER (PARTITION BY t.seq ORDER BY p.event_ts DESC, p.seq DESC) AS rn
  FROM t JOIN p ON p.stock_id = t.stock_id
   AND p.event_ts >= t.event_ts - INTERVAL 3 MINUTE AND p.event_ts < t.event_ts),
pt AS (
  SELECT t.seq, t.account_id, t.stock_id, t.quantity, c.price AS stock_price,
         c.price * t.quantity AS transaction_amount, t.event_ts, c.quote_ts
  FROM t LEFT JOIN c ON c.tseq = t.seq AND c.rn = 1)
"""

ASOF_JOIN_SQL = _PRICED_SQL + """
SELECT seq, account_id, stock_id, quantity, stock_price, transaction_amount, event_ts
FROM pt WHERE quote_ts IS NOT NULL"""

ASOF_UNMATCHED_SQL = _PRICED_SQL + """
SELECT seq, account_id, stock_id, quantity, stock_price, transaction_amount, event_ts
FROM pt WHERE quote_ts IS NULL"""

TRADE_MEASURES_SQL = _PRICED_SQL + """
SELECT seq, stock_id, quantity, account_id, coalesce(stock_price, 0.0) AS value, event_ts FROM pt"""

_MINUTE = "to_timestamp(floor(epoch_ms(event_ts) / 60000) * 60)"

STOCK_VOLUME_SQL = _PRICED_SQL + f"""
SELECT stock_id, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(60000 AS BIGINT) AS duration_ms,
       {_MINUTE} AS window_start
FROM pt WHERE quote_ts IS NOT NULL GROUP BY ALL"""

ACCOUNT_VALUE_SQL = _PRICED_SQL + f"""
SELECT account_id, CAST(sum(CAST(stock_price AS DECIMAL(38,2))) AS DOUBLE) AS value,
       CAST(60000 AS BIGINT) AS duration_ms, {_MINUTE} AS window_start
FROM pt WHERE quote_ts IS NOT NULL GROUP BY account_id, window_start"""

ACCOUNT_TRANSACTION_VALUE_SQL = _PRICED_SQL + f"""
SELECT account_id, {_MINUTE} AS window_start,
       CAST(sum(CAST(stock_price AS DECIMAL(38,2)) * quantity) AS DOUBLE) AS value,
       count(*) AS trades, CAST(60000 AS BIGINT) AS duration_ms
FROM pt WHERE quote_ts IS NOT NULL GROUP BY account_id, window_start"""

UNPRICED_TRADE_SHARE_SQL = _PRICED_SQL + """
SELECT stock_id, to_timestamp(floor(epoch_ms(event_ts) / 3600000) * 3600) AS hour_start,
       count(*) AS trades, count(*) FILTER (WHERE quote_ts IS NULL) AS unpriced,
       count(*) FILTER (WHERE quote_ts IS NULL) / count(*) AS share
FROM pt GROUP BY ALL"""

STOCK_METRICS_JOB_SQL = _PRICED_SQL + f""",
pr AS (SELECT *, max(event_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
       FROM pt WHERE quote_ts IS NOT NULL),
kept AS (SELECT *, {_MINUTE} AS window_start FROM pr
         WHERE wm IS NULL OR {_MINUTE} + INTERVAL 1 MINUTE > wm - INTERVAL 1 MINUTE)
SELECT 'volume' AS metric, stock_id AS metric_key, window_start, CAST(sum(quantity) AS DOUBLE) AS value,
       CAST(60000 AS BIGINT) AS duration_ms FROM kept GROUP BY stock_id, window_start
UNION ALL
SELECT 'account', account_id, window_start, CAST(sum(CAST(stock_price AS DECIMAL(38,2))) AS DOUBLE),
       CAST(60000 AS BIGINT) FROM kept GROUP BY account_id, window_start"""

RETAINED_PRICES_SQL = """
WITH t AS (SELECT DISTINCT * FROM trades), p AS (SELECT DISTINCT * FROM prices),
w AS (SELECT least((SELECT max(event_ts) FROM t), (SELECT max(event_ts) FROM p)) AS w)
SELECT stock_id, event_ts, arg_max(price, seq) AS price, max(seq) AS seq
FROM p, w WHERE p.event_ts + INTERVAL 3 MINUTE >= w.w GROUP BY stock_id, event_ts"""

TRADES_INGEST_VALIDATE_SQL = """
WITH t AS (SELECT DISTINCT * FROM trades),
l AS (SELECT DISTINCT stock_id FROM prices WHERE stock_id IS NOT NULL),
r AS (SELECT t.*, CASE WHEN l.stock_id IS NULL THEN 'unlisted_stock'
                       WHEN t.seq IS NULL OR t.account_id IS NULL OR t.quantity IS NULL
                         OR t.event_ts IS NULL THEN 'missing_value' END AS reason
      FROM t LEFT JOIN l ON l.stock_id = t.stock_id)
SELECT seq, account_id, stock_id, quantity, event_ts, reason IS NULL AS valid, reason FROM r"""

QUOTE_BARS_SQL = """
SELECT stock_id, to_timestamp(floor(epoch_ms(event_ts) / 60000) * 60) AS window_start,
       arg_min(price, (event_ts, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (event_ts, seq)) AS close, count(*) AS quotes
FROM (SELECT DISTINCT * FROM prices) WHERE price > 0 GROUP BY 1, 2"""

PORTFOLIO_VALUATION_DAILY_SQL = """WITH t AS (SELECT DISTINCT *, CAST(event_ts AS DATE) AS day FROM trades),
d AS (SELECT DISTINCT day FROM t),
h AS (SELECT account_id, stock_id, d.day, CAST(sum(quantity) AS BIGINT) AS position
      FROM t JOIN d ON t.day <= d.day GROUP BY ALL),
q AS (SELECT stock_id, d.day, price,
             row_number() OVER (PARTITION BY stock_id, d.day ORDER BY event_ts DESC, seq DESC) AS place
      FROM (SELECT DISTINCT * FROM prices WHERE price > 0) p JOIN d ON CAST(p.event_ts AS DATE) <= d.day)
SELECT account_id, h.stock_id, h.day, position, price AS close_price, position * price AS market_value
FROM h LEFT JOIN q ON q.stock_id = h.stock_id AND q.day = h.day AND place = 1"""
