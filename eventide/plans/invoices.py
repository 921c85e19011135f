"""Invoices converted to USD with published exchange-rate lists.

A rate list holds USD per one unit of each quoted currency.  The rate in
force for a currency at time t is its newest entry published at or before t
(newest by publication time, then list id); entries never expire, so a
currency missing from the latest list keeps its older rate.  Without a rate,
the amount is taken 1:1 and ``rate_found`` is false.  Currencies match as
written: case and spaces matter, and null matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import utc_day
from eventide.operators.joins import asof_dimension, broadcast_if_small, validity_intervals
from eventide.plans.inputs import raw, records

TARGET_CURRENCY = "USD"
INVOICE_COLUMNS = ["organization_id", "id", "currency", "amount", "created_at", "settled_at"]
CONVERTED_COLUMNS = ["organization_id", "id", "source_currency", "source_amount",
                     "converted_currency", "converted_amount", "created_at", "settled_at",
                     "rate_found"]


def rate_list_entries(snapshots: DataFrame) -> DataFrame:
    """One row per entry of each distinct published list, with its 1-based position."""
    return snapshots.select(
        "snapshot_id", "published_ts",
        F.posexplode("rates").alias("_pos", "_rate"),
    ).select("snapshot_id", "published_ts", (F.col("_pos") + 1).cast("int").alias("position"),
             F.col("_rate.currency").alias("currency"), F.col("_rate.ratio").alias("ratio"))


def rate_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable entries: every list once, entries with a ratio."""
    return rate_list_entries(records(spark, base_dir, "rate_snapshots")).where(
        F.col("ratio").isNotNull())


def explode_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per entry of each distinct published rate list, null ratios kept."""
    return rate_list_entries(records(spark, base_dir, "rate_snapshots"))


def current_rates(entries: DataFrame) -> DataFrame:
    """The newest entry of each currency over all lists."""
    newest = F.max_by(F.struct("ratio", "published_ts", "snapshot_id"),
                      F.struct("published_ts", "snapshot_id"))
    return (entries.groupBy("currency").agg(newest.alias("r"))
                   .select("currency", "r.ratio", "r.published_ts", "r.snapshot_id"))


def latest_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each quoted currency's newest rate entry over all lists."""
    return current_rates(rate_entries(spark, base_dir))


def invoice_time() -> Column:
    """An invoice converts at settlement, or at creation while still open."""
    return F.coalesce(F.col("settled_at"), F.col("created_at"))


def _converted(df: DataFrame) -> DataFrame:
    found = F.col("_ratio").isNotNull()
    return df.select(
        "organization_id", "id", F.col("currency").alias("source_currency"),
        F.col("amount").alias("source_amount"),
        F.lit(TARGET_CURRENCY).alias("converted_currency"),
        (F.col("amount") * F.when(found, F.col("_ratio")).otherwise(F.lit(1.0)))
        .alias("converted_amount"),
        "created_at", "settled_at", found.alias("rate_found"))


def convert_at_latest(invoices: DataFrame, entries: DataFrame) -> DataFrame:
    rates = current_rates(entries).select("currency", F.col("ratio").alias("_ratio"))
    rates, _ = broadcast_if_small(rates, 100_000)
    return _converted(invoices.join(rates, on="currency", how="left"))


def convert_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct invoice at the newest rate of its currency."""
    return convert_at_latest(raw(spark, base_dir, "invoices").distinct(),
                             rate_entries(spark, base_dir))


def convert_in_force(invoices: DataFrame, entries: DataFrame, at: Column) -> DataFrame:
    """Every invoice at the rate of its currency in force at time ``at``."""
    intervals = validity_intervals(entries.where(F.col("currency").isNotNull()), ["currency"],
                                   "published_ts", "snapshot_id", ["ratio"])
    joined = asof_dimension(invoices, intervals, ["currency"], at, ["ratio"])
    return _converted(joined.withColumnRenamed("ratio", "_ratio"))


def invoice_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct invoice at the rate in force when it settled (or was created)."""
    return convert_in_force(raw(spark, base_dir, "invoices").distinct(),
                            rate_entries(spark, base_dir), invoice_time())


def enrich_with_rate_map(invoices: DataFrame, entries: DataFrame, at: Column) -> DataFrame:
    """Each invoice with the whole map of rates in force at ``at`` (empty before any).

    Invoices must be distinct rows: the matches of one invoice (one per
    currency in force) are gathered back by grouping on all its columns, which
    after ``distinct()`` and a broadcast join needs no further shuffle.
    """
    intervals = validity_intervals(entries.where(F.col("currency").isNotNull()), ["currency"],
                                   "published_ts", "snapshot_id", ["ratio"]
                                   ).withColumnRenamed("currency", "rate_currency")
    joined = asof_dimension(invoices, intervals, [], at, ["rate_currency", "ratio"])
    entry = F.when(F.col("valid_from").isNotNull(),
                   F.struct(F.col("rate_currency").alias("key"), F.col("ratio").alias("value")))
    return (joined.groupBy(*invoices.columns)
                  .agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("conversions")))


def broadcast_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct invoice with the map of rates in force at its time."""
    return enrich_with_rate_map(raw(spark, base_dir, "invoices").distinct(),
                                rate_entries(spark, base_dir), invoice_time())


def current_versions(invoices: DataFrame) -> DataFrame:
    """One row per invoice id: its settled version if any (latest settlement,
    then largest amount), else its open version (largest amount)."""
    rank = F.struct(F.col("settled_at").isNotNull(), F.col("settled_at"),
                    F.col("amount").isNotNull(), F.col("amount"),
                    F.col("organization_id"), F.col("currency"), F.col("created_at"))
    row = F.struct(*[F.col(c) for c in INVOICE_COLUMNS if c != "id"])
    return (invoices.groupBy("id").agg(F.max_by(row, rank).alias("v"))
                    .select("id", "v.*"))


def with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.when(F.col("settled_at").isNotNull(), F.lit("settled"))
                                    .otherwise(F.lit("open")))


def invoice_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The invoice table after merging every delivered row: one current row per id."""
    cur = current_versions(raw(spark, base_dir, "invoices"))
    return with_status(cur).select("id", "organization_id", "currency", "amount", "created_at",
                                   "settled_at", "status")


def invoice_usd_totals_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per organization and settlement day: settled invoices and their USD total."""
    settled = current_versions(raw(spark, base_dir, "invoices")).where(
        F.col("settled_at").isNotNull())
    conv = convert_in_force(settled, rate_entries(spark, base_dir), F.col("settled_at"))
    return (conv.groupBy("organization_id", utc_day("settled_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("invoices"),
                     F.sum("converted_amount").alias("usd_total"),
                     F.sum((~F.col("rate_found")).cast("long")).alias("unrated")))


def unrated_currency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice currency values no rate entry names, with their invoices and money."""
    rated = rate_entries(spark, base_dir).select("currency").distinct()
    rated, _ = broadcast_if_small(rated, 100_000)
    inv = raw(spark, base_dir, "invoices").distinct()
    unrated = inv.join(rated, on="currency", how="left_anti")
    return (unrated.groupBy("currency")
                   .agg(F.count(F.lit(1)).alias("invoices"),
                        F.count_distinct("id").alias("distinct_ids"),
                        F.sum(F.col("amount").cast("decimal(38,2)")).cast("double")
                        .alias("amount_total")))


# DuckDB statements stating what the queries above return.
_ENTRIES = """s AS (SELECT * FROM rate_snapshots QUALIFY row_number() OVER (PARTITION BY snapshot_id) = 1),
x AS (SELECT snapshot_id, published_ts, unnest(rates) AS r,
             unnest(range(1, len(rates) + 1)) AS position FROM s),
en AS (SELECT snapshot_id, published_ts, position, r.currency AS currency, r.ratio AS ratio FROM x
       WHERE r.ratio IS NOT NULL)"""

EXPLODE_RATES_SQL = f"""WITH {_ENTRIES}
SELECT snapshot_id, published_ts, CAST(position AS INTEGER) AS position,
       r.currency AS currency, r.ratio AS ratio FROM x"""

LATEST_RATES_SQL = f"""WITH {_ENTRIES}
SELECT currency, ratio, published_ts, snapshot_id FROM en
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY published_ts DESC, snapshot_id DESC) = 1"""

_CONVERT = """
SELECT organization_id, id, currency AS source_currency, amount AS source_amount,
       'USD' AS converted_currency, amount * coalesce(ratio, 1.0) AS converted_amount,
       created_at, settled_at, ratio IS NOT NULL AS rate_found FROM c"""

CONVERT_CURRENCY_SQL = f"""WITH {_ENTRIES},
l AS (SELECT currency, ratio FROM en QUALIFY row_number() OVER
      (PARTITION BY currency ORDER BY published_ts DESC, snapshot_id DESC) = 1),
c AS (SELECT i.*, l.ratio FROM (SELECT DISTINCT * FROM invoices) i
      LEFT JOIN l ON l.currency = i.currency)""" + _CONVERT

_IN_FORCE = """
c AS (SELECT i.*, (SELECT e.ratio FROM en e WHERE e.currency = i.currency
                   AND e.published_ts <= coalesce(i.settled_at, i.created_at)
                   ORDER BY e.published_ts DESC, e.snapshot_id DESC LIMIT 1) AS ratio
      FROM (SELECT DISTINCT * FROM invoices) i)"""

INVOICE_CONVERSION_JOB_SQL = f"WITH {_ENTRIES}, {_IN_FORCE}" + _CONVERT

BROADCAST_ENRICH_SQL = f"""WITH {_ENTRIES},
i AS (SELECT DISTINCT * FROM invoices),
m AS (SELECT i.organization_id, i.id, i.currency, i.amount, i.created_at, i.settled_at, e.currency AS k,
             e.ratio AS v, row_number() OVER (PARTITION BY i.organization_id, i.id, i.currency, i.amount,
               i.created_at, i.settled_at, e.currency
               ORDER BY e.published_ts DESC, e.snapshot_id DESC) AS rn
      FROM i JOIN en e ON e.published_ts <= coalesce(i.settled_at, i.created_at))
SELECT i.*, coalesce((SELECT map_from_entries(list((m.k, m.v) ORDER BY m.k)) FROM m
                      WHERE m.rn = 1 AND m.id = i.id AND m.organization_id = i.organization_id
                        AND m.currency IS NOT DISTINCT FROM i.currency
                        AND m.amount IS NOT DISTINCT FROM i.amount
                        AND m.created_at = i.created_at
                        AND m.settled_at IS NOT DISTINCT FROM i.settled_at), MAP {{}}) AS conversions
FROM i"""

_CURRENT = """cur AS (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY settled_at IS NOT NULL DESC, settled_at DESC, amount IS NOT NULL DESC, amount DESC,
             organization_id DESC, currency DESC, created_at DESC) = 1)"""

INVOICE_UPSERT_SQL = f"""WITH {_CURRENT}
SELECT id, organization_id, currency, amount, created_at, settled_at,
       CASE WHEN settled_at IS NOT NULL THEN 'settled' ELSE 'open' END AS status FROM cur"""

INVOICE_USD_TOTALS_DAILY_SQL = f"""WITH {_ENTRIES}, {_CURRENT},
c AS (SELECT i.*, (SELECT e.ratio FROM en e WHERE e.currency = i.currency
                   AND e.published_ts <= i.settled_at
                   ORDER BY e.published_ts DESC, e.snapshot_id DESC LIMIT 1) AS ratio
      FROM cur i WHERE settled_at IS NOT NULL)
SELECT organization_id, DATE '1970-01-01' + CAST(floor(epoch_ms(settled_at) / 86400000) AS INTEGER) AS day,
       count(*) AS invoices, sum(amount * coalesce(ratio, 1.0)) AS usd_total,
       count(*) FILTER (WHERE ratio IS NULL) AS unrated
FROM c GROUP BY ALL"""

UNRATED_CURRENCY_REPORT_SQL = f"""WITH {_ENTRIES},
i AS (SELECT DISTINCT * FROM invoices)
SELECT currency, count(*) AS invoices, count(DISTINCT id) AS distinct_ids,
       CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS amount_total
FROM i WHERE currency IS NULL OR currency NOT IN (SELECT currency FROM en WHERE currency IS NOT NULL)
GROUP BY currency"""
