"""Jobs that write their outputs: the form a scheduler runs.

Each ``publish_*`` function reads the tables under ``tables_dir``, computes the
job's outputs and releases them under ``out_dir``, all together or, if the job
stops on the way, none.  It returns the folder that holds them.  Outputs that
were released before stay as they are, so running a job again adds no row
twice; only the login history is replaced.  Jobs with several outputs compute
their shared input once and stage it in the checkpoint folder.

Each ``run_*`` function publishes to a new folder and returns the outputs as
read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.sequential import arrival_chunk
from eventide.plans import invoices, logins, messages, signals, stocks, vehicles, words
from eventide.plans.inputs import raw
from eventide.session import run_dir
from eventide.sources.releases import release, released
from eventide.sources.sinks import HOUR, labelled, read_hourly_json, write_hourly_json

ALERT_LINES = (
    "transaction_id string, user_id string, determination string, event_ts timestamp, "
    "known_location boolean, known_device boolean")
VIOLATION_LINES = (
    "intersection_id string, from_event_id string, to_event_id string, from_phase int, to_phase int, event_ts timestamp")
WINDOW_LINES = (
    "intersection_id string, window_start timestamp, window_end timestamp, phases long, emergency_phases long")


def publish_stock_metrics(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Priced trades, the unpriced error output, and the two per-minute metrics."""
    def write(folder: str) -> None:
        trades = stocks.all_trades_priced(spark, tables_dir).checkpoint()
        priced, cols = F.col("quote_ts").isNotNull(), stocks.TRADE_COLUMNS
        trades.where(priced).select(*cols).write.parquet(f"{folder}/priced_trades")
        trades.where(~priced).select(*cols).write.parquet(f"{folder}/unpriced_trades")
        chunk = arrival_chunk(raw(spark, tables_dir, "trades"), "seq")
        metrics = stocks.stock_metrics(trades.where(priced), chunk=chunk).checkpoint()
        for name in ("volume", "account"):
            labelled(metrics.where(F.col("metric") == name), name).write.parquet(f"{folder}/{name}")

    return release(spark, out_dir, write)


def publish_signal_metrics(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Running totals and 15-minute rollups of one sliding-window result."""
    def write(folder: str) -> None:
        out = signals.signal_metrics_job(spark, tables_dir).checkpoint()
        for name in ("running", "rollup"):
            labelled(out.where(F.col("output") == name).drop("output"), name).write.parquet(f"{folder}/{name}")

    return release(spark, out_dir, write)


def publish_signal_metrics_no_delay(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Zero-delay 5-minute windows as JSON lines per hour, and the number of rows lost as late."""
    def write(folder: str) -> None:
        write_hourly_json(signals.signal_metrics_no_delay_job(spark, tables_dir), "window_start", f"{folder}/windows")
        lost = signals.late_data_drop(spark, tables_dir).agg(F.count(F.lit(1)).alias("dropped_late_rows"))
        lost.write.json(f"{folder}/dropped")

    return release(spark, out_dir, write)


def publish_signal_audit(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Cycle-rule breaks as JSON lines per hour."""
    return release(spark, out_dir, lambda folder: write_hourly_json(
        signals.signal_audit_job(spark, tables_dir), "event_ts", f"{folder}/violations"))


def publish_login_alerts(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Alerts as JSON lines per hour."""
    return release(spark, out_dir, lambda folder: write_hourly_json(
        logins.login_alerts_job(spark, tables_dir), "event_ts", f"{folder}/alerts"))


def publish_login_history(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Replaces the stored history, one row per user, by what it and all logins hold.

    The stored history is the one released in ``out_dir``, before the first
    release the table ``login_history``.  If the logins add nothing to it, it
    stays as it is.
    """
    before = released(spark, out_dir)
    stored = spark.read.parquet(f"{before}/login_history") if before else None
    rebuilt = logins.login_history_compaction(spark, tables_dir, stored).checkpoint()
    if before and rebuilt.exceptAll(stored).isEmpty():
        return before
    return release(spark, out_dir, lambda folder: rebuilt.write.parquet(f"{folder}/login_history"), replace=True)


def _split_by_validity(checked: DataFrame, folder: str, table: str) -> None:
    checked = checked.checkpoint()
    checked.where("valid").drop("valid", "reason").write.parquet(f"{folder}/{table}_clean")
    checked.where(~F.col("valid")).drop("valid").write.parquet(f"{folder}/{table}_quarantine")


def publish_trades_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Valid trades, and the others with the reason."""
    return release(spark, out_dir, lambda folder: _split_by_validity(
        stocks.trades_ingest_validate(spark, tables_dir), folder, "trades"))


def publish_phase_events_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Valid phase events, and the others with the reason."""
    return release(spark, out_dir, lambda folder: _split_by_validity(
        signals.phase_events_ingest_validate(spark, tables_dir), folder, "phase_events"))


def publish_invoice_conversion(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    return release(spark, out_dir, lambda folder: invoices.invoice_conversion_job(
        spark, tables_dir).write.parquet(f"{folder}/converted_invoices"))


def publish_vehicle_readings(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    return release(spark, out_dir, lambda folder: vehicles.vehicle_reading_job(
        spark, tables_dir).write.parquet(f"{folder}/event_readings"))


def publish_message_counts(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    return release(spark, out_dir, lambda folder: labelled(messages.message_counts_job(
        spark, tables_dir), "message_counts").write.parquet(f"{folder}/message_counts"))


def publish_word_frequency(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """The repeated words as a table, and as 'word: count' lines in position order."""
    def write(folder: str) -> None:
        words.word_frequency_job(spark, tables_dir).write.parquet(f"{folder}/words")
        ranked = spark.read.parquet(f"{folder}/words")
        words.report_lines(ranked).orderBy("position").select("line").write.text(f"{folder}/word_report")

    return release(spark, out_dir, write)


def _lines(spark: SparkSession, path: str, columns: str) -> DataFrame:
    return read_hourly_json(spark, path, T.StructType.fromDDL(columns)).drop(HOUR)


def run_stock_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both per-minute metrics as their sinks hold them."""
    out = publish_stock_metrics(spark, tables_dir, run_dir(spark, "stock-metrics"))
    return spark.read.parquet(f"{out}/volume", f"{out}/account").drop("sink")


def run_signal_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals and rollups as their sinks hold them; ``output`` is the sink's label."""
    out = publish_signal_metrics(spark, tables_dir, run_dir(spark, "signal-metrics"))
    return spark.read.parquet(f"{out}/running", f"{out}/rollup").withColumnRenamed("sink", "output")


def run_signal_metrics_no_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported zero-delay windows."""
    out = publish_signal_metrics_no_delay(spark, tables_dir, run_dir(spark, "signal-metrics-no-delay"))
    return _lines(spark, f"{out}/windows", WINDOW_LINES)


def run_signal_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported cycle-rule breaks."""
    out = publish_signal_audit(spark, tables_dir, run_dir(spark, "signal-audit"))
    return _lines(spark, f"{out}/violations", VIOLATION_LINES)


def run_login_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported alerts."""
    out = publish_login_alerts(spark, tables_dir, run_dir(spark, "login-alerts"))
    return _lines(spark, f"{out}/alerts", ALERT_LINES)


def run_login_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history after all logins."""
    out = publish_login_history(spark, tables_dir, run_dir(spark, "login-history"))
    return spark.read.parquet(f"{out}/login_history")


def _both_parts(spark: SparkSession, out: str, table: str) -> DataFrame:
    clean = spark.read.parquet(f"{out}/{table}_clean").withColumns(
        {"valid": F.lit(True), "reason": F.lit(None).cast("string")})
    bad = spark.read.parquet(f"{out}/{table}_quarantine").withColumn("valid", F.lit(False))
    return clean.unionByName(bad)


def run_trades_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trades of the clean and the quarantine table."""
    return _both_parts(spark, publish_trades_ingest(spark, tables_dir, run_dir(spark, "trades-ingest")), "trades")


def run_phase_events_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All phase events of the clean and the quarantine table."""
    return _both_parts(spark, publish_phase_events_ingest(
        spark, tables_dir, run_dir(spark, "phase-events-ingest")), "phase_events")


def run_invoice_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored converted invoices."""
    out = publish_invoice_conversion(spark, tables_dir, run_dir(spark, "invoice-conversion"))
    return spark.read.parquet(f"{out}/converted_invoices")


def run_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts as their sink holds them."""
    out = publish_message_counts(spark, tables_dir, run_dir(spark, "message-counts"))
    return spark.read.parquet(f"{out}/message_counts").drop("sink")


def run_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeated words that the report lists."""
    return spark.read.parquet(publish_word_frequency(spark, tables_dir, run_dir(spark, "word-frequency")) + "/words")


JOBS = {
    "stock_metrics": publish_stock_metrics,
    "signal_metrics": publish_signal_metrics,
    "signal_metrics_no_delay": publish_signal_metrics_no_delay,
    "signal_audit": publish_signal_audit,
    "login_alerts": publish_login_alerts,
    "login_history": publish_login_history,
    "trades_ingest": publish_trades_ingest,
    "phase_events_ingest": publish_phase_events_ingest,
    "invoice_conversion": publish_invoice_conversion,
    "vehicle_readings": publish_vehicle_readings,
    "message_counts": publish_message_counts,
    "word_frequency": publish_word_frequency,
}
