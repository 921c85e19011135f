"""Publishing jobs write every output, and a re-run leaves them unchanged."""

import pytest

from pyspark.sql import functions as F

from compare import assert_same, data_dir, duck, spark_rows
from eventide.plans import invoices, logins, messages, publish, signals, stocks, words
from eventide.session import run_dir
from eventide.sources.releases import released
from eventide.sources.sinks import labelled


@pytest.mark.parametrize("job", sorted(publish.JOBS))
def test_job_writes_and_reruns_cleanly(spark, job):
    base = data_dir("sf0.001")
    out = run_dir(spark, "publish-" + job)
    folder = publish.JOBS[job](spark, base, out)
    first = _snapshot(spark, folder)
    assert first and all(n >= 0 for n in first.values())
    assert publish.JOBS[job](spark, base, out) == folder
    assert _snapshot(spark, folder) == first


WRITTEN = [
    (publish.run_stock_metrics, stocks.STOCK_METRICS_JOB_SQL),
    (publish.run_trades_ingest, stocks.TRADES_INGEST_VALIDATE_SQL),
    (publish.run_signal_metrics, signals.SIGNAL_METRICS_JOB_SQL),
    (publish.run_signal_metrics_no_delay, signals.SIGNAL_METRICS_NO_DELAY_JOB_SQL),
    (publish.run_signal_audit, signals.SIGNAL_AUDIT_JOB_SQL),
    (publish.run_phase_events_ingest, signals.PHASE_EVENTS_INGEST_VALIDATE_SQL),
    (publish.run_login_alerts, logins.LOGIN_ALERTS_JOB_SQL),
    (publish.run_login_history, logins.LOGIN_HISTORY_COMPACTION_SQL),
    (publish.run_invoice_conversion, invoices.INVOICE_CONVERSION_JOB_SQL),
    (publish.run_message_counts, messages.MESSAGE_COUNTS_JOB_SQL),
    (publish.run_word_frequency, words.WORD_FREQUENCY_JOB_SQL),
]


@pytest.mark.parametrize("run,statement", WRITTEN, ids=lambda x: getattr(x, "__name__", ""))
def test_what_is_read_back_matches_the_statement(spark, run, statement):
    base = data_dir("odd")
    assert_same(run(spark, base), duck(base), statement)


def test_a_stopped_job_shows_no_output(spark, monkeypatch):
    base, out = data_dir("sf0.001"), run_dir(spark, "publish-stopped")

    def stop_at_second(df, label):
        if label == "rollup":
            raise RuntimeError("made to stop between the two sinks")
        return labelled(df, label)

    with monkeypatch.context() as patched:
        patched.setattr(publish, "labelled", stop_at_second)
        with pytest.raises(RuntimeError):
            publish.publish_signal_metrics(spark, base, out)
    assert released(spark, out) is None
    folder = publish.publish_signal_metrics(spark, base, out)
    assert released(spark, out) == folder
    both = spark.read.parquet(f"{folder}/running", f"{folder}/rollup").withColumnRenamed("sink", "output")
    assert_same(both, duck(base), signals.SIGNAL_METRICS_JOB_SQL)


def test_replaced_history_leaves_alerts_on_nulls_only(spark):
    base, out = data_dir("odd"), run_dir(spark, "publish-history")
    folder = publish.publish_login_history(spark, base, out)
    assert publish.publish_login_history(spark, base, out) == folder
    later = run_dir(spark, "later-logins")  # made up: one user logs in from a new place
    row = spark.read.parquet(f"{base}/logins.parquet").where("user_id is not null and location_id is not null").limit(1)
    row.withColumn("location_id", F.lit("a new place")).write.parquet(f"{later}/logins.parquet")
    replaced = publish.publish_login_history(spark, later, out)
    assert replaced != folder and released(spark, out) == replaced
    before, after = (spark.read.parquet(f"{f}/login_history") for f in (folder, replaced))
    assert after.count() == before.count() and after.exceptAll(before).count() == 1
    again = run_dir(spark, "alerts-again")
    spark.read.parquet(f"{base}/logins.parquet").write.parquet(f"{again}/logins.parquet")
    after.write.parquet(f"{again}/login_history.parquet")
    alerts = publish.run_login_alerts(spark, again).join(spark.read.parquet(f"{again}/logins.parquet"), "transaction_id")
    assert alerts.where("location_id is not null and device_id is not null").count() == 0


def _snapshot(spark, out):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    counts = {}
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        p = st.getPath().toString()
        try:
            df = spark.read.parquet(p)
        except Exception:
            df = spark.read.text(p)
        counts[name] = len(spark_rows(df))
    return counts


def test_stock_outputs_partition_the_trades(spark):
    base = data_dir("sf0.001")
    out = run_dir(spark, "publish-stock-law")
    out = publish.publish_stock_metrics(spark, base, out)
    priced = spark.read.parquet(f"{out}/priced_trades")
    unpriced = spark.read.parquet(f"{out}/unpriced_trades")
    from eventide.plans.inputs import records
    assert priced.count() + unpriced.count() == records(spark, base, "trades").count()
    assert priced.join(unpriced, "seq").count() == 0


def test_labelled_console_and_discarding_sinks(spark, capsys):
    from eventide.plans import signals
    from eventide.sources.sinks import discard, labelled, to_console
    metrics = signals.tumbling_phase_metrics(spark, data_dir("sf0.001"))
    assert labelled(metrics, "tumbling").select("sink").distinct().collect()[0].sink == "tumbling"
    to_console(metrics, "tumbling", num_rows=3)
    assert "tumbling" in capsys.readouterr().out
    discard(metrics)
