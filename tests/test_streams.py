"""Laws of the streaming jobs: restarts, batch splits and re-runs change nothing."""

import datetime as dt
import json

from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from eventide.plans.inputs import raw
from eventide.session import run_dir
from eventide.sources.tables import SCHEMAS
from eventide.streaming import invoice_table


def test_invoice_table_ignores_batch_split(spark):
    base = data_dir("sf0.001")
    one = spark_rows(invoice_table.invoice_upsert(spark, base, batches=1))
    seven = spark_rows(invoice_table.invoice_upsert(spark, base, batches=7))
    assert one == seven


def test_invoice_merge_is_idempotent(spark):
    base = data_dir("sf0.001")
    table = run_dir(spark, "invoice-merge-test") + "/table"
    rows = raw(spark, base, "invoices")
    first = rows.where(F.col("settled_at").isNull())
    invoice_table.merge_into(table, first, 0)
    invoice_table.merge_into(table, rows, 1)
    once = spark_rows(invoice_table.read_table(spark, table))
    invoice_table.merge_into(table, rows, 1)      # the same batch again
    assert spark_rows(invoice_table.read_table(spark, table)) == once
    invoice_table.merge_into(table, rows, 2)      # the same rows as a new batch
    assert spark_rows(invoice_table.read_table(spark, table)) == once
    ids = invoice_table.read_table(spark, table).groupBy("id").count().where("count > 1")
    assert ids.count() == 0


def test_late_message_counts_while_its_window_is_open(spark, tmp_path):
    # Made-up messages in arrival order; the third is behind the newest time less 5 s.
    from eventide.streaming.message_counts import checkpoint_resume
    start = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    rows = [(i, "hi", "a", start + dt.timedelta(seconds=s)) for i, s in enumerate([0, 9.5, 3, 20, 21, 40])]
    spark.createDataFrame(rows, SCHEMAS["messages"]).write.parquet(f"{tmp_path}/messages.parquet")
    got = {(r.window_start.minute * 60 + r.window_start.second): r["count"] for r in checkpoint_resume(spark, str(tmp_path)).collect()}
    assert got == {0: 2, 5: 1, 20: 2, 40: 1}


def test_no_delay_stream_counts_or_drops_every_event(spark):
    from eventide.streaming.signal_metrics import run_no_delay_job
    base = data_dir("sf0.001")
    windows, dropped = run_no_delay_job(spark, base, batches=4)
    counted = windows.agg(F.sum("phases")).first()[0]
    events = raw(spark, base, "phase_events").select("event_id").distinct().count()
    assert counted + dropped == events
    assert dropped > 0
    keys = windows.groupBy("intersection_id", "window_start").count().where("count > 1")
    assert keys.count() == 0


def test_shared_device_clusters_match_union_find(spark):
    # Brute force: union-find over the collected (user, device) pairs.
    from eventide.plans.logins import shared_device_clusters
    base = data_dir("odd")
    pairs = raw(spark, base, "logins").where("device_id IS NOT NULL") \
        .select("user_id", "device_id").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in pairs:
        a, b = find(("u", r.user_id)), find(("d", r.device_id))
        if a != b:
            parent[a] = b
    groups = {}
    for r in pairs:
        groups.setdefault(find(("u", r.user_id)), set()).add(r.user_id)
    devs = {}
    for r in pairs:
        devs.setdefault(find(("u", r.user_id)), set()).add(r.device_id)
    want = set()
    for root, users in groups.items():
        if len(users) >= 2:
            for u in users:
                want.add((u, min(users), len(users), len(devs[root])))
    got = {(r.user_id, r.cluster_id, r.cluster_size, r.devices)
           for r in shared_device_clusters(spark, base).collect()}
    assert got == want and want


def test_signal_metrics_stream_fans_out_one_sliding_result(spark):
    from eventide.streaming.signal_metrics import signal_metrics_stream
    base = data_dir("sf0.001")
    out = signal_metrics_stream(spark, base, batches=3)
    rollup = {r.intersection_id: r.p for r in out.where("output = 'rollup'")
              .groupBy("intersection_id").agg(F.sum("phases").alias("p")).collect()}
    last = {}
    for r in out.where("output = 'running'").collect():
        if r.intersection_id not in last or r.window_end > last[r.intersection_id][0]:
            last[r.intersection_id] = (r.window_end, r.phases)
    assert rollup and {k: v[1] for k, v in last.items()} == rollup
    # Each event counts in at most its five sliding windows.
    events = raw(spark, base, "phase_events").select("event_id").distinct().count()
    assert 0 < sum(rollup.values()) <= 5 * events


def test_reorder_stream_releases_in_event_time_order(spark):
    from eventide.plans.signals import event_time_reorder
    from eventide.streaming.reorder import event_time_reorder_stream
    base = data_dir("sf0.001")
    released = event_time_reorder_stream(spark, base, batches=3).collect()
    kept = {(r.intersection_id, r.event_id) for r in event_time_reorder(spark, base).collect()}
    by_key = {}
    for r in released:
        assert (r.intersection_id, r.event_id) in kept
        by_key.setdefault(r.intersection_id, []).append((r.position, r.event_ts))
    for rows in by_key.values():
        rows.sort()
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        assert [t for _, t in rows] == sorted(t for _, t in rows)
    assert len(released) >= 0.95 * len(kept)
