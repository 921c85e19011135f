"""Hand-derived cases for the operators' boundary rules, on rows built here.

Times are seconds after 2025-03-03 00:00 UTC unless stated.  All names, ids
and values are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.signals import breaks_cycle
from eventide.plans import invoices, logins, messages, signals, stocks, words
from eventide.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def at(sec):
    return T0 + dt.timedelta(seconds=sec)


def secs(ts):
    """Seconds after T0 of a timestamp read back from Spark (naive, UTC)."""
    return int((ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds())


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def test_asof_ties_lookback_and_strictness(spark):
    # Price 10.0 at 0; 11.0 then 12.0 (later arrival) at 60.  Trades at 0, 60, 61, 240, 241.
    prices = frame(spark, "prices", [("s", 10.0, at(0), 1), ("s", 11.0, at(60), 2),
                                     ("s", 12.0, at(60), 3), ("s", 12.0, at(60), 3)])
    trades = frame(spark, "trades", [("a", "s", 5, at(t), 10 + i)
                                     for i, t in enumerate([0, 60, 61, 240, 241])]
                   + [("a", "zz", 1, at(61), 99)])
    got = {r.seq: r.stock_price for r in stocks.price_trades(trades, prices).collect()}
    assert got == {10: None, 11: 10.0, 12: 12.0, 13: 12.0, 14: None, 99: None}


def test_asof_across_bucket_boundary(spark):
    # The quote sits 10 s before a 15-minute bucket edge, the trade 5 s after it.
    edge = 900 * 4
    prices = frame(spark, "prices", [("s", 7.5, at(edge - 10), 1)])
    trades = frame(spark, "trades", [("a", "s", 2, at(edge + 5), 2)])
    r = stocks.price_trades(trades, prices).collect()[0]
    assert (r.stock_price, r.transaction_amount) == (7.5, 15.0)


def test_volume_and_account_value(spark):
    prices = frame(spark, "prices", [("s", 10.0, at(0), 1), ("s", 12.0, at(20), 2)])
    trades = frame(spark, "trades", [("a", "s", 5, at(10), 3), ("a", "s", -2, at(30), 4)])
    priced = stocks.price_trades(trades, prices)
    m = {(r.metric, r.metric_key): r.value for r in stocks.stock_metrics(priced).collect()}
    assert m == {("volume", "s"): 3.0, ("account", "a"): 22.0}


def test_login_labels_and_history(spark):
    # History {L1}, {D1}; logins (L1,D1), (L1,D2), (L2,D1), (L2,D2), (L3,D3).
    hist = frame(spark, "login_history", [("u", ["L1"], ["D1"]), ("u", [], None)])
    pairs = [("L1", "D1"), ("L1", "D2"), ("L2", "D1"), ("L2", "D2"), ("L3", "D3")]
    lg = frame(spark, "logins", [(f"t{i}", "u", l, d, at(i), i) for i, (l, d) in enumerate(pairs)])
    got = {r.transaction_id: r.determination
           for r in logins.judge_logins(lg, hist).collect()}
    assert got == {"t0": "PASSED", "t1": "UNKNOWN_LOCATION", "t2": "UNKNOWN_DEVICE",
                   "t3": "PASSED", "t4": "UNKNOWN_LOCATION_AND_DEVICE"}


def test_null_is_known_only_after_a_null(spark):
    lg = frame(spark, "logins", [("t0", "u", None, "D", at(0), 0), ("t1", "u", None, "D", at(1), 1)])
    got = {r.transaction_id: (r.known_location, r.known_device)
           for r in logins.judge_logins(lg, None).collect()}
    assert got == {"t0": (False, False), "t1": (True, True)}


def test_equal_times_ordered_by_seq(spark):
    lg = frame(spark, "logins", [("t1", "u", "L", "D", at(5), 2), ("t0", "u", "L", "D", at(5), 1)])
    got = {r.transaction_id: r.determination for r in logins.judge_logins(lg, None).collect()}
    assert got == {"t0": "UNKNOWN_LOCATION_AND_DEVICE", "t1": "PASSED"}


def test_cycle_rules(spark):
    phases = [9, 1, 2, 4, 3, 3, 0, 7, 8, 8, 1, -1, 1]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(phases)], "i int, phase int")
    from pyspark.sql import Window
    prev = F.lag("phase").over(Window.orderBy("i"))
    bad = df.withColumn("prev", prev).where(breaks_cycle(F.col("prev"), F.col("phase")))
    assert [(r.prev, r.phase) for r in bad.orderBy("i").collect()] == [(2, 4), (8, 8), (1, -1), (-1, 1)]


def test_sliding_rollup_and_running_totals(spark):
    e = frame(spark, "phase_events", [("x", "e1", at(750), 3, 1)])
    sliding = signals.sliding_metrics(e)
    assert sorted(secs(r.window_start) for r in sliding.collect()) == [480, 540, 600, 660, 720]
    from eventide.operators.windows import rollup_by_end, running_window_totals
    roll = {secs(r.window_start): r.phases
            for r in rollup_by_end(sliding, ["intersection_id"], 900, signals.MEASURES).collect()}
    assert roll == {0: 3, 900: 2}
    run = running_window_totals(sliding, ["intersection_id"], signals.MEASURES).collect()
    assert sorted((secs(r.window_end), r.phases) for r in run) == [
        (780, 1), (840, 2), (900, 3), (960, 4), (1020, 5)]
    assert {secs(r.window_start) for r in run} == {480}


def test_reorder_keeps_latest_arrival_per_instant(spark):
    e = frame(spark, "phase_events", [("x", "a", at(30), 1, 1), ("x", "b", at(10), 2, 2),
                                      ("x", "c", at(30), 3, 3), ("x", "d", at(20), 4, 4)])
    kept = signals.one_per_instant(e)
    assert [r.event_id for r in kept.orderBy("event_ts").collect()] == ["b", "d", "c"]


def test_tokenizer_keeps_empty_words_and_punctuation(spark):
    lines = frame(spark, "sentences", [(1, "Go  go, GO "), (2, ""), (3, "   "), (4, None),
                                       (5, "x\ty  ΣΑΣ")])
    toks = words.tokenize(lines).collect()
    by_doc = {}
    for r in toks:
        by_doc.setdefault(r.doc_id, []).append((r.position, r.word))
    assert sorted(by_doc[1]) == [(1, "go"), (2, ""), (3, "go,"), (4, "go")]
    assert by_doc[2] == [(1, "")]
    assert 3 not in by_doc and 4 not in by_doc
    assert [w for _, w in sorted(by_doc[5])] == ["x\ty", "", "σας"]


def test_repeated_words_positions(spark):
    lines = frame(spark, "sentences", [(1, "x y x"), (2, "z x y")])
    counts = words.count_words(words.tokenize(lines, keep=[]))
    got = [(r["word"], r["count"], r["position"]) for r in words.repeated_words(counts).orderBy("position").collect()]
    assert got == [("x", 3, 1), ("y", 2, 2)]


def test_conversion_uses_rate_in_force_and_one_without(spark):
    snaps = frame(spark, "rate_snapshots", [
        (1, at(0), [("EUR", 1.25)]), (2, at(100), [("EUR", 1.5), ("CAD", None)]),
        (2, at(100), [("EUR", 1.5), ("CAD", None)])])
    inv = frame(spark, "invoices", [
        ("o", "i1", "EUR", 100.0, at(-50), at(50)), ("o", "i2", "EUR", 100.0, at(150), None),
        ("o", "i3", "USD", 100.0, at(0), at(10)), ("o", "i4", "SEK", None, at(0), at(10)),
        ("o", "i5", "eur", 100.0, at(0), at(200)), ("o", "i6", "EUR", 100.0, at(-10), None)])
    entries = invoices.rate_list_entries(snaps.distinct()).where(F.col("ratio").isNotNull())
    got = {r.id: (r.converted_amount, r.rate_found)
           for r in invoices.convert_in_force(inv, entries, invoices.invoice_time()).collect()}
    assert got == {"i1": (125.0, True), "i2": (150.0, True), "i3": (100.0, False),
                   "i4": (None, False), "i5": (100.0, False), "i6": (100.0, False)}
    maps = {r.id: r.conversions for r in
            invoices.enrich_with_rate_map(inv, entries, invoices.invoice_time()).collect()}
    assert maps["i6"] == {} and maps["i1"] == {"EUR": 1.25} and maps["i2"] == {"EUR": 1.5}


def test_conversion_of_an_invoice_settled_in_the_far_future(spark):
    snaps = frame(spark, "rate_snapshots", [(1, at(0), [("EUR", 1.25)]), (2, at(100), [("EUR", 1.5)])])
    far = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
    inv = frame(spark, "invoices", [("o", "far", "EUR", 100.0, at(0), far), ("o", "near", "EUR", 100.0, at(0), at(99))])
    entries = invoices.rate_list_entries(snaps)
    got = {r.id: r.converted_amount for r in invoices.convert_in_force(inv, entries, invoices.invoice_time()).collect()}
    assert got == {"far": 150.0, "near": 125.0}


def test_message_counts_drop_only_closed_windows(spark):
    # Messages in id order: the third arrives after the newest time moved 10 s on.
    msgs = frame(spark, "messages", [(1, "hi", "a", at(0)), (2, "yo", "b", at(12)),
                                     (3, "late", "a", at(1)), (4, "ok", "a", at(9)),
                                     (4, "ok", "a", at(9))])
    got = {(r.user_name, secs(r.window_start)): r["count"]
           for r in messages.count_messages(msgs.distinct()).collect()}
    assert got == {("a", 0): 1, ("b", 10): 1, ("a", 5): 1}


def test_message_filter_is_exact(spark):
    msgs = frame(spark, "messages", [(1, "x", "Ann", at(0)), (2, "y", "ann", at(1)),
                                     (3, "", "Ann", at(2)), (4, None, "Ann ", at(3))])
    assert sorted(r.message for r in messages.messages_by_user(msgs, "Ann").collect()) == ["", "x"]
