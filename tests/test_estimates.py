"""Estimating queries checked against exact answers and their error bounds."""

import math

import pytest

from pyspark.sql import functions as F

from compare import data_dir, duck
from eventide.operators.sketches import heavy_hitters
from eventide.plans import logins, stocks, words


def _bounds_hold(pairs):
    """pairs: (estimate, exact).  Small groups exact, 95% within 5%, all within 15%."""
    assert pairs
    close = 0
    for est, d in pairs:
        if d <= 10:
            assert est == d
        assert abs(est - d) <= 0.15 * d
        close += abs(est - d) <= 0.05 * d
    assert close >= 0.95 * len(pairs)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_users_by_location(spark, sf):
    base = data_dir(sf)
    exact = {(r[0], r[1].replace(tzinfo=None)): (r[2], r[3]) for r in duck(base).execute("""
        SELECT location_id, to_timestamp(floor(epoch_ms(event_ts) / 3600000) * 3600),
               count(DISTINCT user_id), count(DISTINCT transaction_id)
        FROM logins WHERE location_id IS NOT NULL GROUP BY 1, 2""").fetchall()}
    got = logins.approx_distinct_users_by_location(spark, base).collect()
    assert len(got) == len(exact)
    pairs = []
    for r in got:
        d, n = exact[(r.location_id, r.hour_start)]
        assert r.logins == n
        pairs.append((r.users_estimate, d))
    _bounds_hold(pairs)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_accounts_by_stock(spark, sf):
    base = data_dir(sf)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(base).execute("""
        SELECT stock_id, DATE '1970-01-01' + CAST(floor(epoch_ms(event_ts) / 86400000) AS INTEGER),
               count(DISTINCT account_id), count(DISTINCT seq) FROM trades GROUP BY 1, 2""").fetchall()}
    got = stocks.approx_distinct_accounts_by_stock(spark, base).collect()
    assert len(got) == len(exact)
    pairs = []
    for r in got:
        d, n = exact[(r.stock_id, r.day)]
        assert r.trades == n
        pairs.append((r.accounts_estimate, d))
    _bounds_hold(pairs)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantity_quantiles_rank_error(spark, sf):
    base = data_dir(sf)
    groups = {}
    for stock, hour, q in duck(base).execute("""
        SELECT stock_id, to_timestamp(floor(epoch_ms(event_ts) / 3600000) * 3600), quantity
        FROM (SELECT DISTINCT * FROM trades)""").fetchall():
        groups.setdefault((stock, hour.replace(tzinfo=None)), []).append(q)
    got = stocks.approx_quantity_quantiles(spark, base).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.stock_id, r.hour_start)])
        n = len(vals)
        assert r.trades == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, "estimate must be one of the group's values"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_words_bounds(spark):
    base = data_dir("sf0.01")
    counts = {r[0]: r[1] for r in duck(base).execute("""
        SELECT word, count(*) FROM (
          SELECT unnest(string_split(rtrim(lower(sentence), ' '), ' ')) AS word FROM sentences
          WHERE sentence = '' OR rtrim(sentence, ' ') <> '') GROUP BY 1""").fetchall()}
    total = sum(counts.values())
    got = {r.word: r.count_estimate for r in words.approx_heavy_words(spark, base).collect()}
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert counts[w] <= est <= counts[w] + 0.0001 * total


def test_heavy_hitters_among_many_values(spark):
    # Made-up words: 300,000 that occur once, and four whose shares lie around one percent.
    frequent = {"a": 40_000, "b": 4_500, "c": 3_200, "d": 1_500}
    rows = spark.range(300_000).select(F.concat(F.lit("w"), "id").alias("word"))
    for word, n in frequent.items():
        rows = rows.unionByName(spark.range(n).select(F.lit(word).alias("word")))
    total = 300_000 + sum(frequent.values())
    got = {r.word: r["count"] for r in heavy_hitters(rows.repartition(8), "word", 0.01, 0.001).collect()}
    assert {"a", "b"} <= set(got) <= {"a", "b", "c"}
    assert all(frequent[w] <= n <= frequent[w] + 0.001 * total for w, n in got.items())


def test_processing_time_window_counts_every_word(spark):
    base = data_dir("sf0.001")
    total = words.word_counts(spark, base).agg({"count": "sum"}).first()[0]
    windows = words.processing_time_window(spark, base)
    assert windows.agg({"count": "sum"}).first()[0] == total


def test_wall_clock_stream_counts_every_word(spark):
    from eventide.streaming.wall_clock_words import processing_time_window
    base = data_dir("sf0.001")
    want = {r["word"]: r["count"] for r in words.word_counts(spark, base).collect()}
    got = {}
    windows = processing_time_window(spark, base)
    for r in windows.collect():
        got[r["word"]] = got.get(r["word"], 0) + r["count"]
        assert (r.window_end - r.window_start).total_seconds() == 10
    assert got == want
