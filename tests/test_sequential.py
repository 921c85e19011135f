"""The bucketed ordered scans against a brute force over the same rows.

Rows are made up here: one key holds about half of them, and bucket widths
range from far smaller than the gaps between rows to one bucket for all.
"""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators.sequential import max_before, previous_row, running_aggregate


def _rows(seed, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(8)}"
        out.append((key, i, rnd.randrange(0, 5000), rnd.randrange(-50, 50)))
    return out


@pytest.fixture(scope="module")
def frame(spark):
    rows = _rows(7)
    return spark.createDataFrame(rows, "key string, seq long, t long, v long"), pd.DataFrame(
        rows, columns=["key", "seq", "t", "v"])


@pytest.mark.parametrize("width", [1, 37, 500, 10**9])
def test_previous_row(frame, width):
    df, pdf = frame
    got = {r.seq: (r.prev_seq, r.prev_v) for r in previous_row(
        df, ["key"], ["t", "seq"], F.floor(F.col("t") / width), ["seq", "v"]).collect()}
    want = {}
    for _, g in pdf.sort_values(["t", "seq"]).groupby("key"):
        prev = (None, None)
        for r in g.itertuples():
            want[r.seq] = prev
            prev = (r.seq, r.v)
    assert got == want


@pytest.mark.parametrize("width", [1, 37, 500, 10**9])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregate(frame, width, include_current):
    df, pdf = frame
    out = running_aggregate(df, ["key"], ["t", "seq"], F.floor(F.col("t") / width),
                            sums={"s": F.col("v")}, mins={"lo": F.col("v")},
                            maxs={"hi": F.col("v")}, include_current=include_current)
    got = {r.seq: (r.s, r.lo, r.hi) for r in out.collect()}
    want = {}
    for _, g in pdf.sort_values(["t", "seq"]).groupby("key"):
        seen = []
        for r in g.itertuples():
            vals = seen + [r.v] if include_current else list(seen)
            want[r.seq] = (sum(vals), min(vals) if vals else None, max(vals) if vals else None)
            seen.append(r.v)
    assert got == want


@pytest.mark.parametrize("width", [1, 50, 10**9])
def test_max_before_is_the_arrival_watermark(frame, width):
    df, pdf = frame
    got = {r.seq: r.wm for r in max_before(df, "seq", F.col("t"), "wm",
                                           chunk=F.floor(F.col("seq") / width)).collect()}
    want, top = {}, None
    for r in pdf.sort_values("seq").itertuples():
        want[r.seq] = top
        top = r.t if top is None else max(top, r.t)
    assert got == want


def _ts(spark_df):
    return spark_df.withColumn("ts", F.timestamp_seconds("t")).drop("t")


@pytest.mark.parametrize("bucket", [180, 240, 3600])
def test_asof_within_matches_brute_force(spark, bucket):
    from eventide.operators.joins import asof_within
    rnd = random.Random(11)
    left = [(rnd.choice(["a", "a", "b"]), i, rnd.randrange(0, 3000)) for i in range(300)]
    right = [(rnd.choice(["a", "a", "b", "c"]), i, rnd.randrange(0, 3000), float(i))
             for i in range(200)]
    right += [(k, s + 1000, t, p + 0.5) for k, s, t, p in right[:40]]   # equal times, later arrival
    ldf = _ts(spark.createDataFrame(left, "key string, id long, t long"))
    rdf = _ts(spark.createDataFrame(right, "key string, seq long, t long, p double"))
    out = asof_within(ldf, rdf, ["key"], "ts", "ts", "seq", {"p": "p"}, 180,
                      bucket_seconds=bucket)
    got = {r.id: r.p for r in out.collect()}
    want = {}
    for k, i, t in left:
        cands = [(rt, rs, rp) for rk, rs, rt, rp in right if rk == k and t - 180 <= rt < t]
        want[i] = max(cands)[2] if cands else None
    assert got == want


@pytest.mark.parametrize("bucket", [5, 7, 60])
def test_interval_join_matches_brute_force(spark, bucket):
    from eventide.operators.joins import interval_join
    rnd = random.Random(5)
    ev = [(rnd.choice(["v", "v", "w"]), i, rnd.randrange(0, 600)) for i in range(150)]
    rd = [(rnd.choice(["v", "v", "w", "x"]), i, rnd.randrange(0, 600)) for i in range(300)]
    edf = spark.createDataFrame(ev, "key string, eid long, t long").withColumn(
        "et", F.timestamp_seconds("t")).drop("t")
    rdf = spark.createDataFrame(rd, "key string, rid long, t long").withColumn(
        "rt", F.timestamp_seconds("t")).drop("t")
    out = interval_join(edf, rdf, ["key"], "et", "rt", 0, 5, bucket_seconds=bucket)
    got = sorted((r["eid"], r["rid"]) for r in out.select("l.eid", "r.rid").collect())
    want = sorted((e, r) for ek, e, et in ev for rk, r, rt in rd if ek == rk and et <= rt <= et + 5)
    assert got == want
