"""Helpers for tests: run DuckDB statements over the same tables and compare
result sets as unordered multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["trades", "prices", "phase_events", "logins", "login_history", "invoices",
          "rate_snapshots", "vehicle_events", "vehicle_telemetry", "messages", "sentences",
          "history_updates", "feed_deliveries", "login_outcomes"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and isinstance(v[0][0], str):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def _equal(got, want) -> bool:
    """Rounded values may differ by one unit where the mean lies between two of them."""
    if isinstance(got, float) and isinstance(want, float):
        return abs(got - want) < 1.5e-6
    return got == want


def assert_same(df, con, sql, columns=None):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if columns is not None:
        assert list(df.columns) == columns
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    bad = [(g, w) for g, w in zip(got, want) if g != w and not all(map(_equal, g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
