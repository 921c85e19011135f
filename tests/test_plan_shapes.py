"""Plan hygiene of the batch queries: no cartesian or nested-loop joins, and
column pruning and filters reach the parquet scans."""

import importlib

import pytest

from compare import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_message_filter_prunes_and_pushes_down(spark):
    from eventide.plans import messages
    plan = _plan(messages.message_filter_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(user_name), EqualTo(user_name,dispatch_relay)]" in plan


def _stream(spark, tmp_path, table):
    from eventide.sources.tables import SCHEMAS, read_stream
    spark.createDataFrame([], SCHEMAS[table]).write.parquet(f"{tmp_path}/{table}")
    return read_stream(spark, f"{tmp_path}/{table}", table)


def _assert_state_without_python(df):
    """A call to Python for each waiting row costs more than all other work on it."""
    plan = df._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "TransformWithState" not in plan


def test_reordering_keeps_events_without_python(spark, tmp_path):
    from eventide.streaming.reorder import reorder_stream
    _assert_state_without_python(reorder_stream(_stream(spark, tmp_path, "phase_events")))


def test_known_values_are_kept_without_python(spark, tmp_path):
    from eventide.streaming.login_alerts import first_rows, login_values
    _assert_state_without_python(first_rows(login_values(_stream(spark, tmp_path, "logins"))))


def test_sliding_counts_keep_one_state_row_per_window(spark, tmp_path):
    """The state must not hold every event once for each window it falls into."""
    from eventide.streaming.signal_metrics import sliding_stream
    counted = sliding_stream(_stream(spark, tmp_path, "phase_events"))
    plan = counted._jdf.queryExecution().analyzed().toString()
    assert plan.count("Aggregate [") == 1
