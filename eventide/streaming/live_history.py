"""Live login alerts while stored login history is still arriving.

Logins and history updates are two streams that feed one state.  They are taken
in one order: an update arrives right after the login whose ``seq`` it names,
and counts only for logins after that one.  Locations and devices stay apart,
and an update never raises an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.inputs import raw
from eventide.session import keep_state_in_rocksdb, run_dir
from eventide.streaming.login_alerts import (VALUES_SCHEMA, history_values, login_values, place, read_alerts,
                                             stage_history, write_alerts)
from eventide.streaming.ordered import Replay, append_new, heartbeat, in_arrival_order, merged

NOBODY = "\u0000heartbeat"


def login_alerts_live_history(spark: SparkSession, base_dir: str, login_cuts: int = 3, update_cuts: int = 2) -> DataFrame:
    """Replays logins and history updates as streams, restarting the job after each cut.

    The alerts go to JSON lines in hourly folders and are read back from there.
    """
    keep_state_in_rocksdb(spark)
    root = run_dir(spark, "login-alerts-live-history")
    logins, updates = raw(spark, base_dir, "logins"), raw(spark, base_dir, "history_updates")
    history = stage_history(raw(spark, base_dir, "login_history"), f"{root}/history")
    replay = Replay(spark, root, {"logins": (logins, "seq", login_cuts), "updates": (updates, "login_seq", update_cuts)})

    def step():
        rows = merged(login_values(replay.stream("logins")),
                      history_values(replay.stream("updates"), place("login_seq", after=True)))
        append_new(in_arrival_order(rows), f"{root}/ordered", f"{root}/checkpoint")
        write_alerts(spark.readStream.schema(VALUES_SCHEMA).parquet(f"{root}/ordered").unionByName(history), f"{root}/judged")

    last = max(logins.agg(F.max("seq")).first()[0] or 0, updates.agg(F.max("login_seq")).first()[0] or 0) + 10
    replay.run(step, {"logins": heartbeat(spark, logins.schema, F.lit(None), user_id=NOBODY, seq=last),
                      "updates": heartbeat(spark, updates.schema, F.lit(None), user_id=NOBODY, login_seq=last)})
    return read_alerts(spark, f"{root}/judged").where(F.col("user_id") != NOBODY)
