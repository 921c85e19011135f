"""Alerts with late history equal a login-by-login replay, however the streams are cut."""

import pytest

from compare import data_dir, spark_rows
from eventide.sources.tables import read_table
from eventide.streaming.live_history import login_alerts_live_history

LABELS = {(False, False): "UNKNOWN_LOCATION_AND_DEVICE", (True, False): "UNKNOWN_LOCATION", (False, True): "UNKNOWN_DEVICE"}


def _replayed(spark, base):
    known = {}

    def values(row, kind, many):
        known.setdefault((row.user_id, kind), set()).update(v for v in row[many] or [] if v is not None)

    for row in read_table(spark, base, "login_history").collect():
        values(row, "location", "locations"), values(row, "device", "devices")
    updates = sorted(read_table(spark, base, "history_updates").collect(), key=lambda r: r.login_seq)
    logins = {r.transaction_id: r for r in read_table(spark, base, "logins").collect()}
    for login in sorted(logins.values(), key=lambda r: r.seq):
        while updates and updates[0].login_seq < login.seq:
            row = updates.pop(0)
            values(row, "location", "locations"), values(row, "device", "devices")
        found = []
        for kind, value in (("location", login.location_id), ("device", login.device_id)):
            seen = known.setdefault((login.user_id, kind), set())
            found.append(value in seen)
            seen.add(value)
        if not all(found):
            yield login.transaction_id, login.user_id, LABELS[tuple(found)], *found


@pytest.mark.parametrize("sf,cuts", [("sf0.001", (3, 2)), ("odd", (1, 4))])
def test_alerts_equal_a_replay(spark, sf, cuts):
    base = data_dir(sf)
    got = login_alerts_live_history(spark, base, *cuts).drop("event_ts")
    assert spark_rows(got) == sorted(_replayed(spark, base), key=repr)
