"""Every query that has a DuckDB statement of its result is compared with it,
on the small tables and on the copy with nulls, repeats and repeated keys."""

import importlib

import pytest

from compare import assert_same, data_dir, duck

MODULES = ["plans.stocks", "plans.signals", "plans.logins", "plans.invoices", "plans.vehicles",
           "plans.messages", "plans.words", "plans.audit", "streaming.exports",
           "streaming.message_counts", "streaming.login_alerts", "streaming.invoice_table",
           "streaming.vehicle_join", "streaming.phase_validator", "streaming.signal_metrics"]


def _pairs():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"eventide.{m}")
        except ModuleNotFoundError:
            continue
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    out.append((m, name[:-4].lower()))
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query", _pairs())
def test_query_matches_statement(spark, sf, module, query):
    mod = importlib.import_module(f"eventide.{module}")
    base = data_dir(sf)
    df = getattr(mod, query)(spark, base)
    assert_same(df, duck(base), getattr(mod, query.upper() + "_SQL"))
