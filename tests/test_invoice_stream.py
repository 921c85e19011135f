"""The live conversion takes every delivered invoice row once."""

from compare import data_dir
from eventide.sources.tables import read_table
from eventide.streaming.invoice_conversion import invoice_conversion_stream


def test_each_row_is_converted_once(spark):
    out = invoice_conversion_stream(spark, data_dir("odd"), 3).checkpoint()
    keys = ["organization_id", "id", "created_at", "settled_at"]
    rows = read_table(spark, data_dir("odd"), "invoices").distinct()
    assert out.count() == rows.count()
    assert rows.select(keys).exceptAll(out.select(keys)).isEmpty()
