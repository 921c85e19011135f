"""JSON lines in hourly folders."""

import glob

import pytest

from eventide.sources.sinks import write_hourly_json


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_an_hour_is_not_scattered_over_many_files(spark, tmp_path, adaptive):
    rows = spark.range(0, 6 * 3600, 60, 6).selectExpr("id", "timestamp_seconds(id % 7 * 3600) AS ts")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        write_hourly_json(rows, "ts", f"{tmp_path}/out")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(glob.glob(f"{tmp_path}/out/hour=*/*.json")) == 7
    assert spark.read.json(f"{tmp_path}/out").count() == 360
