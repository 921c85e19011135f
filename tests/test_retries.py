"""A retried write must not take a failed one for finished."""

from pyspark.sql import functions as F

from eventide.session import run_dir, write_once


def test_retry_writes_what_a_failed_write_left_out(spark):
    path = run_dir(spark, "retry")
    rows = spark.range(10)
    try:
        rows.select(F.raise_error(F.lit("made to fail"))).write.parquet(path)
    except Exception:
        pass
    for _ in range(3):
        write_once(rows, path).parquet(path)
    assert spark.read.parquet(path).count() == 10


def test_retry_adds_nothing_where_the_cluster_marks_no_finished_writes(spark):
    conf, key = spark.sparkContext._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf.set(key, "false")
    try:
        path = run_dir(spark, "retry")
        for _ in range(3):
            write_once(spark.range(10), path).parquet(path)
    finally:
        conf.unset(key)
    assert spark.read.parquet(path).count() == 10
