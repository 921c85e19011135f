"""Input tables of the jobs, each read under its schema with redeliveries dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.records import distinct_records
from eventide.sources.tables import RECORD_KEYS, read_table


def raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def records(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One row per record: by record key where the table has one, else by row."""
    return distinct_records(read_table(spark, base_dir, name), RECORD_KEYS.get(name))
