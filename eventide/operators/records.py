"""Record identity: dropping redeliveries and measuring them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_records(df: DataFrame, key: list[str] | None = None,
                     exact: bool = True) -> DataFrame:
    """One row per record.

    Rows sharing ``key`` are redeliveries of one record and equal in every
    column, so collapsing exact repeats keeps one row per record.  That is a
    hash aggregate on the whole row with a map-side partial step (a hot record
    costs one combined row per map task); ``dropDuplicates(key)`` would plan
    a sort-based ``first()`` per column instead.  ``key`` documents the
    record identity; pass ``exact=False`` when copies may differ outside it.
    """
    return df.distinct() if exact or not key else df.dropDuplicates(key)


def delivery_stats(df: DataFrame, key: list[str], name: str) -> DataFrame:
    """Rows, distinct records, redelivered rows and the largest delivery count."""
    per_record = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return per_record.agg(
        F.sum("_n").cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.max("_n").cast("long").alias("max_deliveries"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
        "records",
        (F.coalesce("total_rows", F.lit(0)) - F.col("records")).alias("redelivered"),
        F.coalesce("max_deliveries", F.lit(0)).cast("long").alias("max_deliveries"),
    )
