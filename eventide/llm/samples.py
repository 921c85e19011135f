"""Bounded training samples, chosen by a hash of the id so that reruns agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def may_learn_from(doc_id: str = "doc_id") -> Column:
    """Two thirds of the documents; the others are held out for evaluation."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 != 1, F.lit(False))


def sampled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts of ``rows`` labelled documents at most, with all label columns.
    The chosen labels are the small side of the join, so no text moves."""
    chosen = labels.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def evenly_sampled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, each: int = 1000) -> DataFrame:
    """As ``sampled_texts``, with the rows shared evenly among the values of
    ``label``, so that rare ones have examples too; ``each`` bounds one value's share.

    A frequent value is thinned by a hash of the id first, to between two and four
    times its share, so ranking its rows takes one small task whatever their number.
    """
    order = F.xxhash64("doc_id")
    sizes = labels.groupBy(F.col(label).alias("_value")).agg(F.floor(F.count(F.lit(1)) / (2 * each)).alias("_parts"))
    few = labels.join(sizes, F.col(label) == F.col("_value")).where(
        F.pmod(F.xxhash64("doc_id", F.lit("thinned")), F.greatest("_parts", F.lit(1))) == 0).select(*labels.columns)
    place = F.row_number().over(Window.partitionBy(label).orderBy(order, "doc_id"))
    chosen = few.dropDuplicates(["doc_id"]).withColumn("_place", place).where(F.col("_place") <= each)
    chosen = chosen.orderBy("_place", order, "doc_id").limit(rows).drop("_place")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
