"""Prepares a corpus for training: each stage takes what the one before kept.

Toxic documents go, one document of each group of near-duplicates stays,
repeated passages are cut out, documents with benchmark passages go, and the
rest is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import byte_bpe, decontaminate, repeats, simhash, toxicity
from eventide.llm.batches import read_documents
from eventide.session import run_dir

PASSAGE_BYTES = 230  # 99 of 100 passages of 51 words are at least that long


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with private names for all columns but id and text, so that no
    result of an operator takes the place of one."""
    return docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text")})


def _put_back(df: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, under their own names."""
    return df.select(*[F.col(c if c in ("doc_id", "text") else f"_own_{c}").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose probability of any abuse is below one half; null and
    empty texts stay."""
    chain = toxicity.learned_chain(spark, tables_dir)
    return _put_back(toxicity.score_toxicity(_set_aside(docs), chain).where("toxic_any < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group, once; rows without an id stay."""
    groups = simhash.near_duplicate_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that occur more than once.  A character that
    a cut splits goes too."""
    left = repeats.remove_repeats(_set_aside(docs), length=PASSAGE_BYTES)
    text = F.when(F.col("n_removed") > 0, _readable("kept")).otherwise(F.col("text"))
    return _put_back(left.withColumn("text", text).withColumn(
        "_own_n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("_own_n_chars"))), docs)


def _readable(column: str):
    """Valid UTF-8: bytes that belong to no character go."""
    return F.regexp_replace(F.make_valid_utf8(F.col(column).cast("string")), "�", "")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage; null and empty texts stay."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return _put_back(decontaminate.find_passages(_set_aside(docs), benchmark).where(F.size("hit_words") == 0), docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids in ``tokens``; null and empty texts have none."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each is written and read again."""
    docs, folder = read_documents(spark, tables_dir), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
