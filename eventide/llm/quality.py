"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a row of transformed statistics.  Both classes get a mean and
a covariance shrunk towards its diagonal; a score is the difference of the two
log-densities (Mahalanobis distances by cached Cholesky factors) as a
probability.  The classes are fitted on at most ``TRAIN_ROWS`` labelled rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import append_columns, read_documents
from eventide.llm.samples import may_learn_from
from eventide.session import run_dir

TRAIN_ROWS = 20_000
SHRINKAGE = 0.1


def statistics(text: str) -> list[float]:
    """Logarithms of a text's length and of the shares of odd content."""
    words, size = text.split(), max(len(text), 1)
    n = max(len(words), 1)
    lines = [line for line in text.split("\n") if line.strip()]
    plain = text.encode()
    upper = len(plain) - len(plain.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    symbols = len(plain) - len(plain.translate(None, b"#*$%&<>@^~=_{}[]\\"))
    repeats = sum(map(str.__eq__, words, words[1:]))
    shares = [upper / size, symbols / size, text.count("|") / n, text.count("!") / n, repeats / n,
              1 - len(set(lines)) / max(len(lines), 1), 1 - len(set(words)) / n]
    return [math.log1p(n), math.log(size / n), *(math.log(s + 0.003) for s in shares)]


class Discriminant:
    """Two Gaussian classes; rows are scored by their log-density difference."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE):
        self.classes = []
        for label in (0, 1):
            own = rows[labels == label]
            if len(own) < 2:
                self.classes = []
                return
            cov = np.cov(own.T)
            cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 0.01 * np.eye(len(cov))
            factor = np.linalg.cholesky(cov)
            self.classes.append((own.mean(axis=0), np.linalg.inv(factor),
                                 np.log(len(own) / len(rows)) - np.log(np.diag(factor)).sum()))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1; one half if a class had no rows to learn from."""
        if not self.classes:
            return np.full(len(rows), 0.5)
        low, high = (offset - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(axis=1)
                     for mean, inverse, offset in self.classes)
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``stats``; null texts count as empty."""
    added = T.StructType([T.StructField("stats", T.ArrayType(T.DoubleType()))])
    return append_columns(docs, text, added, lambda texts: {"stats": [statistics(t) for t in texts.to_pylist()]})


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document; ``score`` is the probability of good quality."""
    stage = run_dir(spark, "quality")
    with_statistics(read_documents(spark, tables_dir, "doc_id", "text")).drop("text").write.parquet(stage)
    rows = spark.read.parquet(stage)
    labels = (spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
              .where(may_learn_from() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS))
    fit = rows.join(F.broadcast(labels), "doc_id").select("stats", "quality").collect()
    model = Discriminant(np.array([r[0] for r in fit]), np.array([r[1] for r in fit]))

    def score(batches):
        for batch in (b for b in batches if b.num_rows):
            stats = np.array(batch.column("stats").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(model.score(stats))],
                                             names=["doc_id", "held_out", "score"])

    scored = rows.select("doc_id", "stats", (~may_learn_from()).alias("held_out")).mapInArrow(
        score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
