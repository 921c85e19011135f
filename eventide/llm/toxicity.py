"""Toxicity categories by a chain of linear models.

A text's features are its distinct words and their first four to six
characters, hashed.  The categories are predicted one after another; each
model also gets the probabilities of the categories before it.  In training
these come from models that had not seen the row (out-of-fold predictions), so
later models learn how far to trust them.  The chain is fitted on at most
``TRAIN_ROWS`` labelled documents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import append_columns, read_documents
from eventide.llm.samples import may_learn_from, sampled_texts

BITS = 20
TRAIN_ROWS = 8000
FOLDS = 3
KEPT_FEATURES = 4000
_EDGES = ".,;:!?\"'()[]*"


def features(text: str) -> np.ndarray:
    """Distinct hashed words and word beginnings."""
    words = {w.strip(_EDGES) for w in text.lower().split()}
    stems = words | {w[:n] for w in words for n in (4, 5, 6) if len(w) > n}
    return np.fromiter({zlib.crc32(w.encode()) >> (32 - BITS) for w in stems if w}, np.int64)


class Chain:
    """Linear models of the categories in their order."""

    def __init__(self, categories: list[str]):
        self.categories, self.models = categories, []

    def predict(self, text: str) -> list[float]:
        own, earlier = features(text), []
        for places, weights, bias, links in self.models:
            at = np.searchsorted(places, own)
            at = at[(at < len(places)) & (places[np.minimum(at, len(places) - 1)] == own)] if len(places) else at[:0]
            logit = bias + weights[at].sum() + float(np.dot(links, earlier))
            earlier.append(float(1 / (1 + np.exp(-np.clip(logit, -50, 50)))))
        return earlier


def _fit(rows: np.ndarray, columns: np.ndarray, n: int, y: np.ndarray, earlier: np.ndarray, size: int,
         steps: int = 150, l2: float = 1e-4):
    """Logistic regression by adaptive gradient steps over all examples."""
    w, b, v = np.zeros(size), -3.0, np.zeros(earlier.shape[1])
    gw, gb, gv = np.full(size, 1e-6), 1e-6, np.full(len(v), 1e-6)
    for _ in range(steps):
        logit = b + np.bincount(rows, w[columns], n) + earlier @ v
        error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - y) / max(n, 1)
        dw, db, dv = np.bincount(columns, error[rows], size) + l2 * w, error.sum(), earlier.T @ error + l2 * v
        gw, gb, gv = gw + dw * dw, gb + db * db, gv + dv * dv
        w, b, v = w - 0.5 * dw / np.sqrt(gw), b - 0.3 * db / np.sqrt(gb), v - 0.3 * dv / np.sqrt(gv)
    return w, b, v


def train_chain(examples: list[np.ndarray], labels: dict[str, np.ndarray]) -> Chain:
    """Fits a chain over the features of each example and 0/1 labels by category."""
    chain, n = Chain(list(labels)), len(examples)
    row = np.repeat(np.arange(n), [len(e) for e in examples])
    feature = np.concatenate([np.zeros(0, np.int64), *examples])
    fold = np.arange(n) % FOLDS
    earlier = np.zeros((n, 0))
    for y in labels.values():
        # Features that tell the category apart by the share of texts that hold them.
        positive = np.bincount(feature, y[row].astype(float), 1 << BITS)
        total = np.bincount(feature, minlength=1 << BITS)
        share = y.mean() if n else 0
        lift = np.where(total >= 3, (positive - total * share) / np.sqrt(total * share + 1), -np.inf)
        places = np.sort(np.argsort(-lift, kind="stable")[:KEPT_FEATURES])
        places = places[lift[places] > 2]
        at = np.minimum(np.searchsorted(places, feature), max(len(places) - 1, 0))
        used = places[at] == feature if len(places) else np.zeros(len(feature), bool)
        r, c = row[used], at[used]
        chain.models.append((places, *_fit(r, c, n, y, earlier, len(places))))
        unseen = np.zeros(n)
        for k in range(FOLDS):
            learn = fold[r] != k
            number = np.cumsum(fold != k) - 1
            w, b, v = _fit(number[r[learn]], c[learn], int((fold != k).sum()), y[fold != k], earlier[fold != k], len(places))
            logit = b + np.bincount(r, w[c], n) + earlier @ v
            unseen[fold == k] = (1 / (1 + np.exp(-np.clip(logit, -50, 50))))[fold == k]
        earlier = np.column_stack((earlier, unseen))
    return chain


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], rows: int = TRAIN_ROWS) -> Chain:
    """Learns 0/1 ``categories`` of ``labels`` (by ``doc_id``) from texts."""
    sample = sampled_texts(docs, labels.dropna(subset=["doc_id", *categories]), rows).select("text", *categories).collect()
    return train_chain([features(r.text or "") for r in sample],
                       {c: np.array([r[c] for r in sample], float) for c in categories})


def score_toxicity(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """``docs`` with one probability for each category; empty texts get that of
    a text without any known feature."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    added = T.StructType([T.StructField(c, T.DoubleType()) for c in chain.categories])

    def score(texts: pa.Array) -> dict:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return {c: [f[i] for f in found] for i, c in enumerate(chain.categories)}

    return append_columns(docs, text, added, score)


def learned_chain(spark: SparkSession, tables_dir: str) -> Chain:
    """The chain of the labelled documents: abuse in English, abuse in another
    language, and any abuse.  The language only tells the categories apart."""
    docs = read_documents(spark, tables_dir, "doc_id", "text", "lang")
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").where(may_learn_from() & F.col("toxic").isin(0, 1))
    english = F.coalesce(F.col("lang") == "en", F.lit(False))
    labels = labels.select("doc_id", "toxic").join(docs.select("doc_id", "lang"), "doc_id").select(
        "doc_id", (english & (F.col("toxic") == 1)).cast("int").alias("toxic_english"),
        (~english & (F.col("toxic") == 1)).cast("int").alias("toxic_other"), F.col("toxic").cast("int").alias("toxic_any"))
    return fit_toxicity(docs, labels, ["toxic_english", "toxic_other", "toxic_any"])


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of every document's categories, and whether it is toxic."""
    scored = score_toxicity(read_documents(spark, tables_dir, "doc_id", "text"), learned_chain(spark, tables_dir))
    return scored.drop("text").withColumn("toxic", F.col("toxic_any") >= 0.5)
