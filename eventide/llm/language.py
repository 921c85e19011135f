"""Language identification from character n-grams.

Hashed n-grams of one to three characters, weighted by TF-IDF, feed a
multinomial logistic regression.  It is trained with follow-the-regularised-
leader updates under an elastic-net penalty, so most weights are zero, and a
temperature fitted on texts that the training left out calibrates its scores.
Document frequencies come from every document that may be learned from; the
weights are fitted on a sample of at most ``TRAIN_ROWS`` documents, shared evenly
among the languages.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import append_columns, read_documents, sized_slices, texts_of
from eventide.llm.samples import evenly_sampled_texts, may_learn_from

BITS = 16
TRAIN_ROWS = 3000
SCALE = 20.0


def ngrams(text: str) -> np.ndarray:
    """Hashed n-grams (1 to 3 characters) of a text in lower case."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    one = points * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ points[1:]) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ points[2:]) * np.uint32(0xC2B2AE35)
    return np.concatenate((one, two, three)) >> np.uint32(32 - BITS)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram occurs, and the number of texts."""
    def count(batches):
        total = np.zeros((1 << BITS) + 1, np.int64)
        for batch in sized_slices(batches, "text"):
            for text in texts_of(batch, "text").to_pylist():
                total[:-1] += np.bincount(ngrams(text), minlength=1 << BITS) > 0
                total[-1] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"feature": used, "n": total[used]})

    rows = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect()
    total = np.zeros((1 << BITS) + 1)
    for feature, n in rows:  # one row for each hash value at most
        total[feature] = n
    return total[:-1], int(total[-1])


class LanguageModel:
    """Weights with the IDF folded in; ``temperature`` scales the scores."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float):
        self.languages, self.weights, self.bias, self.temperature = languages, weights, bias, temperature

    def predict(self, text: str) -> tuple[str, float]:
        """A language and its probability; ``und`` and 0 for texts without letters."""
        if not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        logits = (self.weights[ngrams(text)].mean(axis=0) * SCALE + self.bias) / self.temperature
        p = np.exp(logits - logits.max())
        return self.languages[int(p.argmax())], float(p.max() / p.sum())


def train(rows: list[tuple[str, str]], frequencies: np.ndarray, texts: int, epochs: int = 3,
          alpha: float = 0.5, l1: float = 1e-3, l2: float = 1e-3) -> LanguageModel:
    """FTRL-proximal over ``(text, language)`` rows; each fifth row of a language calibrates."""
    languages = sorted({lang for _, lang in rows})
    if not languages:
        return LanguageModel([], np.zeros((1, 0)), np.zeros(0), 1.0)
    idf = np.log((1 + texts) / (1 + frequencies)) + 1
    size = (1 << BITS) + 1
    z, n = np.zeros((size, len(languages))), np.zeros((size, len(languages)))

    def weights(at):
        small = np.abs(z[at]) <= l1
        return np.where(small, 0, -(z[at] - np.sign(z[at]) * l1) / ((1 + np.sqrt(n[at])) / alpha + l2))

    fit, held, seen = [], [], Counter()
    for text, lang in rows:
        at, count = np.unique(ngrams(text), return_counts=True)
        seen[lang] += 1
        (fit if seen[lang] % 5 else held).append(
            (np.append(at, size - 1), np.append(SCALE * count / count.sum() * idf[at], 1.0), languages.index(lang)))
    held = held or fit
    for _ in range(epochs):
        for at, x, y in fit:
            w = weights(at)
            p = np.exp((s := x @ w) - s.max())
            p /= p.sum()
            p[y] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(np.arange(size))
    scores, truth = np.array([x @ w[at] for at, x, _ in held]), np.array([y for *_, y in held])

    def loss(t):
        s = scores / t - (scores / t).max(axis=1, keepdims=True)
        return (np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), truth]).mean()

    return LanguageModel(languages, w[:-1] * idf[:, None], w[-1], min(np.geomspace(0.2, 5, 41), key=loss))


def fit_language_model(docs: DataFrame, train_rows: int = TRAIN_ROWS) -> LanguageModel:
    """Learns from ``text`` and non-null ``lang`` of ``docs``."""
    known = docs.where("lang is not null and text is not null")
    frequencies, texts = document_frequencies(known)
    rows = evenly_sampled_texts(known, known.select("doc_id", "lang"), "lang", train_rows).select("text", "lang").collect()
    return train([tuple(r) for r in rows], frequencies, texts)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (probability of that language)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def score(texts: pa.Array) -> dict:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    return append_columns(docs, text, added, score)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out."""
    docs = read_documents(spark, tables_dir, "doc_id", "text", "lang")
    model = fit_language_model(docs.where(may_learn_from()))
    scored = identify_language(docs.select("doc_id", "text", (~may_learn_from()).alias("held_out")), model)
    return scored.select("doc_id", "held_out", "lang_pred", "score")
