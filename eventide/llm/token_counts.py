"""Token counts by a SentencePiece model, without keeping the tokens.

Texts are cut at spaces that no token can span, and each distinct segment of a
slice is encoded once, in batches of equal bytes; only lengths leave the
encoder.  A cut space belongs to the segment behind it: the encoder puts that
space in front of every segment itself.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import append_columns, read_documents
from eventide.llm.byte_bpe import ship_file

SPACE = "▁"
# A space behind any character but a space (or the sign that stands for one).
SAFE_CUT = re.compile(f"(?<=[^ {SPACE}]) ")
BATCH_BYTES = 256 << 10
SLICE = 12 << 20
# Counts of so many segments are kept from one slice to the next.
REMEMBERED = 400_000


class SegmentCounter:
    """Counts tokens segment by segment, remembering the counts of segments."""

    def __init__(self, path: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        # Cutting before a space is safe if no token has one behind another character.
        self.can_cut = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self.known: dict[str, int] = {}

    def _encoded_lengths(self, texts: list[str]) -> list[int]:
        lengths, start, size = [], 0, 0
        for i, text in enumerate(texts):
            size += len(text) + 1
            if size >= BATCH_BYTES or i == len(texts) - 1:
                lengths += map(len, self.model.encode(texts[start:i + 1], num_threads=1))
                start, size = i + 1, 0
        return lengths

    def _segment_counts(self, segments: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [s for s in segments if s not in self.known]
        self.known.update(zip(new, self._encoded_lengths(new)))
        self.known[""] = 1  # a space at the end of a text
        return np.fromiter(map(self.known.__getitem__, segments), np.int64, len(segments))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        if not self.can_cut:
            return np.array(self._encoded_lengths(texts.to_pylist()), np.int64)
        odd = pc.or_(pc.match_substring_regex(texts, f"  |{SPACE}"), pc.starts_with(texts, " "))
        odd_rows = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        words = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        coded = words.flatten().dictionary_encode()
        counts = self._segment_counts(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        total = np.diff(np.concatenate(([0], np.cumsum(counts)))[bounds])
        for row in odd_rows.tolist():
            total[row] = self._segment_counts(SAFE_CUT.split(texts[row].as_py())).sum()
        total[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
        return total


@lru_cache(maxsize=2)
def load_counter(path: str) -> SegmentCounter:
    return SegmentCounter(path)


def count_tokens(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``; null and empty texts have none."""
    name = ship_file(docs.sparkSession, model_path)
    added = T.StructType([T.StructField("n_tokens", T.LongType())])
    return append_columns(docs, text, added,
                          lambda texts: {"n_tokens": load_counter(SparkFiles.get(name)).count(texts)}, SLICE)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_documents(spark, tables_dir, "doc_id", "text").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens",
                                           (F.col("n_tokens") > limit).alias("over_limit"))
