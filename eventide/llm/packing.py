"""Packs documents into training sequences without padding.

A document's tokens are cut into pieces whose lengths are powers of two: as many
of the greatest length as fit, then one for each binary digit of the rest.  Each
piece is a sequence of its own, so no sequence crosses documents.  Sequences are
stored by length; a batch from one bucket needs no padding.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import read_documents, sized_slices, texts_of
from eventide.llm.byte_bpe import ship_file
from eventide.session import run_dir

END = 0  # follows every document
SLICE = 4 << 20
# How byte-level tokenizers cut a text into pieces.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def load_encoder(path: str):
    """A function from a text to its ids in a byte-level BPE tokenizer file.

    It gives the ids of the file's own library, several times as fast.  Like
    there, the text of an added token stands for that token.
    """
    import tiktoken
    from tokenizers import Tokenizer
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    vocabulary, added = tokenizer["model"]["vocab"], {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    # Vocabulary files write bytes without a visible character as characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items() if token not in added}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in tokenizer["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the ids in {path} do not follow the order of its merges")
    fast = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    own = Tokenizer.from_file(path)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # it gives up on runs of a million spaces
            return own.encode(text, add_special_tokens=False).ids

    return encode


def encode_texts(encode, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each text followed by ``END``, and how many each has."""
    coded = [encode(text) + [END] for text in texts]
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    return np.fromiter(chain.from_iterable(coded), "<u4", sizes.sum()), sizes


def binary_pieces(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, start, length)`` of the pieces of documents with ``sizes``
    tokens; ``longest`` is a power of two."""
    whole = sizes // longest
    documents, lengths = [np.repeat(np.arange(len(sizes)), whole)], [np.full(whole.sum(), longest)]
    for digit in range(longest.bit_length() - 2, -1, -1):
        has = np.flatnonzero(sizes >> digit & 1)
        documents.append(has)
        lengths.append(np.full(len(has), 1 << digit))
    document, length = np.concatenate(documents), np.concatenate(lengths).astype(np.int64)
    order = np.argsort(document, kind="stable")  # longer pieces first within a document
    document, length = document[order], length[order]
    before = np.cumsum(length) - length
    return document, before - (np.cumsum(sizes) - sizes)[document], length


def pack_documents(docs: DataFrame, tokenizer_path: str, row_id: str = "doc_id", text: str = "text",
                   longest: int = 1024) -> DataFrame:
    """One row for each piece of each document, stored in buckets by ``length``.

    ``ids`` holds the token ids as little-endian 32-bit numbers, ``start`` the
    number of the document's ids before them, ``doc_tokens`` all of its ids
    with the end mark; ``sequence_id`` numbers the sequences.  A null or empty
    text is its end mark alone; ``longest`` must be a power of two.  Repeated
    rows are packed each for itself, and other columns are left out.
    """
    if longest < 1 or longest & longest - 1:
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    name, folder = ship_file(docs.sparkSession, tokenizer_path), run_dir(docs.sparkSession, "sequences")
    rows = docs.select(F.col(row_id).alias("row_id"), F.col(text).alias("text"))
    schema = f"row_id {rows.schema['row_id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long"

    def cut(batches):
        encode = load_encoder(SparkFiles.get(name))
        for batch in sized_slices(batches, "text", SLICE):
            ids, sizes = encode_texts(encode, texts_of(batch, "text").to_pylist())
            document, start, length = binary_pieces(sizes, longest)
            bounds = np.concatenate(([0], np.cumsum(length))) * 4
            data = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            out = pa.RecordBatch.from_arrays([
                batch.column("row_id").take(pa.array(document)), pa.array(start), pa.array(length), data.cast(pa.binary()),
                pa.array(sizes[document])], names=["row_id", "start", "length", "ids", "doc_tokens"])
            yield from (out.slice(at, 8192) for at in range(0, len(length), 8192))

    rows.mapInArrow(cut, schema).write.partitionBy("length").parquet(folder)
    kept = docs.sparkSession.read.schema(schema).parquet(folder)
    return kept.select(F.col("row_id").alias(row_id), "start", "length", "ids", "doc_tokens",
                       F.monotonically_increasing_id().alias("sequence_id"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document is, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(read_documents(spark, tables_dir, "doc_id", "text"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         F.lit(0).cast("long").alias("offset"))
