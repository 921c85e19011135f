"""Byte-level BPE: encoding by numpy matrices of padded pieces, and decoding.

Texts are cut into the pieces of the tokenizer's split pattern.  Every distinct
piece of a slice is encoded once: pieces of similar length form a padded matrix
of token ids, and in each round every row merges its leftmost pair of lowest
rank.  The rank of a pair comes from a hash table over all pairs of tokens
whose bytes join to a token.  Finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.llm.batches import append_columns, read_documents

# How the rank files' tokenizer cuts a text into pieces.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = np.iinfo(np.int32).max
# Longer pieces (runs of letters without a space) use a heap: rounds over a
# wide matrix would take time with the square of the length.
LONG_PIECE = 128
SLICE = 12 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Open-addressed hash table: a pair of token ids -> id of the joined token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ids = np.full(1 << self.bits, NO_PAIR, np.int32)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        ids = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(keys)
        while len(keys):
            # Of the pairs that want a free slot, the last one written gets it.
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ids[slots[placed]] = ids[placed]
            keys, ids, slots = keys[~placed], ids[~placed], (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the joined tokens, or ``NO_PAIR``; negative ids never join."""
        keys = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) << 32 | right)
        slots = self._slots(keys)
        out = np.full(len(keys), NO_PAIR, np.int32)
        rows = np.arange(len(keys))
        while len(rows):
            found = self.keys[slots]
            hit = found == keys
            out[rows[hit]] = self.ids[slots[hit]]
            more = ~hit & (found != -1)
            rows, keys, slots = rows[more], keys[more], (slots[more] + 1) & ((1 << self.bits) - 1)
        return out


class ByteBpe:
    """A byte-level BPE tokenizer over the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens: list = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.pattern = regex.compile(SPLIT_PATTERN)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the number of ids of each piece."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        starts = np.cumsum(sizes) - sizes
        out = self.byte_ids[data]
        counts = sizes.copy()
        # Buckets: padding adds a third of a row at most.
        bounds = [1, 2, 3, 4, 5, 6, 8, 10, 13, 17, 22, 29, 38, 50, 66, 88, LONG_PIECE]
        for low, high in zip(bounds, bounds[1:]):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            if len(rows):
                self._merge_bucket(out, counts, starts[rows], sizes[rows], rows, high)
        for row in np.flatnonzero(sizes > LONG_PIECE):
            ids = self._merge_long(out[starts[row]:starts[row] + sizes[row]].tolist())
            out[starts[row]:starts[row] + len(ids)] = ids
            counts[row] = len(ids)
        # Each piece's ids stand at the start of its bytes: drop what is left behind them.
        place = np.arange(len(out)) - np.repeat(starts, sizes)
        return out[place < np.repeat(counts, sizes)], counts

    def _merge_bucket(self, out, counts, starts, sizes, rows, width) -> None:
        column = np.arange(width)
        ids = np.where(column < sizes[:, None], out[np.minimum(starts[:, None] + column, len(out) - 1)], -1)
        joined = self.pairs.join(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), width - 1)
        lengths = sizes.copy()
        while len(ids):
            at = joined.argmin(axis=1)
            every = np.arange(len(ids))
            best = joined[every, at]
            done = best == NO_PAIR
            if done.any():
                where = starts[done][:, None] + column
                real = column < lengths[done][:, None]
                out[where[real]] = ids[done][real]
                counts[rows[done]] = lengths[done]
                go = ~done
                ids, joined, lengths, starts, rows = ids[go], joined[go], lengths[go], starts[go], rows[go]
                at, best, every = at[go], best[go], np.arange(len(ids))
                if not len(ids):
                    return
            # The merged token takes the left place; what follows moves up by one.
            moved = column[:-1] > at[:, None]
            ids[:, :-1] = np.where(moved, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ids[every, at] = best
            lengths -= 1
            joined[:, :-1] = np.where(moved[:, :-1], joined[:, 1:], joined[:, :-1])
            joined[:, -1] = NO_PAIR
            right = np.where(at + 1 < ids.shape[1], ids[every, np.minimum(at + 1, ids.shape[1] - 1)], -1)
            inner = at < joined.shape[1]
            joined[every[inner], at[inner]] = self.pairs.join(best, right)[inner]
            behind = np.flatnonzero(at > 0)
            joined[behind, at[behind] - 1] = self.pairs.join(ids[behind, at[behind] - 1], best[behind])

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges with a heap of pairs and a linked list of tokens."""
        pairs = self._pair_dict
        n = len(ids)
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        heap = [(rank, i, ids[i], ids[i + 1]) for i in range(n - 1)
                if (rank := pairs.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := pairs.get(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return [x for x in ids if x >= 0]

    @property
    def _pair_dict(self) -> dict[int, int]:
        if not hasattr(self, "_pairs_by_key"):
            used = self.pairs.keys >= 0
            self._pairs_by_key = dict(zip(self.pairs.keys[used].tolist(), self.pairs.ids[used].tolist()))
        return self._pairs_by_key

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text.

        A single space between two other characters always starts a new piece,
        so texts are cut there first and each distinct segment is split and
        encoded once.  Texts with other white space around a space are split
        as a whole.
        """
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        segments = coded.dictionary.to_pylist()
        codes = coded.indices.to_numpy()
        offsets = words.offsets.to_numpy().astype(np.int64) - words.offsets[0].as_py()
        odd = np.fromiter((not s or s[0].isspace() or s[-1].isspace() for s in segments), bool, len(segments))
        lone = np.diff(offsets) == 1
        text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
        whole = np.zeros(len(texts), bool)
        whole[text_of[odd[codes]]] = True
        whole &= ~lone
        # A segment at the start of a text has no space before it.
        first = np.zeros(len(codes), bool)
        first[offsets[:-1]] = True
        keep = ~whole[text_of]
        unit = codes * 2 + ~first
        used, place = np.unique(unit[keep], return_inverse=True)
        units = [" " * (u & 1) + segments[u >> 1] for u in used.tolist()]
        rows = np.flatnonzero(whole)
        units += texts.take(pa.array(rows)).to_pylist()
        # Units in text order: a run of segments, or the whole text.
        per_text = np.where(whole, 1, np.diff(offsets))
        order = np.empty(per_text.sum(), np.int64)
        starts = np.cumsum(per_text) - per_text
        order[starts[rows]] = len(used) + np.arange(len(rows))
        is_whole = np.zeros(len(order), bool)
        is_whole[starts[rows]] = True
        order[~is_whole] = place
        ids, counts = self._encode_units(units)
        encoded = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32),
                                           pa.array(ids, pa.int32())).take(pa.array(order))
        bounds = encoded.offsets.to_numpy()[np.concatenate((starts, [len(order)]))]
        return pa.ListArray.from_arrays(pa.array((bounds - bounds[0]).astype(np.int32)), encoded.flatten())

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [self.pattern.findall(u) for u in units]
        n_pieces = np.fromiter(map(len, split), np.int64, len(split))
        number: dict[str, int] = {}
        places = np.fromiter((number.setdefault(p, len(number)) for s in split for p in s), np.int64, n_pieces.sum())
        if not number:
            return np.zeros(0, np.int32), np.zeros(len(units), np.int64)
        ids, counts = self.encode_pieces([p.encode() for p in number])
        pieces = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32),
                                          pa.array(ids, pa.int32()))
        total = np.concatenate(([0], np.cumsum(counts[places])))
        ends = np.concatenate(([0], np.cumsum(n_pieces)))
        return pieces.take(pa.array(places)).flatten().to_numpy(), np.diff(total[ends])

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes of each list of ids."""
        return joined_tokens(self.tokens, ids)


def joined_tokens(table: pa.Array, ids: pa.ListArray) -> list[bytes]:
    """For each list, the entries of a binary ``table`` at its ids, joined."""
    flat = table.take(ids.flatten())
    bounds = np.frombuffer(flat.buffers()[1], np.int32, len(flat) + 1)
    data = memoryview(flat.buffers()[2] or b"")
    lists = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    return [bytes(data[a:b]) for a, b in zip(bounds[lists[:-1]].tolist(), bounds[lists[1:]].tolist())]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteBpe:
    """The tokenizer of a rank file, read once in each Python process."""
    return ByteBpe(read_ranks(path))


def ship_file(spark: SparkSession, path: str) -> str:
    """Sends a small vocabulary file to every executor; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens`` (array of ids); null and empty texts have none."""
    name = ship_file(docs.sparkSession, ranks_path)
    added = T.StructType([T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    return append_columns(docs, text, added,
                          lambda texts: {"tokens": load_tokenizer(SparkFiles.get(name)).encode(texts)}, SLICE)


def decode_documents(docs: DataFrame, ranks_path: str, tokens: str = "tokens") -> DataFrame:
    """``docs`` with ``decoded`` (binary): the bytes that ``tokens`` stand for."""
    name = ship_file(docs.sparkSession, ranks_path)

    def run(batches):
        for batch in batches:
            lists = pc.fill_null(batch.column(tokens), pa.scalar([], pa.list_(pa.int32())))
            decoded = load_tokenizer(SparkFiles.get(name)).decode(lists)
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    return docs.mapInArrow(run, T.StructType(docs.schema.fields + [T.StructField("decoded", T.BinaryType())]))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document; one row each with the number of
    tokens and SHA-256 digests of the ids (in decimal, joined by spaces) and of
    the decoded bytes.  A null text counts as empty."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    name = ship_file(spark, path)
    added = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                          T.StructField("decoded_sha256", T.StringType())])

    def digests(texts: pa.Array) -> dict:
        tokenizer = load_tokenizer(SparkFiles.get(name))
        ids = tokenizer.encode(texts)
        decimals = pa.array([b"%d " % i for i in range(len(tokenizer.tokens))], pa.binary())
        sha = hashlib.sha256
        return {"n_tokens": np.diff(ids.offsets.to_numpy()).astype(np.int64),
                "ids_sha256": [sha(x[:-1]).hexdigest() for x in joined_tokens(decimals, ids)],
                "decoded_sha256": [sha(x).hexdigest() for x in tokenizer.decode(ids)]}

    return append_columns(read_documents(spark, tables_dir, "doc_id", "text"), "text", added, digests,
                          SLICE).drop("text")
