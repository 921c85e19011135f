"""Finds benchmark passages in documents by Wu-Manber multi-pattern search.

Texts and benchmark items are brought to one form: A-Z in lower case, words
joined by single spaces.  A pattern is a window of ten consecutive item words
(or a whole shorter item).  A table of text blocks tells how far the search may
jump; where no jump is possible, the patterns whose start ends in that block
are compared directly.  Patterns of similar length share a search, so a short
item does not shorten the jumps for the others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import append_columns, read_documents, stored
from eventide.session import run_dir

WINDOW = 10
# Benchmarks are searched in blocks of about so many bytes of text, one at a time,
# so what the driver and each task hold does not grow with the number of items.
BLOCK_BYTES = 1 << 20
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def normal_words(text: str) -> list[bytes]:
    """Words of digits, letters and non-ASCII characters, A-Z in lower case."""
    return text.encode().translate(_WORD_BYTES).split()


class WuManber:
    """Search for patterns of at least ``shortest`` bytes."""

    def __init__(self, patterns: list[bytes], shortest: int):
        self.shortest = shortest
        self.block = min(8, max(2, shortest // 3))
        self.jump = shortest - self.block + 1
        self.shifts: dict[bytes, int] = {}
        self.ending: dict[bytes, list[int]] = defaultdict(list)
        self.patterns = patterns
        for number, pattern in enumerate(patterns):
            for end in range(self.block, shortest + 1):
                block = pattern[end - self.block:end]
                self.shifts[block] = min(self.shifts.get(block, self.jump), shortest - end)
            self.ending[pattern[shortest - self.block:shortest]].append(number)

    def find(self, text: bytes) -> list[tuple[int, int]]:
        """``(start, pattern number)`` of every occurrence."""
        found, at, size = [], self.shortest, self.block
        shift, jump, length = self.shifts.get, self.jump, len(text)
        while at <= length:
            block = text[at - size:at]
            step = shift(block, jump)
            if step:
                at += step
                continue
            start = at - self.shortest
            found += [(start, n) for n in self.ending[block] if text.startswith(self.patterns[n], start)]
            at += 1
        return found


class Passages:
    """Patterns of some benchmark items and the searches over them."""

    def __init__(self, items: list[tuple]):
        owners: dict[bytes, set] = defaultdict(set)
        for item, text in items:
            words = normal_words(text or "")
            for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
                owners[b" " + b" ".join(words[i:i + WINDOW]) + b" "].add(str(item))
        by_size = defaultdict(list)
        for pattern in owners:
            by_size[len(pattern).bit_length()].append(pattern)
        self.searches = [(WuManber(p, min(map(len, p))), [sorted(owners[x]) for x in p], [x.count(b" ") - 1 for x in p])
                         for p in by_size.values()]

    def hits(self, text: str) -> tuple[int, list[int], list[str]]:
        """Number of words, the hit ones (from 0) and the items found."""
        words = normal_words(text)
        joined = b" " + b" ".join(words) + b" "
        hit, items, spaces = set(), set(), None
        for search, owners, sizes in self.searches:
            for start, number in search.find(joined):
                if spaces is None:
                    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
                word = int(np.searchsorted(spaces, start))
                hit.update(range(word, word + sizes[number]))
                items.update(owners[number])
        return len(words), sorted(hit), sorted(items)


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[list[tuple]]:
    """The items in blocks of about ``block_bytes``, each fetched when its turn comes."""
    rows = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    if blocks > 1:
        folder = run_dir(benchmark.sparkSession, "benchmark-blocks")
        numbered = rows.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
        numbered.repartition("block").write.partitionBy("block").parquet(folder)
        rows = benchmark.sparkSession.read.parquet(folder)
    for block in range(blocks):
        part = rows.where(F.col("block") == block) if blocks > 1 else rows
        yield [tuple(r) for r in part.select("item", "text").collect()]


def _search(docs: DataFrame, text: str, passages: Broadcast) -> DataFrame:
    added = T.StructType([T.StructField("n_words", T.LongType()),
                          T.StructField("hit_words", T.ArrayType(T.LongType())),
                          T.StructField("items", T.ArrayType(T.StringType()))])

    def search(texts: pa.Array) -> dict:
        found = [passages.value.hits(value) for value in texts.to_pylist()]
        return {name: [f[i] for f in found] for i, name in enumerate(added.fieldNames())}

    return append_columns(docs, text, added, search)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (numbers of the words inside a
    benchmark passage) and ``items`` (whose passages occur, sorted as strings).
    Null and empty texts have no words; items without words match nothing.

    A benchmark of several blocks takes one pass over the texts for each.  The
    first pass is stored with all rows, the others only with their hits, which
    are then merged by row.
    """
    spark = docs.sparkSession
    blocks = (spark.sparkContext.broadcast(Passages(b)) for b in benchmark_blocks(benchmark, item, item_text, block_bytes))
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return _search(docs, text, first)
    folder, row = run_dir(spark, "benchmark-passages"), "_row"
    while row in map(str.lower, docs.columns):
        row += "_"
    found = stored(_search(docs.withColumn(row, F.monotonically_increasing_id()), text, first), f"{folder}/first")
    first.destroy()
    texts = found.select(row, text)
    for number, block in enumerate(chain([second], blocks)):
        hits = _search(texts.withColumnsRenamed({text: "text", row: "row"}), "text", block)
        hits.where(F.size("hit_words") > 0).select("row", "hit_words", "items").write.parquet(f"{folder}/more/block={number}")
        block.destroy()
    # A text has at most one row in each block, so these groups stay small.
    more = spark.read.schema("row long, hit_words array<long>, items array<string>").parquet(f"{folder}/more").groupBy("row").agg(
        F.flatten(F.collect_list("hit_words")).alias("_hits"), F.flatten(F.collect_list("items")).alias("_found"))
    merged = lambda old, new: F.array_sort(F.array_union(found[old], F.coalesce(more[new], F.array().cast(found.schema[old].dataType))))
    both = {"hit_words": merged("hit_words", "_hits"), "items": merged("items", "_found")}
    return found.join(more, found[row] == more["row"], "left").select(
        *[both[c].alias(c) if c in both else found[c] for c in found.columns if c != row])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its words inside benchmark passages,
    and the number and a digest of the items that they come from."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = find_passages(read_documents(spark, tables_dir, "doc_id", "text"), benchmark)
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))
