"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

The 64 fingerprint bits are grouped into parts of correlated bits.  Two
fingerprints within ``d`` bits agree, in at least one part, up to that part's
threshold, if the thresholds plus one sum to ``d + 1``.  Dynamic programming
picks the thresholds with the fewest expected candidates.  A part with
threshold ``t`` is probed by leaving out every choice of ``t`` of its bits.
Fingerprints that agree on a probe are verified bit by bit.

Only distinct fingerprints are compared.  A group with too many of them is
divided again by the same principle over its remaining bits; as these get
fewer with each division, a group's size has a fixed bound in the end.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import append_columns, dealt_by, read_documents
from eventide.operators.graph import connected_components
from eventide.session import run_dir

PARTS = 4
GROUP_LIMIT = 4096
PROBE_COST = 200  # a row to shuffle and sort, in comparisons of two fingerprints
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str, words: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number."""
    parts = text.encode().translate(_LOWER).split()
    if not parts:
        return 0
    joined, digest = b" ".join(parts), xxhash.xxh64_digest
    if len(parts) <= words:
        hashes = digest(joined, 42)
    else:
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
        starts = [0, *(ends + 1).tolist()]
        hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends[words - 1:].tolist())])
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    if len(table) < 256:
        ones = np.unpackbits(table, axis=1).sum(axis=0, dtype=np.int64)
    else:
        ones = np.concatenate([np.bincount(table[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(table)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (long)."""
    added = T.StructType([T.StructField("fingerprint", T.LongType())])
    return append_columns(docs, text, added,
                          lambda texts: {"fingerprint": [fingerprint(t, words) for t in texts.to_pylist()]})


def _bit_pairs(distinct: DataFrame) -> np.ndarray:
    """How often two bits are set together: a 64 x 64 table over all rows."""
    def count(batches):
        total = np.zeros((64, 64), np.int64)
        for batch in batches:
            bits = _unpacked(batch.column(0).to_numpy())
            total += (bits.T.astype(np.float64) @ bits).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"pair": np.arange(4096), "n": total.ravel()})

    rows = distinct.select("fp").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    table = np.zeros(4096)
    for pair, n in rows:
        table[pair] = n
    return table.reshape(64, 64)


def _unpacked(values: np.ndarray) -> np.ndarray:
    """Bits of each number, the lowest first."""
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)


def correlated_parts(together: np.ndarray, rows: int) -> list[list[int]]:
    """Parts of equal size; each starts with a free bit and takes the bits that
    correlate most with what it holds."""
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, parts = set(range(64)), []
    while free:
        part = [min(free)]
        free.remove(part[0])
        while len(part) < 64 // PARTS:
            part.append(max(sorted(free), key=lambda b: related[b, part].sum()))
            free.remove(part[-1])
        parts.append(sorted(part))
    return parts


def allocate_thresholds(costs: np.ndarray, distance: int) -> list[int]:
    """Thresholds (-1: part not used) whose plus-ones sum to ``distance + 1``
    at the least total cost; ``costs[part, threshold + 1]``."""
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict = {}
        for used, (total, chosen) in best.items():
            for t in range(distance + 2 - used):
                step[used + t] = min(step.get(used + t, (np.inf, [])), (total + cost[t], [*chosen, t - 1]))
        best = step
    return best[distance + 1][1]


def _value(bits: list[int]):
    """The bits of ``fp`` at these places as one small number."""
    parts = [F.shiftright("fp", b).bitwiseAND(F.lit(1)) * (1 << i) for i, b in enumerate(bits)]
    return sum(parts[1:], parts[0])


def _candidate_costs(distinct: DataFrame, parts: list[list[int]], distance: int) -> np.ndarray:
    """Expected candidates of each part and threshold, from all values' counts."""
    counted = (distinct.select(F.posexplode(F.array(*[_value(p) for p in parts])).alias("part", "value"))
               .groupBy("part", "value").count().collect())  # at most PARTS * 2**16 rows
    size = 1 << (64 // PARTS)
    costs = np.zeros((len(parts), distance + 2))
    held = np.zeros((len(parts), size))
    for part, value, n in counted:
        held[part, value] = n
    places = np.arange(size)
    for part, n in enumerate(held):
        shells = [n] + [np.zeros(size)] * distance
        for bit in range(64 // PARTS):
            shells = [shells[0]] + [shells[k] + shells[k - 1][places ^ (1 << bit)] for k in range(1, distance + 1)]
        costs[part, 1:] = np.cumsum([(n * s).sum() for s in shells])
        costs[part, 1:] += [PROBE_COST * n.sum() * len(list(combinations(range(64 // PARTS), t))) for t in range(distance + 1)]
    return costs


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _probe_masks(parts: list[list[int]], thresholds: list[int]) -> list[int]:
    """The bits on which a probe asks for agreement."""
    return [_signed(sum(1 << b for b in part if b not in left_out)) for part, t in zip(parts, thresholds) if t >= 0
            for left_out in combinations(part, t)]


def _linked(distance: int):
    """Verifies the fingerprints of each probe; links each to one in its reach
    so that all that hang together stay together."""
    def compare(fps: np.ndarray, group: np.ndarray):
        labels = np.arange(len(fps))
        longest = np.bincount(group).max()
        left, right = [], []
        for step in range(1, int(longest)):
            rows = np.flatnonzero(group[:-step] == group[step:])
            near = np.bitwise_count((fps[rows] ^ fps[rows + step]).view(np.uint64)) <= distance
            left.append(rows[near])
            right.append(rows[near] + step)
            if sum(map(len, left[-64:])) > 1 << 20 or step == longest - 1:
                a, b = np.concatenate(left), np.concatenate(right)
                while len(a):
                    low = np.minimum(labels[a], labels[b])
                    np.minimum.at(labels, labels[a], low)
                    np.minimum.at(labels, labels[b], low)
                    while (labels[labels] != labels).any():
                        labels = labels[labels]
                    open_ = labels[a] != labels[b]
                    a, b = a[open_], b[open_]
                left, right = [], []
        tied = np.flatnonzero(labels != np.arange(len(fps)))
        return fps[tied], fps[labels[tied]]

    def run(batches):
        rest = None
        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
            rows = rows if rest is None else np.concatenate((rest, rows))
            change = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            last = change[-1] if len(change) else 0
            rest = rows[last:]  # a probe's rows may go on in the next batch
            yield from links(rows[:last])
        if rest is not None:
            yield from links(rest)

    def links(rows):
        if len(rows) > 1:
            group = np.concatenate(([0], np.cumsum((rows[1:, :2] != rows[:-1, :2]).any(axis=1))))
            src, dst = compare(np.ascontiguousarray(rows[:, 2]), group)
            yield pa.RecordBatch.from_pydict({"src": src, "dst": dst})

    return run


def _narrower(mask: int) -> list[int]:
    """Masks that also ask for agreement on a share of the bits still open."""
    open_bits = [b for b in range(64) if not mask >> b & 1]
    return [_signed((mask & (1 << 64) - 1) | sum(1 << b for b in open_bits[i::PARTS])) for i in range(PARTS)]


def fingerprint_links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(src, dst)`` that connect all of the distinct fingerprints ``fp``
    within ``distance`` bits of each other, directly or over others."""
    rows = distinct.count()
    parts = correlated_parts(_bit_pairs(distinct), rows)
    masks = _probe_masks(parts, allocate_thresholds(_candidate_costs(distinct, parts, distance), distance))
    found = None
    probes = distinct.select("fp", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
    while True:
        probes = probes.withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = probes.groupBy("mask", "value").count().where("count > 1")
        shared = probes.join(sizes, ["mask", "value"]).checkpoint()
        small = (dealt_by(shared.where(F.col("count") <= GROUP_LIMIT).select("mask", "value", "fp"), "mask", "value")
                 .sortWithinPartitions("mask", "value")
                 .mapInArrow(_linked(distance), "src long, dst long"))
        found = small if found is None else found.unionByName(small)
        large = shared.where(F.col("count") > GROUP_LIMIT)
        wide = [r[0] for r in large.select("mask").distinct().collect()]  # a few masks at most
        if not wide:
            return found
        table = F.create_map(*[x for m in wide for x in (
            F.lit(m).cast("long"), F.array(*[F.lit(n).cast("long") for n in _narrower(m)]))])
        probes = large.select("fp", F.explode(table[F.col("mask")]).alias("mask"))


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Documents hang together if a chain of fingerprints, each within
    ``distance`` bits of the next, joins them; the component is the smallest id
    in reach.  Texts without words have fingerprint zero.  A group in which
    every id is null has a null component.
    """
    spark = docs.sparkSession
    stage = run_dir(spark, "simhash")
    with_fingerprints(docs.select(doc_id, text), text, words).select(
        F.col(doc_id).alias("doc_id"), F.col("fingerprint").alias("fp")).write.parquet(stage)
    marked = spark.read.parquet(stage)
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = fingerprint_links(distinct, distance).checkpoint()
    parts = connected_components(spark, links)
    named = distinct.join(parts, distinct.fp == parts.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(lowest, "component").select("fp", "component_id")
    return marked.join(groups, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint (in hex) and group of near-duplicates."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir, "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
