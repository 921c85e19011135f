"""Hard negatives for contrastive training, found through blocks with zone maps.

All vectors are written to Parquet in the order of a Hilbert curve, which keeps
near ones together, and cut into blocks.  A block's zone map is the smallest and
largest value of each dimension; interval arithmetic over it bounds the inner
products that an anchor can have with the block's rows.  An anchor first searches
its own block.  What it finds there, and the window of scores that it looks for,
decide by the bounds which other blocks it must read.

Anchors come to a block one by one, so a task holds one block and a few anchors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.batches import dealt_by
from eventide.llm.vectors import matrix_of, usable, widest
from eventide.session import run_dir

BLOCK_BITS = 11  # 2,048 rows in a block
ZONES = 1024  # zone maps that a task holds
VISITS = 1 << 16  # anchors that one task brings to a block
AT_ONCE = 256  # anchors whose scores are in memory
CURVE_BITS = 4  # of each dimension
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
ANCHOR = "anchor_id long, anchor_label long, anchor array<long>, home long, low array<long>, high array<long>"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Position on the Hilbert curve of points with ``bits`` bits per dimension,
    as byte strings that sort like the positions."""
    x = cells.T.astype(np.int64)  # one row per dimension
    for level in range(bits - 1, 0, -1):  # undo the turns of the coarser cells
        bit, below = 1 << level, (1 << level) - 1
        for row in x:
            turned = (row & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(turned, below, swap)
            row ^= swap
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    planes = [(x >> level & 1).astype(np.uint8) for level in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T, axis=1)]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    if np.abs(a).max(initial=0).astype(float) * np.abs(b).max(initial=0) * max(1, a.shape[1]) < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any point of each box."""
    plus, minus = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(plus, low) + products(minus, high), products(plus, high) + products(minus, low)


def in_blocks(df: DataFrame, row_id: str, label: str, vector: str, scale: int, path: str, block_bits: int) -> DataFrame:
    """Usable rows as integers in Hilbert order, written with their ``block``."""
    rows = df.where(usable(vector) & F.col(label).isNotNull()).select(
        F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(scale * x.cast("double"))).alias("v"))
    width = widest(rows, "v")
    least, most = rows.agg(F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    span = max(1, (most or 0) - (least or 0) + 1)

    def place(batches):
        for batch in batches:
            cells = ((matrix_of(batch.column(2), width) - (least or 0)).astype(float) / span * (1 << CURVE_BITS)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells, CURVE_BITS), pa.binary())],
                                             names=["id", "label", "v", "key"])

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.mapInArrow(place, "id long, label long, v array<long>, key binary") if width else rows.withColumn("key", F.lit(b""))
    placed.repartitionByRange(parts, "key", "id").sortWithinPartitions("key", "id").select(
        "id", "label", "v", F.shiftright(F.monotonically_increasing_id(), block_bits).alias("block")).write.parquet(path)
    return df.sparkSession.read.schema("id long, label long, v array<long>, block long").parquet(path)


def zone_maps(blocks: DataFrame, width: int) -> DataFrame:
    """``block, least, most`` of every block.  Rows that stand together are
    summed up before the shuffle."""
    def bounds(batches):
        for batch in batches:
            if batch.num_rows:
                v, block = matrix_of(batch.column(0), width), batch.column(1).to_numpy()
                cuts = np.concatenate(([0], np.flatnonzero(np.diff(block)) + 1))
                yield pa.RecordBatch.from_pydict({
                    "block": block[cuts], "least": pa.array(np.minimum.reduceat(v, cuts).tolist(), pa.list_(pa.int64())),
                    "most": pa.array(np.maximum.reduceat(v, cuts).tolist(), pa.list_(pa.int64()))})

    def joined(name, pick):
        return F.reduce(F.slice(name, 2, F.size(name)), F.element_at(name, 1), lambda a, b: F.zip_with(a, b, pick)).alias(name)

    parts = blocks.select("v", "block").mapInArrow(bounds, "block long, least array<long>, most array<long>")
    return parts.groupBy("block").agg(F.collect_list("least").alias("least"), F.collect_list("most").alias("most")).select(
        "block", joined("least", lambda a, b: F.least(a, b)), joined("most", lambda a, b: F.greatest(a, b)))


def meet(held: DataFrame, visitors: DataFrame, prepare, work, schema: str) -> DataFrame:
    """``work(prepare(rows), batch)`` for the ``held`` rows of each ``place`` and
    every batch of ``visitors`` to it.

    A task reads the held rows of a place first, then lets its visitors pass.  A
    place with many visitors is open in several tasks (``shift``).
    """
    shifts = -(-max(1, visitors.select("anchor_id").distinct().count()) // VISITS)
    h, v = [c for c in held.columns if c != "place"], [c for c in visitors.columns if c != "place"]
    rows = held.select("place", F.explode(F.sequence(F.lit(0), F.lit(shifts - 1))).alias("shift"),
                       F.struct(*h).alias("held")).unionByName(
        visitors.select("place", F.pmod(F.xxhash64("anchor_id"), F.lit(shifts)).cast("int").alias("shift"),
                        F.struct(*v).alias("visitor")), allowMissingColumns=True)

    def run(batches):
        now, parts, ready = None, [], None
        for batch in batches:
            place, shift = batch.column("place").to_numpy(), batch.column("shift").to_numpy()
            waits = batch.column("held").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(place) != 0) | (np.diff(shift) != 0) | (np.diff(waits.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if a == b:
                    continue
                if now != (place[a], shift[a]):
                    now, parts, ready = (place[a], shift[a]), [], None
                if waits[a]:
                    parts.append(batch.column("held").slice(a, b - a))
                elif parts:
                    ready = ready or prepare(pa.concat_arrays(parts))
                    for at in range(a, b, AT_ONCE):
                        yield from work(ready, pa.RecordBatch.from_struct_array(batch.column("visitor").slice(at, min(AT_ONCE, b - at))))

    return dealt_by(rows, "place", "shift").sortWithinPartitions("place", "shift", F.col("held").isNull()).mapInArrow(run, schema)


def _windows(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """One row per anchor, one column per window; missing ones never match."""
    column = batch.column(name)
    width = max(pa.compute.list_value_length(column).to_pylist())
    out = np.full((len(column), width), HIGHEST if name == "low" else LOWEST)
    for row, values in zip(out, column.to_pylist()):
        row[:len(values)] = values
    return out


def blocks_to_read(zones: DataFrame, anchors: DataFrame, width: int) -> DataFrame:
    """``anchors`` with the ``place`` of each block, but for their own, that may
    have a row in one of their windows."""
    regions = -(-max(1, zones.count()) // ZONES)
    held = zones.withColumn("place", F.pmod(F.xxhash64("block"), F.lit(regions)))

    def prepare(rows):
        return rows.field(0).to_numpy(), matrix_of(rows.field(1), width), matrix_of(rows.field(2), width)

    def work(ready, batch):
        block, least, most = ready
        low, high = score_bounds(matrix_of(batch.column("anchor"), width), least, most)
        need = ((high[:, :, None] >= _windows(batch, "low")[:, None]) & (low[:, :, None] <= _windows(batch, "high")[:, None])).any(2)
        row, which = np.nonzero(need & (block != batch.column("home").to_numpy()[:, None]))
        out = batch.take(pa.array(row))
        for at in range(0, len(row), 1 << 13):
            part = out.slice(at, 1 << 13)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(block[which[at:at + (1 << 13)]])], names=[*batch.schema.names, "place"])

    everywhere = anchors.withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(regions - 1).cast("long"))))
    return meet(held, everywhere, prepare, work, f"{ANCHOR}, place long")


def search(blocks: DataFrame, visits: DataFrame, width: int, count: int, same_label: bool) -> DataFrame:
    """The first ``count`` rows that each visit finds in each window of its
    anchor: ``anchor_id, window, id, score``.  The anchor itself is left out."""
    def prepare(rows):
        ids = rows.field(0).to_numpy()
        order = np.argsort(ids)  # the first of equal scores is then the smallest id
        return ids[order], rows.field(1).to_numpy()[order], matrix_of(rows.field(2), width)[order]

    def work(ready, batch):
        ids, labels, vectors = ready
        anchor = batch.column("anchor_id").to_numpy()
        scores = products(matrix_of(batch.column("anchor"), width), vectors)
        fits = ((batch.column("anchor_label").to_numpy()[:, None] == labels) == same_label) & (anchor[:, None] != ids)
        low, high = _windows(batch, "low"), _windows(batch, "high")
        every = np.arange(len(anchor))
        for window in range(low.shape[1]):
            left = np.where(fits & (scores >= low[:, window, None]) & (scores <= high[:, window, None]), scores, LOWEST)
            for _ in range(min(count, len(ids))):
                best = left.argmax(1)
                found = np.flatnonzero(left[every, best] > LOWEST)
                if not len(found):
                    break
                yield pa.RecordBatch.from_pydict({
                    "anchor_id": anchor[found], "window": np.full(len(found), window, np.int32), "id": ids[best[found]],
                    "score": scores[found, best[found]]})
                left[every, best] = LOWEST

    held = blocks.select(F.col("block").alias("place"), "id", "label", "v")
    return meet(held, visits, prepare, work, "anchor_id long, window int, id long, score long")


def first_in_windows(blocks: DataFrame, zones: DataFrame, anchors: DataFrame, width: int, count: int, same_label: bool,
                     path: str) -> DataFrame:
    """The first ``count`` rows of all blocks in each window, with their ``rank``."""
    spark, order = blocks.sparkSession, Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")

    def first(found):
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    search(blocks, anchors.withColumn("place", F.col("home")), width, count, same_label).write.parquet(f"{path}-home")
    home = spark.read.parquet(f"{path}-home")
    # A full window needs no row below the last one found so far.
    floor = first(home).where(F.col("rank") == count).groupBy("anchor_id").agg(
        F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("floor"))
    narrowed = anchors.join(floor, "anchor_id", "left").withColumn(
        "low", F.transform("low", lambda x, i: F.greatest(x, F.try_element_at("floor", i)))).drop("floor")
    away = search(blocks, blocks_to_read(zones, narrowed.select(anchors.columns), width), width, count, same_label)
    return first(home.unionByName(away))


def mine(df: DataFrame, row_id: str = "vec_id", label: str = "label", vector: str = "embedding", *,
         anchor_every: int = 50, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
         scale: int = 256, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Hard negatives of every anchor and positive.

    Anchors are the rows whose id is divisible by ``anchor_every``.  A score is
    the inner product of vectors of integers, ``floor(scale * entry)``; equal
    scores go by id.  An anchor's positives are the ``positives`` rows of its
    label with the highest scores.  Its negatives for one of them are the first
    ``negatives`` rows of other labels whose score is between ``window`` percent
    of the positive's.  Rows without a label, or whose vector is null or holds
    null or non-finite entries, take no part; shorter vectors are filled up with
    zeros.  An empty table gives no rows.
    """
    spark, stage = df.sparkSession, run_dir(df.sparkSession, "hard-negatives")
    blocks = in_blocks(df, row_id, label, vector, scale, f"{stage}/blocks", block_bits)
    width = widest(blocks, "v")
    zone_maps(blocks, width).write.parquet(f"{stage}/zones")
    zones = spark.read.parquet(f"{stage}/zones")
    anchors = blocks.where(F.col("id") % anchor_every == 0).select(
        F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("v").alias("anchor"), F.col("block").alias("home"),
        F.array(F.lit(LOWEST + 1)).alias("low"), F.array(F.lit(HIGHEST)).alias("high"))
    first_in_windows(blocks, zones, anchors, width, positives, True, f"{stage}/positives").select(
        "anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")).write.parquet(f"{stage}/positives")
    found = spark.read.parquet(f"{stage}/positives")
    # No score lies between two shares of a negative one.
    least = F.expr(f"(positive_score * {window[0]} + 99) div 100")
    most = F.expr(f"positive_score * {window[1]} div 100")
    windows = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        "window", F.when(F.col("positive_score") < 0, HIGHEST).otherwise(least).alias("low"),
        F.when(F.col("positive_score") < 0, LOWEST + 1).otherwise(most).alias("high")))).alias("w"))
    seekers = anchors.drop("low", "high").join(windows, "anchor_id").select(
        "anchor_id", "anchor_label", "anchor", "home", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    return first_in_windows(blocks, zones, seekers, width, negatives, False, f"{stage}/negatives").join(
        found, ["anchor_id", "window"]).select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                                               F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
