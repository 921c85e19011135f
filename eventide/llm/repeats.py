"""Removes long passages that occur more than once, by enhanced suffix arrays.

Every 400-byte string has a mark: the smallest hash of its 100-byte substrings.
Neighbouring strings mostly share it, so a text is a short list of stretches,
and equal strings always lie in stretches of the same mark.  Stretches with an
exact copy are repeats as a whole.  The different stretches of one mark go into
a suffix array; a stack scan over its common prefixes walks the interval tree
and reports each repeat that more than one character precedes (a maximal one)
with all its occurrences.

A passage that very many texts share leaves as many different stretches at its
edges, all of one mark.  Such a crowded mark is not gathered in one task: its
stretches are cut again by longer marks, which fewer of them share.  What is
crowded even then, such as long texts that repeat one word or line, is settled by
counting the hashes of its 400-byte strings, which Spark does in parts.

Passages of over 50 words may be shorter than that.  They stay in the text, but
can be reported: see ``shared_passages``.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import dealt_by, joined_bytes, read_documents, sized_slices, stored, texts_of
from eventide.session import run_dir

LENGTH = 400
MARK = 100
BATCH_BYTES = 512 << 10  # of one suffix array
CROWD = 2000  # different stretches of a mark that one suffix array takes
CROWD_BYTES = 1 << 20  # and their bytes
WORD = 7  # symbols that the first sort compares
STRINGS = 1 << 16  # string hashes in a batch
PASSAGE_WORDS = 51
SAMPLE_WORDS = 40  # words of a passage that are compared
PARTS = "mark long, row long, start long, data binary, crowded boolean"
PART_NAMES = ["mark", "row", "start", "data", "crowded"]
_RANDOM = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def _powers(n: int, base: int = _BASE) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def string_hashes(text: bytes, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes that start at each place."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_RANDOM[np.frombuffer(text, np.uint8)] * _powers(len(text)))))
    # Dividing by the power at its place gives a string the same hash everywhere.
    low = (sums[size:] - sums[:-size]) * _powers(len(text) - size + 1, pow(_BASE, -1, 1 << 64))
    low = (low ^ (low >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return low ^ (low >> np.uint64(29))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``values`` from each start to its end, wherever they stand."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _powers(len(values)))))
    low = (sums[ends] - sums[starts]) * _powers(len(values) + 1, pow(_BASE, -1, 1 << 64))[starts]
    low = (low ^ (low >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return low ^ (low >> np.uint64(29))


def passage_marks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and marks: each passage of 51 words has the smallest hash
    of 40 neighbouring words in it as its mark, named once for neighbours."""
    data, bounds = joined_bytes(texts)
    inside = np.concatenate(([False], ~_SPACE[data]))  # every text ends with a line feed
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < PASSAGE_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words, text = _span_hashes(_RANDOM[data], starts, ends), np.searchsorted(bounds, starts, "right") - 1
    places = np.arange(len(words) - SAMPLE_WORDS + 1)
    low = _span_hashes(words, places, places + SAMPLE_WORDS)
    low = np.lib.stride_tricks.sliding_window_view(low, PASSAGE_WORDS - SAMPLE_WORDS + 1).min(axis=1)
    whole = np.flatnonzero(text[:len(low)] == text[PASSAGE_WORDS - 1:])
    low, text = low[whole], text[whole]
    first = np.flatnonzero(np.concatenate(([True], (low[1:] != low[:-1]) | (text[1:] != text[:-1])))[:len(low)])
    return text[first], low[first].view(np.int64)


def stretches(text: bytes, length: int = LENGTH, mark: int = MARK) -> list[tuple[int, int, int, int, bool]]:
    """``(mark, hash, start, end, again)`` of the stretches of a text;
    neighbouring ones overlap by ``length`` - 1 bytes.  ``again`` tells that the
    mark stands in the stretch twice, so that it may repeat a part of itself."""
    return _runs(text, string_hashes(text, mark), length, mark) if len(text) >= length else []


def _runs(text: bytes, low: np.ndarray, length: int, mark: int) -> list[tuple[int, int, int, int, bool]]:
    every = low
    width, reach = length - mark + 1, 1
    while reach < width:  # minimum over ``width`` neighbours by doubling
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    cuts = np.flatnonzero(low[1:] != low[:-1]) + 1
    starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(low)])) + length - 1
    marks = low[starts].view(np.int64).tolist()
    return [(m, int.from_bytes(hashlib.blake2b(text[a:b], digest_size=8).digest(), "little", signed=True), a, b,
             int(np.count_nonzero(every[a:b - mark + 1] == every.dtype.type(m & (1 << 64) - 1))) > 1)
            for m, a, b in zip(marks, starts.tolist(), ends.tolist())]


def suffix_array(symbols: np.ndarray, shortest: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the common prefix of each with the one before (0 if
    it is below ``shortest``).

    ``symbols`` are bytes plus one; 0 ends a text, and no prefix goes beyond it.
    Suffixes are sorted by their first seven symbols, then by twice as many in
    each round.  Only those that are still tied take part.
    """
    n = len(symbols)
    places = np.arange(n, dtype=np.int32)
    ends = np.flatnonzero(symbols == 0)
    left = ends[np.searchsorted(ends, places)] - places  # symbols up to the end of the text
    key, padded = np.zeros(n, np.int64), np.concatenate((symbols.astype(np.int64), np.zeros(WORD, np.int64)))
    for i in range(WORD):
        key = key << 9 | np.where(left > i, padded[i:i + n], 0)
    order = np.argsort(key, kind="stable").astype(np.int32)
    key = key[order]
    first = np.concatenate(([True], (key[1:] != key[:-1]) | (left[order[1:]] < WORD)))
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(first, places, 0))
    ranks, size = [rank], WORD
    while True:
        tied = np.flatnonzero(~(first & np.concatenate((first[1:], [True]))))
        if not len(tied):
            break
        suffixes = order[tied]
        key = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + size]
        by_key = np.argsort(key, kind="stable")
        key, suffixes = key[by_key], suffixes[by_key]
        order[tied] = suffixes
        first[tied] = np.concatenate(([True], key[1:] != key[:-1]))
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(np.where(first[tied], tied, 0))
        ranks.append(rank)
        size *= 2
    # The last round whose ties are shorter than ``shortest`` leaves the pairs that matter.
    enough = max((k for k in range(len(ranks)) if WORD << k <= shortest), default=-1)
    pairs = np.arange(1, n) if enough < 0 else np.flatnonzero(ranks[enough][order[1:]] == ranks[enough][order[:-1]]) + 1
    a, b, shared = order[pairs - 1].copy(), order[pairs].copy(), np.zeros(len(pairs), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = np.flatnonzero(ranks[level][a] == ranks[level][b])
        for x in (a, b, shared):
            x[same] += WORD << level
    more = np.ones(len(pairs), bool)
    for _ in range(WORD - 1):
        more &= (symbols[a] == symbols[b]) & (symbols[a] > 0)
        for x in (a, b, shared):
            x[more] += 1
    common = np.zeros(n, np.int64)
    common[pairs] = np.where(shared >= shortest, shared, 0)
    return order, common


def maximal_repeats(symbols: np.ndarray, shortest: int):
    """The sorted suffixes, and ``(length, first, last)`` of each repeat of
    ``shortest`` symbols or more that can be made longer neither to the left nor
    to the right: it starts at ``order[first:last]``."""
    order, common = suffix_array(symbols, shortest)
    return order, _intervals(symbols, order, common, shortest)


def _intervals(symbols: np.ndarray, order: np.ndarray, common: np.ndarray, shortest: int):
    before = symbols[order - 1].astype(np.int64)
    before = np.where((before == 0) | (order == 0), -1 - order, before)  # no two starts of texts are alike
    change = np.concatenate(([0], np.cumsum(before[1:] != before[:-1])))  # equal at both ends: one character before all
    edges = np.flatnonzero(np.diff(np.concatenate(([0], common >= shortest, [0]))))
    for first, last in edges.reshape(-1, 2).tolist():
        if change[first - 1] == change[last - 1]:
            continue
        stack: list[tuple[int, int]] = []
        for i, value in enumerate([*common[first:last].tolist(), 0], first):
            start = i - 1
            while stack and stack[-1][0] > value:
                length, start = stack.pop()
                if change[start] != change[i - 1]:
                    yield length, start, i
            if value and (not stack or stack[-1][0] < value):
                stack.append((value, start))


def repeated_spans(rows: list[tuple], length: int = LENGTH) -> list[tuple[int, int, int]]:
    """``(row, start, end)`` of what repeats among stretches ``(mark, row,
    start, bytes)`` of the same mark, given in order."""
    regions: list[list] = []
    for mark, row, start, data in rows:
        last = regions[-1] if regions else None
        if last and last[:2] == [mark, row] and start <= last[2] + len(last[3]):
            last[3] += data[max(0, last[2] + len(last[3]) - start):]  # the same text must not count twice
        else:
            regions.append([mark, row, start, data])
    if not regions:
        return []
    sizes = np.array([len(r[3]) + 1 for r in regions])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    symbols = np.frombuffer(b"\0".join([*(r[3] for r in regions), b""]), np.uint8).astype(np.int16) + 1
    symbols[bounds[1:] - 1] = 0
    order, repeats = maximal_repeats(symbols, length)
    longest = np.zeros(len(symbols), np.int64)
    for size, first, last in repeats:
        np.maximum(longest[first:last], size, out=longest[first:last])
    reach = np.zeros(len(symbols), np.int64)
    reach[order] = longest
    places = np.arange(len(symbols))
    covered = np.maximum.accumulate(np.where(reach > 0, places + reach, 0)) > places
    edges = np.flatnonzero(np.diff(np.concatenate(([0], covered, [0])))).reshape(-1, 2)
    inside = np.searchsorted(bounds, edges[:, 0], "right") - 1
    return [(regions[r][1], regions[r][2] + a - int(bounds[r]), regions[r][2] + b - int(bounds[r]))
            for r, (a, b) in zip(inside.tolist(), edges.tolist())]


def _scan_marks(batches, length: int):
    """Suffix arrays over whole groups of a mark, about ``BATCH_BYTES`` each."""
    held, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if size >= BATCH_BYTES and row[0] != held[-1][0]:
                yield from _spans_batch(held, length)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield from _spans_batch(held, length)


def _spans_batch(rows, length: int):
    if spans := repeated_spans(rows, length):
        yield pa.RecordBatch.from_pydict(dict(zip(("row", "start", "end"), map(pa.array, zip(*spans)))))


def _kinds(pieces: DataFrame, path: str) -> DataFrame:
    """One row for each different stretch, with the first place where it stands."""
    return stored(pieces.groupBy("mark", "hash").agg(
        F.count("*").alias("n"), F.max("again").alias("again"), F.min(F.struct("row", "start", "end")).alias("one")), path)


def _copied(pieces: DataFrame, kinds: DataFrame) -> DataFrame:
    """Where stretches with an exact copy stand."""
    return pieces.join(kinds.where("n > 1").select("mark", "hash"), ["mark", "hash"]).select("row", "start", "end")


def _compared(kinds: DataFrame, crowd: int, crowd_bytes: int) -> DataFrame:
    """The stretches whose mark has others to compare, and whether it has too many."""
    several = kinds.groupBy("mark").agg(
        F.count("*").alias("kinds"), F.max("again").alias("again"), F.sum(F.col("one.end") - F.col("one.start")).alias("bytes")).where("kinds > 1 or again")
    return kinds.join(several.select("mark", ((F.col("kinds") > crowd) | (F.col("bytes") > crowd_bytes)).alias("crowded")), "mark").select(
        "mark", "one.row", "one.start", "one.end", "crowded")


def _partial(parts: DataFrame, length: int) -> DataFrame:
    """What suffix arrays find in the marks that are not crowded."""
    return dealt_by(parts.where("not crowded").select("mark", "row", "start", "data"), "mark").sortWithinPartitions(
        "mark", "row", "start").mapInArrow(lambda batches: _scan_marks(batches, length), "row long, start long, end long")


def _cut_again(crowded: DataFrame, length: int, mark: int, crowd: int, crowd_bytes: int, path: str) -> tuple[DataFrame, DataFrame]:
    """Cuts stretches by a longer ``mark``: the copies among them, and what is left to compare."""
    def stretch(batches):
        for batch in batches:
            for row, start, data in zip(*(batch.column(i).to_pylist() for i in range(3))):
                found = [(m, h, start + a, start + b, again, row, data[a:b]) for m, h, a, b, again in stretches(data, length, mark)]
                yield pa.RecordBatch.from_pydict(dict(zip(("mark", "hash", "start", "end", "again", "row", "data"), map(pa.array, zip(*found)))))

    pieces = stored(crowded.select("row", "start", "data").mapInArrow(
        stretch, "mark long, hash long, start long, end long, again boolean, row long, data binary"), path)
    kinds = _kinds(pieces.drop("data"), f"{path}-kinds")
    left = pieces.join(_compared(kinds, crowd, crowd_bytes).drop("end"), ["mark", "row", "start"]).select(*PART_NAMES)
    return _copied(pieces, kinds), stored(left, f"{path}-parts")


def shared_passages(texts: DataFrame, row: str, text: str = "text") -> DataFrame:
    """``row`` and ``n_shared``: the marks of a text that another text has too.

    Each passage of over 50 words that also stands in another text adds to it,
    and nothing does that shares fewer than 40 words in a row.  Texts without
    one are missing.
    """
    def mark(batches):
        for batch in sized_slices(batches, text):
            number, marks = passage_marks(texts_of(batch, text))
            yield pa.RecordBatch.from_arrays([batch.column(row).take(pa.array(number)), pa.array(marks)], names=["row", "mark"])

    marks = texts.select(text, row).mapInArrow(mark, "row long, mark long")
    shared = marks.groupBy("mark").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last").select("mark")
    return marks.join(shared, "mark").groupBy(F.col("row").alias(row)).agg(F.count("*").alias("n_shared"))


def remove_repeats(docs: DataFrame, text: str = "text", crowd: int = CROWD, crowd_bytes: int = CROWD_BYTES,
                   length: int = LENGTH, passages: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (binary: what is left), ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``length`` bytes covers it that also starts anywhere else,
    in the same text or another.  Null texts count as empty; shorter texts stay.
    Marks with more than ``crowd`` different stretches, or ``crowd_bytes`` in
    them, are cut again and at last counted by string, with the same result.
    With ``passages``, ``n_shared`` tells how much of a text stands in passages of
    over 50 words that another text has too, also where they are not removed.
    """
    stage = run_dir(docs.sparkSession, "repeats")
    texts = stored(docs.withColumn("_row", F.monotonically_increasing_id()), f"{stage}/texts")
    shared = stored(shared_passages(texts, "_row", text), f"{stage}/passages") if passages else None

    def mark(batches):
        for batch in sized_slices(batches, text):
            found = [(*s, row) for value, row in zip(batch.column(text).to_pylist(), batch.column("_row").to_pylist())
                     for s in stretches((value or "").encode(), length)]
            if found:
                yield pa.RecordBatch.from_pydict(dict(zip(("mark", "hash", "start", "end", "again", "row"), map(pa.array, zip(*found)))))

    pieces = stored(texts.select(text, "_row").mapInArrow(
        mark, "mark long, hash long, start long, end long, again boolean, row long"), f"{stage}/stretches")
    kinds = _kinds(pieces, f"{stage}/kinds")
    whole = _copied(pieces, kinds)
    wanted = _compared(kinds, crowd, crowd_bytes).groupBy("row").agg(F.collect_list(F.struct("mark", "start", "end", "crowded")).alias("cuts"))

    def cut(batches):
        for batch in batches:
            for value, row, cuts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = value.encode()
                yield pa.RecordBatch.from_arrays([
                    pa.array([c["mark"] for c in cuts]), pa.array([row] * len(cuts)), pa.array([c["start"] for c in cuts]),
                    pa.array([data[c["start"]:c["end"]] for c in cuts], pa.binary()), pa.array([c["crowded"] for c in cuts])], names=PART_NAMES)

    parts = stored(texts.select(F.col("_row").alias("row"), text).join(wanted, "row").select(text, "row", "cuts").mapInArrow(
        cut, PARTS), f"{stage}/parts")
    spans = [whole, _partial(parts, length)]
    for longer in (length * 3 // 4, length * 15 // 16):
        if parts.where("crowded").isEmpty():
            break
        some, parts = _cut_again(parts.where("crowded"), length, longer, crowd, crowd_bytes, f"{stage}/marks-{longer}")
        spans += [some, _partial(parts, length)]

    def count(batches):
        for batch in batches:
            for row, start, data in zip(*(batch.column(i).to_pylist() for i in range(3))):
                hashes = string_hashes(data, length).view(np.int64)
                for at in range(0, len(hashes), STRINGS):
                    some = hashes[at:at + STRINGS]
                    yield pa.RecordBatch.from_pydict({"string": some, "row": np.full(len(some), row), "start": start + at + np.arange(len(some))})

    strings = parts.where("crowded").select("row", "start", "data").mapInArrow(count, "string long, row long, start long")
    again = strings.groupBy("string").count().where("count > 1").select("string")
    counted = strings.join(again, "string").select("row", "start", (F.col("start") + length).alias("end"))
    # Neighbouring strings become one span, as a long text may have millions.
    order = Window.partitionBy("row").orderBy("start")
    counted = counted.withColumn("first", F.coalesce(F.col("start") > F.lag("end").over(order), F.lit(True)).cast("int")).withColumn(
        "span", F.sum("first").over(order)).groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("span")
    spans = reduce(DataFrame.unionByName, [*spans, counted]).groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    kept = [f for f in docs.schema.fields if f.name not in ("kept", "n_removed", "n_spans")]
    if passages:
        kept = [f for f in kept if f.name != "n_shared"] + [T.StructField("n_shared", T.LongType())]
        texts = texts.drop("n_shared").join(shared, "_row", "left").fillna(0, "n_shared")
    joined = texts.join(spans, "_row", "left").drop("_row")
    schema = T.StructType(kept + [T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                                  T.StructField("n_spans", T.LongType())])

    def remove(batches):
        for batch in sized_slices(batches, text):
            results = [_without((value or "").encode(), found or []) for value, found in zip(
                batch.column(text).to_pylist(), batch.column("_spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [
                pa.array(x, t) for x, t in zip(zip(*results), (pa.binary(), pa.int64(), pa.int64()))],
                names=schema.names)

    return joined.mapInArrow(remove, schema)


def _without(data: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """``data`` without the spans, the bytes removed and the number of gaps."""
    kept, at, gaps = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not gaps:
            kept.append(data[at:start])
            gaps += 1
        at = max(at, end)
    left = b"".join([*kept, data[at:]])
    return left, len(data) - len(left), gaps


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when repeated passages go, and what it shares in shorter ones."""
    return remove_repeats(read_documents(spark, tables_dir, "doc_id", "text"), passages=True).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"), "n_shared")
