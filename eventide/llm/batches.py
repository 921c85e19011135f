"""Running a vectorised text function over a DataFrame, in pieces of bounded size.

Every text operator that needs Python works on Arrow record batches.  A batch
is cut into slices of a few megabytes of text first, so the arrays that a
function builds stay small whatever the rows hold; only a single text longer
than the limit makes a larger slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 4 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table, or some of its columns."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return docs.select(*columns) if columns else docs


def sized_slices(batches: Iterator[pa.RecordBatch], column: str,
                 max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches where the texts of ``column`` reach ``max_bytes``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // max_bytes
        cuts = (np.flatnonzero(np.diff(part)) + 1).tolist()
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each key together, over all shuffle partitions.

    Naming their number keeps adaptive execution from merging partitions that
    are small in bytes but hold much work.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *keys)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read again.

    The shuffle files of the write are deleted with its end, not when the driver
    next collects its garbage: a job of many steps would fill the disks.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.parquet(path)


def texts_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The texts of a slice as strings with 32-bit offsets; nulls are empty."""
    return pc.fill_null(batch.column(column), "").cast(pa.string())


def append_columns(df: DataFrame, text: str, added: T.StructType,
                   function: Callable[[pa.Array], dict], max_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns that ``function`` computes from its texts.

    ``function`` takes the texts of a slice (nulls as empty strings) and
    returns one array for each field of ``added``.  A column of ``df`` with
    the name of an added one is replaced.
    """
    names = {f.name.lower() for f in added.fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    schema = T.StructType(kept + added.fields)
    arrow = to_arrow_schema(schema, timestamp_utc=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, text, max_bytes):
            new = function(texts_of(batch, text))
            columns = [batch.column(f.name).cast(arrow.field(f.name).type) for f in kept]
            columns += [pa.array(new[f.name], arrow.field(f.name).type)
                        if not isinstance(new[f.name], (pa.Array, pa.ChunkedArray))
                        else new[f.name].cast(arrow.field(f.name).type) for f in added.fields]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, schema)


def joined_bytes(texts: pa.Array, separator: bytes = b"\n") -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by ``separator`` (one byte),
    and the start of each text (with the total length at the end)."""
    parts = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(separator.join([*parts, b""]), np.uint8)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    return data, np.concatenate(([0], np.cumsum(sizes)))


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``."""
    total = np.concatenate(([0], np.cumsum(values)))
    return np.diff(total[bounds])
