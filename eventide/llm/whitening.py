"""Whitening of embeddings on their leading principal components.

Spark sums the vectors, then the products of their deviations from the mean.
The resulting covariance matrix has one row per dimension, however many vectors
there are.  It is taken apart by spectral divide and conquer: the polar factor
of the matrix less a shift tells the directions with larger eigenvalues from
those with smaller ones, and both halves are split on until each is a single
component.  The polar factor comes from dynamically weighted Halley steps on QR
factors.  The components, a small matrix, then go to every task.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.vectors import matrix_of, usable, widest

EPS = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix (its matrix sign)."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = EPS / size  # below every singular value that can be told from zero
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        wa = root + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root))
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q = np.linalg.qr(np.vstack((np.sqrt(wc) * x, np.eye(size))))[0]
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        moved, x = np.linalg.norm(new - x), new
        if moved < 10 * size * EPS or 1 - low < EPS and moved < np.cbrt(EPS):
            break
    return x


def _halves(a: np.ndarray, shift: float, start: np.ndarray):
    """Orthonormal bases of the eigenspaces above and below ``shift``, or None
    if one is empty or an eigenvalue is too close to ``shift``."""
    size = len(a)
    projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
    rank = round(float(np.trace(projector)))
    if not 0 < rank < size:
        return None
    basis = start[:, :rank]
    for _ in range(3):
        basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete")[0]
    upper, lower = basis[:, :rank], basis[:, rank:]
    if np.abs(lower.T @ a @ upper).max() > 50 * size * EPS * np.linalg.norm(a):
        return None
    return upper, lower


def components_of(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale, random = np.linalg.norm(a), np.random.default_rng(11)

    def split(part: np.ndarray) -> np.ndarray:
        size, middle = len(part), np.diag(part)
        if size == 1 or np.abs(part - np.diag(middle)).max() <= EPS * scale:
            return np.eye(size)
        start = random.standard_normal((size, size))
        spread = np.ptp(middle) + np.abs(part - np.diag(middle)).max()
        shifts = [np.median(middle), middle.mean(), *(middle.mean() + spread * random.uniform(-0.3, 0.3, 60))]
        found = next((h for s in shifts if (h := _halves(part, float(s), start)) is not None), None)
        if found is None:  # one eigenvalue within rounding: any basis will do
            return np.eye(size)
        return np.hstack([half @ split((half.T @ part @ half + (half.T @ part @ half).T) / 2) for half in found])

    vectors = np.linalg.qr(split(a))[0]
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """What whitening takes from the fitted vectors."""

    n: int
    sums: np.ndarray  # long, one per dimension
    values: np.ndarray  # variances of all components, falling
    vectors: np.ndarray  # components as columns
    error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact."""
        return self.n * x - self.sums

    def whitened(self, x: np.ndarray, count: int) -> np.ndarray:
        """Coordinates on the first components, each with variance one.  A
        component without variance is zero for every vector."""
        values = self.values[:count]
        live = values > len(self.values) * EPS * max(self.values[0], 0)
        weights = np.where(live, 1 / np.sqrt(np.where(live, values, 1)), 0)
        return (self.deviations(x) / self.n) @ (self.vectors[:, :count] * weights)


def _summed(df: DataFrame, vector: str, width: int, rows_of) -> np.ndarray:
    """The sum over all vectors of the matrix that ``rows_of`` makes of a batch."""
    def partial(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                new = rows_of(matrix_of(batch.column(0), width))
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "v": pa.array(total.tolist())})

    kind = "long" if rows_of(np.zeros((1, width), np.int64)).dtype.kind == "i" else "double"
    parts = df.select(vector).mapInArrow(partial, f"i int, v array<{kind}>").select("i", F.posexplode("v").alias("j", "v"))
    cells = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).orderBy("i", "j").collect()
    return np.array([c["v"] for c in cells]).reshape(cells[-1]["i"] + 1, -1)


def fit(df: DataFrame, vector: str, count: int) -> Whitening | None:
    """Learns from every row of ``df``; None if there is none."""
    width = widest(df, vector)
    if not width:
        return None
    sums = _summed(df, vector, width, lambda x: np.concatenate((x.sum(0), [len(x)]))[None, :])[0]
    model = Whitening(int(sums[-1]), sums[:-1], np.zeros(width), np.eye(width))

    def products(x):
        centred = model.deviations(x) / model.n
        return centred.T @ centred

    model.values, model.vectors = components_of(_summed(df, vector, width, products) / model.n)
    count = min(count, width)

    def check(x):  # products, and below them the sums
        y = model.whitened(x, count)
        return np.vstack((y.T @ y, y.sum(0)))

    found = _summed(df, vector, width, check) / model.n
    covariance = found[:-1] - np.outer(found[-1], found[-1])
    live = np.diag(covariance) > 0.5  # the others have no variance
    model.error = float(np.abs(covariance - np.eye(count))[live][:, live].max(initial=0))
    return model


def _exact_squares(d: np.ndarray) -> list[Decimal]:
    """Sums of squares by row, without overflow."""
    high, low = d >> 26, d & ((1 << 26) - 1)
    parts = ((high * high).sum(1), (high * low).sum(1), (low * low).sum(1))
    return [Decimal((a << 52) + (b << 27) + c) for a, b, c in zip(*(p.tolist() for p in parts))]


def whiten(df: DataFrame, row_id: str, vector: str, count: int = 8) -> DataFrame:
    """One row for each vector and component, up to ``count`` components.

    ``vector`` holds fixed-point numbers (array of long).  Vectors that are null
    or hold nulls are dropped, shorter ones are filled up with zeros.  Result:
    the row's id, ``component`` (from 1, by falling variance), ``n`` vectors,
    ``deviation`` (the squared distance from the mean times n squared, exact),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the
    identity).  An empty table gives no rows.
    """
    rows = df.where(usable(vector)).select(F.col(row_id).alias("row_id"), F.col(vector).alias("vector"))
    model = fit(rows, "vector", count)
    schema = ("row_id " + rows.schema["row_id"].dataType.simpleString() +
              ", component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    if model is None:
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("row_id", row_id)
    width = len(model.sums)
    shown = min(count, width)
    trace = model.values.sum()
    explained = model.values[:shown] / trace if trace > 0 else np.zeros(shown)

    def project(batches):
        for batch in batches:
            x = matrix_of(batch.column(1), width)
            each = np.repeat(np.arange(len(x)), shown)
            squares = pa.array(_exact_squares(model.deviations(x)), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)), squares.take(pa.array(each)),
                pa.array(model.whitened(x, shown).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), model.error))],
                names=["row_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema).withColumnRenamed("row_id", row_id)
