"""Whitening against numpy's eigenvectors; hard negatives against a search of all rows."""

import numpy as np
import pytest

from eventide.llm.hard_negatives import hilbert_keys, mine, score_bounds
from eventide.llm.whitening import components_of, whiten


@pytest.mark.parametrize("name", ["plain", "low rank", "repeated", "graded", "zero", "equal"])
def test_components_equal_eigenvectors(name):
    random = np.random.default_rng(5)
    turn = np.linalg.qr(random.normal(size=(24, 24)))[0]
    x = random.normal(size=(7, 24))
    a = {"plain": np.cov(random.normal(size=(24, 300))), "low rank": x.T @ x,
         "repeated": turn @ np.diag([1.0] * 10 + [2.0] * 9 + [7.0] * 5) @ turn.T,
         "graded": turn @ np.diag(10.0 ** np.arange(-12, 12)) @ turn.T, "zero": np.zeros((4, 4)), "equal": np.eye(5) * 3}[name]
    values, vectors = components_of(a)
    size = max(np.abs(a).max(), 1e-300)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-13 * size * len(a), rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-13 * size * len(a), rtol=0)


def test_whitening_far_from_zero(spark):
    random = np.random.default_rng(2)
    x = (random.normal(size=(300, 6)) * [900, 500, 300, 100, 50, 10]).astype(int) + 100_000
    rows = [(i, row.tolist(), "x") for i, row in enumerate(x)] + [(900, None, "x"), (901, [1, None, 2, 3, 4, 5], "x")]
    got = whiten(spark.createDataFrame(rows, "vec_id long, x array<long>, component string"), "vec_id", "x", 4).toPandas()
    assert len(got) == 300 * 4 and set(got.n) == {300} and got.identity_error.max() < 1e-9
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    wide = got.pivot(index="vec_id", columns="component", values="whitened").sort_index().to_numpy()
    want = (x - x.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(wide), np.abs(want), atol=1e-8)
    deviation = got[got.component == 1].set_index("vec_id").deviation.sort_index()
    assert [int(d) for d in deviation] == [int(d) for d in ((300 * x - x.sum(0)) ** 2).sum(1)]
    assert np.allclose(got.groupby("component").explained.first(), values[::-1][:4] / values.sum())


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [5, 5, 5]) for i in range(4)], "vec_id long, x array<long>")
    assert {(r.whitened, r.explained, r.identity_error) for r in whiten(same, "vec_id", "x").collect()} == {(0.0, 0.0, 0.0)}
    assert whiten(same.limit(0), "vec_id", "x").count() == 0


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 2)
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == 64 and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_bounds_hold_all_scores():
    random = np.random.default_rng(3)
    rows, anchors = random.integers(-50, 50, (40, 5)), random.integers(-50, 50, (8, 5))
    low, high = score_bounds(anchors, rows.min(0)[None], rows.max(0)[None])
    scores = anchors @ rows.T
    assert (low <= scores.min(1, keepdims=True)).all() and (high >= scores.max(1, keepdims=True)).all()


def _search(rows, every):
    rows = [(i, lab, np.floor(256 * np.array(v)).astype(int)) for i, v, lab in rows if v and None not in v and lab is not None]
    found = set()
    for a, label, v in rows:
        if a % every:
            continue
        ranked = sorted((-int(v @ w), i, lab) for i, lab, w in rows if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(s, i) for s, i, lab in ranked if lab != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            found |= {(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(fits, 1)}
    return found


def test_hard_negatives_equal_a_full_search(spark):
    random = np.random.default_rng(8)
    centres = random.normal(size=(6, 5))
    rows = [(i, (centres[i % 6] + random.normal(size=5) * 0.3).tolist(), int(random.integers(0, 3))) for i in range(500)]
    rows += [(i, rows[0][1], i % 3) for i in range(500, 700)]  # many equal vectors
    rows += [(700, None, 1), (701, rows[1][1], None), (702, [1.0, None, 0.0, 0.0, 0.0], 1)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, rank int")
    got = mine(table, anchor_every=10, block_bits=4).collect()
    assert len(got) > 300 and {tuple(r) for r in got} == _search(rows, 10) and len(set(got)) == len(got)


def test_hard_negatives_of_an_empty_table(spark):
    assert mine(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0
