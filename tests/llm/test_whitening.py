"""Whitening against numpy's own eigenvectors, over made-up vectors."""

import numpy as np
import pytest

from funnelcast.llm.spectrum import count_above, leading_components, tridiagonal
from funnelcast.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def test_whitened_vectors_equal_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    rows = [(k, v.astype(np.float32).tolist(), "x", 1) for k, v in enumerate(rng.standard_normal((200, 24)) * np.linspace(3, 0.2, 24))]
    rows += [(300 + k, rows[0][1], "x", 1) for k in range(50)]  # copies must not shift the mean
    odd = [None, [None] * 24, [float("nan")] + [0.0] * 23, [float("inf")] + [0.0] * 23, [1.0], []]
    df = spark.createDataFrame(rows + [(900 + k, v, "x", 1) for k, v in enumerate(odd)], SCHEMA).repartition(3)
    x = np.floor(64 * np.array([np.float64(np.float32(v)) for _, v, *_ in rows])).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, s = len(distinct), distinct.sum(0)
    centred = distinct - s / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = np.abs((x - s / n) @ vectors[:, ::-1] / np.sqrt(values[::-1]))
    found = whiten(df, components=5).collect()
    assert len(found) == 5 * len(rows)
    place = {k: i for i, (k, *_) in enumerate(rows)}
    for r in found:
        assert abs(abs(r.whitened) - want[place[r.vec_id], r.component - 1]) < 1e-9
        assert int(r.deviation) == int(((n * x[place[r.vec_id]] - s) ** 2).sum())
        assert r.n == n and abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-10


def test_very_large_entries_keep_exact_deviations(spark):
    df = spark.createDataFrame([(1, [1e15, 0.0]), (2, [-1e15, 1.0]), (3, [3e38, 1.0])], "vec_id long, embedding array<double>")
    found = whiten(df).collect()
    assert {r.vec_id for r in found} == {1, 2}
    assert {int(r.deviation) for r in found} == {(64 * 2 * 10**15) ** 2 + 64**2}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_that_differs_gives_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_components_equal_those_of_a_full_decomposition(size):
    rng = np.random.default_rng(size)
    for repeats in (1, 3):
        values = np.sort(np.repeat(rng.random(size), repeats))[::-1]
        turn, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
        matrix = turn * values @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = leading_components(matrix, 16)
        assert np.allclose(found, values[:16], atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)
        assert count_above(tridiagonal(matrix), 0.5) == (values > 0.5).sum()
