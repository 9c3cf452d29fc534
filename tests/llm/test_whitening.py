"""Whitening against a full eigendecomposition, exact sums and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from downfield.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(count: int, dimensions: int, seed: int = 4) -> np.ndarray:
    draw = np.random.default_rng(seed)
    spread = np.linspace(3, 0.2, dimensions)
    return (draw.standard_normal((count, dimensions)) * spread + 5).astype(np.float32)


def expected(table: np.ndarray, components: int = 8):
    x = np.floor(1024 * table.astype(float)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(0)
    centred = (n * x - total) / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    values, turn = values[::-1][:components], turn[:, ::-1][:, :components]
    deviation = [sum(int(v) ** 2 for v in row) for row in (n * x - total).tolist()]
    return centred @ turn / np.sqrt(values), values / np.square(centred).sum() * n, deviation


@pytest.mark.parametrize("dimensions", [3, 12, 40])
def test_whitened_equals_a_full_decomposition(spark, dimensions):
    table = vectors(400, dimensions)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(table)], SCHEMA)
    whitened, explained, deviation = expected(table)
    found = whitening.whiten(rows.repartition(5)).toPandas().sort_values(["vec_id", "component"])
    count = min(8, dimensions)
    assert len(found) == 400 * count and (found.n == 400).all()
    got = found.whitened.to_numpy().reshape(400, count)
    signs = np.sign((got * whitened).sum(0))
    np.testing.assert_allclose(got * signs, whitened, atol=1e-9)
    np.testing.assert_allclose(found.explained[:count], explained, rtol=1e-9)
    assert [int(d) for d in found.deviation[::count]] == deviation
    assert found.identity_error.nunique() == 1 and found.identity_error.iloc[0] < 1e-9


def test_unusable_vectors_are_left_out(spark):
    table = [(i, v.tolist(), 0) for i, v in enumerate(vectors(50, 4))]
    odd = [None, [], [1.0, None, 1.0, 1.0], [math.nan] * 4, [math.inf, 1.0, 1.0, 1.0], [1.0]]
    rows = spark.createDataFrame([*table, *((100 + i, v, 0) for i, v in enumerate(odd)), (None, table[0][1], 0), table[1]], SCHEMA)
    found = whitening.whiten(rows).toPandas()
    assert set(found.vec_id.dropna()) == set(range(50))
    assert (found.n == 52).all() and len(found) == 52 * 4


def test_vectors_without_spread_have_no_components(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 0)] * 3, SCHEMA)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 7.0], 0) for i in range(5)], SCHEMA)
    assert whitening.whiten(line).select("component").distinct().count() == 1


def test_squares_are_exact_beyond_64_bits():
    values = np.array([[3_037_000_500, -5], [1 << 45, (1 << 45) + 1], [-(1 << 55), 3]])
    for rows in (values[:2], values):
        assert [int(s) for s in whitening.exact_squares(rows)] == [sum(v * v for v in r) for r in rows.tolist()]


def test_the_query_whitens_all_embeddings(spark, small):
    found = jobs.whitened_embeddings(spark, small).toPandas()
    assert found.deviation.dtype == np.int64 and found.identity_error.iloc[0] < 1e-6
