import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from brinelake.llm.whitening import largest_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, x int, block string"


def frame(spark, rows):
    """Vectors with extra columns whose names the operator might use itself."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)


@pytest.mark.parametrize("dimensions, gap", [(12, 0.9), (64, 0.99), (300, 0.97)])
def test_eigenpairs_are_those_of_the_whole_matrix(dimensions, gap):
    rng = np.random.default_rng(dimensions)
    turn = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    matrix = turn * (80 * gap ** np.arange(dimensions)) @ turn.T
    products = []
    values, vectors = largest_eigenpairs(lambda v: products.append(1) or matrix @ v, dimensions, 10)
    assert np.allclose(values, 80 * gap ** np.arange(10), rtol=1e-12)
    assert np.abs(np.abs(vectors.T @ turn[:, :10]) - np.eye(10)).max() < 1e-10
    assert len(products) < 200


def test_repeated_eigenvalues_are_all_found():
    values, vectors = largest_eigenpairs(lambda v: np.repeat([3.0, 1.0], [5, 35])[:, None] * v, 40, 8)
    assert np.allclose(values, [3] * 5 + [1] * 3) and np.allclose(vectors.T @ vectors, np.eye(8))


def test_whitened_components_match_a_dense_eigendecomposition(spark):
    rng = np.random.default_rng(8)
    vectors = [[float(x) for x in v] for v in rng.normal(0, 1, (300, 20)) * 0.95 ** np.arange(20)]
    odd = [(900, None), (901, [1.0, None]), (902, [math.nan] * 20), (903, [math.inf] * 20), (None, vectors[2]), (904, [0.5] * 3), (905, [])]
    rows = list(enumerate(vectors)) + [(i, vectors[0]) for i in range(400, 450)] + [(5, vectors[5])] + odd
    found, model = whiten(frame(spark, rows), 6)
    taken = [(i, [*v, *[0.0] * (20 - len(v))]) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    whole = {i: [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for i, v in taken}
    fitted = sorted({tuple(v) for v in whole.values()})
    n, sums = len(fitted), [sum(c) for c in zip(*fitted)]
    centred = np.array([[(n * x - s) / n for x, s in zip(v, sums)] for v in fitted])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:6], axes[:, ::-1][:, :6]
    signs = np.sign((axes * model.components).sum(axis=0))
    got = found.collect()
    assert sorted((r["vec_id"] is None, r["vec_id"] or 0) for r in got) == sorted((i is None, i or 0) for i, _ in taken)
    assert model.rows == n and np.allclose(model.eigenvalues, values, rtol=1e-12) and model.identity_error < 1e-10
    for r in got:
        far = [n * x - s for x, s in zip(whole[r["vec_id"]], sums)]
        assert r["deviation"] == sum(x * x for x in far)
        assert np.allclose(r["whitened"], np.array(far) / n @ axes * signs / np.sqrt(values), atol=1e-9)


def test_too_few_vectors_have_no_components(spark):
    assert whiten(frame(spark, []))[0].collect() == []
    same = whiten(frame(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])]))[0].collect()
    assert [tuple(r) for r in same] == [(1, 0, []), (2, 0, [])]
    line = whiten(frame(spark, [(1, [0.5, 1.0]), (2, [0.5, 2.0])]))[0].select(F.size("whitened")).collect()
    assert [r[0] for r in line] == [1, 1]
