"""Whitening against numpy's eigenvectors, on small made-up vectors."""

import numpy as np
import pytest

from ledgerflow.llm import jobs, whitening


def expected(x: np.ndarray, all_rows: np.ndarray):
    """Deviation, whitened components up to sign and explained shares by the plain definition."""
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    deviation = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, total)) for row in all_rows]
    return n, deviation, (all_rows - total / n) @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / n)


def test_components_equal_numpy(spark, tmp_path):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(400, 9)) * np.geomspace(1, 0.02, 9) + 3).astype(np.float32)
    x[:130] = x[0]  # copies count once in the fit
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)]
    rows += [(900, None, "a"), (901, [float("nan")] + [1.0] * 8, "a"), (902, [None] + [1.0] * 8, "b"), (903, [float("inf")] * 9, "b"), (None, x[5].tolist(), "b"), (7, x[7].tolist(), "b")]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, vector string").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.whitened_embeddings(spark, str(tmp_path)).collect()
    whole = np.floor(x.astype(float) * 256).astype(int)
    n, deviation, whitened, explained = expected(whole, whole)
    assert len(found) == 4 * 402 and {r.n for r in found} == {n} and sum(r.vec_id is None for r in found) == 4
    assert max(r.identity_error for r in found) < 1e-12
    got = np.zeros((400, 4))
    for r in found:
        if r.vec_id is not None:
            got[r.vec_id, r.component - 1] = r.whitened
            assert r.deviation == deviation[r.vec_id] and r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
    signs = np.sign((got * whitened).sum(0))
    assert np.allclose(got, whitened * signs, atol=1e-9)


def whitened(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").selectExpr("*", "'x' as id", "1 as x", "2 as component")
    return whitening.whiten(vectors, whitening.fit(vectors)).collect()


def test_few_and_flat_vectors(spark):
    assert whitened(spark, []) == [] and whitened(spark, [(1, None)]) == [] and whitened(spark, [(1, []), (2, [])]) == []
    assert whitened(spark, [(1, [3, 4]), (2, [3, 4])]) == []  # no variance, so no component
    line = whitened(spark, [(1, [0, 0, 5]), (2, [2, 2]), (3, [2, 2, 0])])  # a short vector is filled up with zeros
    assert {(r.vec_id, r.component, r.n, r.deviation, round(abs(r.whitened), 9), round(r.explained, 9)) for r in line} == {
        (i, 1, 2, 33, 1.0, 1.0) for i in (1, 2, 3)}


def test_deviation_never_wraps(spark):
    with pytest.raises(Exception, match="exceeds 64 bits"):
        whitened(spark, [(1, [1 << 40]), (2, [0]), (3, [5])])


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (12, 12), (25, 7)])
def test_factor_and_rotation_keep_the_scatter(size, rank):
    part = np.random.default_rng(size).normal(size=(size, rank)) * np.geomspace(100, 0.1, rank)
    scatter = part @ part.T
    factor = whitening.pivoted_cholesky(scatter)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, scatter)
    turned = whitening.one_sided_jacobi(factor)
    products = turned.T @ turned
    assert np.allclose(turned @ turned.T, scatter) and np.allclose(products, np.diag(np.diag(products)), atol=1e-9)
