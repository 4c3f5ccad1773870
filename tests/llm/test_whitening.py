"""Whitening against numpy's own eigenvectors. Vectors are made up."""

import numpy as np
import pytest

from ledgerline.llm.jacobi_davidson import largest_eigenpairs
from ledgerline.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<float>, whitened string"


@pytest.mark.parametrize("size", [1, 5, 64, 300])
def test_eigenpairs_are_exact(size):
    x = np.random.default_rng(size).standard_normal((900, size)) * np.geomspace(1, 0.2, size)
    matrix = x.T @ x
    values, vectors = largest_eigenpairs(lambda b: matrix @ b, size, 8)
    want = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert np.allclose(values, want, rtol=1e-13, atol=0)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-13 * want[0]


def test_equal_eigenvalues_and_no_variance():
    assert np.allclose(largest_eigenpairs(lambda b: np.diag([3.0] + [1.0] * 39) @ b, 40, 4)[0], [3, 1, 1, 1])
    assert (largest_eigenpairs(lambda b: b * 0, 6, 8)[0] == 0).all()


def test_whitened_vectors_match_a_direct_computation(spark):
    rng = np.random.default_rng(7)
    data = (rng.standard_normal((700, 24)) * np.geomspace(0.5, 0.05, 24)).astype(np.float32)
    data[5] = data[6]
    odd = [None, [], [None] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1.0], [1e30] * 24]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    got = whitened(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 700 * 8 and set(got.vec_id) == set(range(700))
    x = np.floor(1024 * data.astype(float)).astype(np.int64) + 100_000
    assert got.deviation.tolist() == np.repeat(((700 * x - x.sum(0)) ** 2).sum(1), 8).tolist()
    centred = x - x.sum(0) / 700
    values, vectors = np.linalg.eigh(centred.T @ centred / 700)
    want = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = got.whitened.to_numpy().reshape(700, 8)
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-9)
    assert np.allclose(got.explained[:8], values[::-1][:8] / values.sum(), rtol=1e-12)
    assert got.identity_error.nunique() == 1 and got.identity_error.iloc[0] < 1e-10


def test_tables_without_variance_have_no_components(spark):
    for rows in [[], [(1, None, "")], [(1, [0.5, 0.25], "")] * 3]:
        assert whitened(spark.createDataFrame(rows, SCHEMA)).collect() == []
    flat = whitened(spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i], "") for i in range(9)] + [(None, [1.0, 1.0, 2.0], "")], SCHEMA))
    assert {r.component for r in flat.collect()} == {1}
    assert flat.filter("vec_id is null").count() == 1


def test_sums_of_huge_entries_stay_exact(spark):
    rows = [(i, [2.0**29 * (-1) ** i, float(i)], "") for i in range(4)]
    got = {r.vec_id: r.deviation for r in whitened(spark.createDataFrame(rows, SCHEMA), 1).collect()}
    x = [[(1024 * int(v)) + 100_000 for v in row[1]] for row in rows]
    sums = [sum(c) for c in zip(*x)]
    exact = {i: sum((4 * v - s) ** 2 for v, s in zip(r, sums)) for i, r in enumerate(x)}
    assert got == {i: d if d < 1 << 63 else None for i, d in exact.items()}
