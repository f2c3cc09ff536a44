"""Whitened embeddings against a full eigendecomposition."""

import numpy as np
import pytest

from logrollup.llm.whitening import Centre, _squares, leading_eigenvectors, whitened

SCHEMA = "vec_id long, embedding array<double>, whitened string"
ODD = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]


def made_up_rows(count, dimension=12, seed=3):
    rng = np.random.default_rng(seed)
    vectors = rng.standard_normal((count, dimension)) @ rng.standard_normal((dimension, dimension)) / 8 + 0.3
    return [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]


def test_eigenvectors_of_crowded_and_of_repeated_eigenvalues():
    rng = np.random.default_rng(8)
    turn = np.linalg.qr(rng.standard_normal((150, 150)))[0]
    for values in (np.linspace(1, 1.5, 150)[::-1], np.repeat([9.0, 4.0, 4.0, 1.0, 0.0], 30)):
        matrix = (turn * values) @ turn.T
        found, vectors = leading_eigenvectors(lambda w, m=matrix: m @ w, 150, 8)
        assert np.allclose(found, values[:8], rtol=1e-13)
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
        assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-13


def test_matches_full_decomposition(spark):
    rows = made_up_rows(300)
    rows += rows[:5] + [(900 + i, v, None) for i, v in enumerate(ODD)]
    found = whitened(spark.createDataFrame(rows, SCHEMA).repartition(4), 5).toPandas()
    used = [(i, v) for i, v, _ in rows if v is not None and len(v) == 12 and None not in v and np.isfinite(v).all()]
    x = np.floor(1024 * np.array([v for _, v in used])).astype(np.int64) + 100_000
    n = len(x)
    assert len(found) == 5 * n and set(found["n"]) == {n}
    exact = {i: sum(int(d) ** 2 for d in n * row - x.sum(0)) for (i, _), row in zip(used, x, strict=True)}
    assert all(int(d) == exact[i] for i, d in zip(found["vec_id"], found["deviation"], strict=True))
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for k in range(1, 6):
        own = found[found["component"] == k]
        wanted = {i: z for (i, _), z in zip(used, centred @ axes[:, -k] / np.sqrt(values[-k]), strict=True)}
        z = np.array([wanted[i] for i in own["vec_id"]])
        assert min(np.abs(own["whitened"] - z).max(), np.abs(own["whitened"] + z).max()) < 1e-9
        assert np.allclose(own["explained"], values[-k] / values.sum(), rtol=1e-12)
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-12


@pytest.mark.parametrize(("rows", "components"), [([], 0), ([(i, v, "") for i, v in enumerate(ODD[:5])], 0), ([(1, [1.0, 2.0], "")] * 3, 0), (made_up_rows(3), 2)])
def test_components_need_variance(spark, rows, components):
    found = whitened(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == components * len(rows)


def test_sums_beyond_64_bits_are_exact():
    x = np.array([[2**40, -(2**40)], [1, 2]])
    centre = Centre(2**30, np.array([5, 7]))
    wanted = [sum((2**30 * int(v) - s) ** 2 for v, s in zip(row, (5, 7), strict=True)) for row in x]
    assert _squares(centre.deviations(x)).tolist() == wanted
