"""Nearest vectors against a search of everything."""

import numpy as np
import pytest

from logrollup.llm import nearest_vectors as module
from logrollup.llm.nearest_vectors import ByteIndex, nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, score string"


def test_index_finds_every_code_within_the_radius():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 256, (2000, 8), np.uint8)
    codes[:500] = codes[0] ^ (rng.random((500, 64)) < 0.1).reshape(500, 8, 8).dot(1 << np.arange(8)).astype(np.uint8)
    index = ByteIndex(codes)
    for radius in (0, 1, 7, 8, 13, 30, 63, 64):
        wanted = np.flatnonzero(np.bitwise_count(codes ^ codes[0]).sum(1) <= radius)
        assert (index.within(codes[0], radius) == wanted).all()


def made_up_vectors(n, dimension):
    """Clusters and loose vectors of different lengths."""
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((10, dimension))
    x = np.where(rng.random((n, 1)) < 0.5, centres[rng.integers(0, 10, n)] + rng.standard_normal((n, dimension)) * 0.1, rng.standard_normal((n, dimension)))
    return x * rng.uniform(0.2, 2, (n, 1))


@pytest.mark.parametrize("dimension", [6, 64, 100])
def test_recall(spark, monkeypatch, dimension):
    monkeypatch.setattr(module, "BLOCK_QUERIES", 60)
    x = made_up_vectors(3000, dimension)
    vectors = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(x)], SCHEMA).repartition(4)
    rows = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        assert np.isclose(r.score, x[r.query_id] @ x[r.vec_id], rtol=1e-12)
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 3000, 20)) and all(len(v) == 20 for v in found.values())
    hits = 0
    for query, near in found.items():
        scores = x @ x[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(near))
    assert hits >= 0.95 * 20 * len(found)


def test_ties_repeats_and_vectors_that_take_no_part(spark):
    one, two = [1.0, 0.0, 0.0], [0.0, 2.0, 0.0]
    odd = [None, [], [0.0] * 3, [None, 1.0, 1.0], [float("nan")] * 3, [float("inf"), 0.0, 0.0], [1.0] * 4]
    rows = [(5, one, ""), (3, one, ""), (9, two, ""), (3, one, ""), (None, one, ""), *[(20 + i, v, None) for i, v in enumerate(odd)]]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, nearest_vectors(vectors, vectors, 2).collect()))
    assert found == [(3, 1, 5, 1.0), (3, 2, 9, 0.0), (5, 1, 3, 1.0), (5, 2, 3, 1.0), (9, 1, 3, 0.0), (9, 2, 3, 0.0)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(none, none).collect() == []
    assert nearest_vectors(spark.createDataFrame([(1, [1.0], "")], SCHEMA), none).collect() == []
