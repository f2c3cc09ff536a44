"""Near-duplicate embeddings against all pairs."""

import numpy as np
import pytest

from logrollup.llm import embedding_dedup
from logrollup.llm.embedding_dedup import similar_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, n_links string"


def made_up_vectors():
    """Clusters around random centres, exact copies, scaled copies, and vectors that can't be compared."""
    rng = np.random.default_rng(1)
    rows = []
    for cluster in range(12):
        centre = rng.standard_normal(24)
        for _ in range(rng.integers(1, 25)):
            rows.append(((centre + rng.standard_normal(24) * 0.22) * rng.choice([1e-200, 1, 1e200]), cluster % 3))
    rows += [(rows[0][0], rows[0][1])] * 3 + [(rows[0][0], 7), (rows[0][0], None), (np.ones(5), 1), (np.ones(5) * 2, 1)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23]
    rows = [(list(map(float, v)), label) for v, label in rows] + [(v, 1) for v in odd for _ in range(2)]
    order = rng.permutation(len(rows))
    return [(int(i) - 5, *rows[i], "clash") for i in order]


def all_pairs(rows):
    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not any(v):
            return None
        v = np.array(v) / np.abs(v).max()
        return v / np.linalg.norm(v)

    units = {i: (unit(v), label, len(v or ())) for i, v, label, _ in rows}
    root, links = {i: i for i in units}, dict.fromkeys(units, 0)
    pairs = [
        (a, b)
        for a, (v, label, n) in units.items()
        for b, (w, other, m) in units.items()
        if a < b and v is not None and w is not None and label is not None and (label, n) == (other, m) and v @ w >= 0.93
    ]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in range(30):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (links[i], root[i], root[i] == i) for i in units}


@pytest.mark.parametrize("block", [512, 4])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block)
    rows = made_up_vectors()
    wanted = all_pairs(rows)
    found = similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == len(rows)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert sum(n for n, _, _ in found.values()) >= 0.99 * sum(n for n, _, _ in wanted.values())
    assert all(found[i][0] <= wanted[i][0] for i in wanted)
    assert sum(found[i][1:] == wanted[i][1:] for i in wanted) >= 0.99 * len(wanted)


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
