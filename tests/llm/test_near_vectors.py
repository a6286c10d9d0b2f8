"""Near-duplicate embeddings against the cosines of all pairs."""

import math

import numpy as np
import pytest

from fintally.llm import near_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, node string, copies string"


def made_up_vectors():
    """Made-up vectors: one family with a third of them, small families, copies, loners, and odd values."""
    rng = np.random.default_rng(4)

    def near(centre, spread):
        return (centre + rng.standard_normal(24) * spread).tolist()

    centre, other = rng.standard_normal(24), rng.standard_normal(24)
    vectors = [(near(centre, 0.1), 1) for _ in range(250)] + [(near(centre, 0.1), 2) for _ in range(20)]
    vectors += [(near(other, 0.0), k % 2) for k in range(60)] + [((other * 3).tolist(), 0)]
    for k in range(120):
        centre = rng.standard_normal(24)
        vectors += [(near(centre, 0.12), k % 3) for _ in range(k % 4)]
    rows = [(int(k) * 3, *vectors[n]) for k, n in enumerate(rng.permutation(len(vectors)))]
    odd = [None, [], [0.0] * 24, [None] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [1.0], [2.0]]
    rows += [(10_000 + k, v, 1) for k, v in enumerate(odd)]
    rows += [(None, rows[0][1], rows[0][2]), (10_100, rows[0][1], None), rows[1], (rows[2][0], rows[3][1], rows[3][2])]
    return rows


def all_links(rows):
    """(id, number of links, component) of each row, from the cosines of all pairs."""
    links, component = [0] * len(rows), [r[0] for r in rows]
    usable = [k for k, (i, v, label) in enumerate(rows) if i is not None and label is not None and v
              and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    pairs = []
    for n, a in enumerate(usable):
        for b in usable[:n]:
            x, y = np.array(rows[a][1]), np.array(rows[b][1])
            if rows[a][2] == rows[b][2] and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98:
                pairs.append((a, b))
                links[a] += 1
                links[b] += 1
    before = None
    while component != before:
        before = list(component)
        for a, b in pairs:
            component[a] = component[b] = min(component[a], component[b])
    return sorted(zip([r[0] for r in rows], links, component, strict=True), key=str)


@pytest.mark.parametrize("block_rows", [near_vectors.BLOCK_ROWS, 60])
def test_vectors_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block_rows)
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "clash", None) for r in rows], SCHEMA).repartition(4)
    got = near_vectors.near_duplicate_vectors(table).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=str) == all_links(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert near_vectors.near_duplicate_vectors(table.limit(0)).count() == 0
