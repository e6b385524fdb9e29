"""Links between vectors against a brute force in double precision."""

from __future__ import annotations

import numpy as np

from dimflow.llm import vector_links as V


def invented_vectors(seed: int):
    """Made-up vectors: clusters of close ones, copies, scaled copies, unusable ones."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(12):
        centre = rng.normal(size=16)
        for _ in range(rng.integers(1, 12)):
            rows.append(list(map(float, (centre + rng.normal(size=16) * rng.choice([0.05, 0.3, 0.45])) * rng.choice([1, 1e-3, 1e3]))))
    rows += [rows[0], rows[0], rows[3]]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    return [(i, r) for i, r in enumerate([*rows, *odd, *odd])]


def brute_force(rows):
    def usable(v):
        return bool(v) and all(c is not None and np.isfinite(c) for c in v) and any(v)
    good = [(i, np.array(v)) for i, v in rows if usable(v)]
    x = np.array([v / np.linalg.norm(v) for _, v in good])
    link = x @ x.T >= 0.9
    np.fill_diagonal(link, False)
    reach = link | np.eye(len(x), dtype=bool)
    while ((further := (reach.astype(int) @ reach.astype(int)) > 0) != reach).any():
        reach = further
    out = {i: (0, i) for i, _ in rows}
    out |= {i: (int(link[k].sum()), good[int(np.flatnonzero(reach[k])[0])][0]) for k, (i, _) in enumerate(good)}
    return out


def test_links_and_components_equal_brute_force(spark, monkeypatch):
    rows = invented_vectors(5)
    frame = spark.createDataFrame([(v, i, 7) for i, v in rows], "embedding array<double>, vec_id long, links long")
    expected = brute_force(rows)
    assert max(n for n, _ in expected.values()) > 3
    for tile in (V.TILE, 9):
        monkeypatch.setattr(V, "TILE", tile)
        got = {r.vec_id: (r.n_links, r.component_id) for r in V.vector_components(frame).collect()}
        assert got == expected


def test_error_bounds_hold():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 24)) * 10.0 ** rng.integers(-3, 4, size=(300, 1))
    y = x + rng.normal(size=x.shape) * np.abs(x).max(axis=1, keepdims=True) * 0.2
    a, b = V.possible_pairs(V.bounding_factors(*V.quantised(x), True), V.bounding_factors(*V.quantised(y), False), 0.9)
    u, w = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (x, y))
    assert set(zip(*np.nonzero(u @ w.T >= 0.9))) <= set(zip(a, b))


def test_empty_table_and_ids_without_value(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert V.vector_components(empty).count() == 0
    rows = spark.createDataFrame([(None, [1.0, 0.0]), (4, [1.0, 0.0]), (4, [0.0, 1.0]), (5, [1.0])], "vec_id long, embedding array<float>")
    got = sorted(map(tuple, V.vector_components(rows).collect()), key=repr)
    assert got == [(4, 0, 4), (4, 1, 4), (5, 0, 5), (None, 1, 4)]
