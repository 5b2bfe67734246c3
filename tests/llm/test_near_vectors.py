import numpy as np
import pytest

from plaguecast.llm.near_vectors import close_pairs, near_vectors, units


def _expected(vectors: dict[int, np.ndarray], least: float) -> dict[int, tuple[int, int]]:
    ids = sorted(vectors)
    rows = np.array([vectors[k] for k in ids], dtype=np.float64)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    links = (rows @ rows.T >= least) & ~np.eye(len(ids), dtype=bool)
    group = list(range(len(ids)))
    for _ in ids:
        group = [min([group[k], *(group[n] for n in np.flatnonzero(links[k]))]) for k in range(len(ids))]
    return {k: (int(links[n].sum()), ids[group[n]]) for n, k in enumerate(ids)}


@pytest.mark.parametrize("dimensions,least", [(3, 0.99), (64, 0.9), (1500, 0.9)])
def test_tiles_find_exactly_the_close_pairs(dimensions, least):
    draw = np.random.default_rng(dimensions)
    rows = units(draw.normal(size=(1300, dimensions)))
    others = units(rows[:700] + draw.normal(size=(700, dimensions)) * draw.uniform(0, 1.2, (700, 1)) / dimensions ** 0.5)
    found = {(i, j) for left, right in close_pairs(rows, others, least) for i, j in zip(left.tolist(), right.tolist())}
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(rows @ others.T >= least)))) and len(found) > 100


@pytest.mark.parametrize("block", [20, 8192])
def test_links_and_groups_against_all_pairs(spark, block):
    # Made-up vectors: chains of near neighbours, copies, scaled copies and lone ones.
    draw, vectors = np.random.default_rng(5), {}
    for _ in range(12):
        vector = draw.normal(size=16)
        for _ in range(draw.integers(1, 12)):
            vectors[int(draw.integers(10**12))] = vector.astype(np.float32)
            vector = vector + draw.normal(size=16) * draw.choice([0.0, 0.2, 0.4])
    vectors[7] = next(iter(vectors.values())) * np.float32(3)
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in vectors.items()], "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(frame, block=block).collect()}
    assert found == _expected(vectors, 0.9)


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 1.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [1.0, nan]),
            (7, [inf, 1.0]), (8, []), (9, [1.0, 1.0, 0.0]), (None, [1.0, 1.01]), (10, [3e38, 3e38]), (11, [1e-40, 0.0])]
    frame = spark.createDataFrame([(*row, 1, 2) for row in rows], "vec_id long, embedding array<float>, node int, links int")
    found = sorted(((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in near_vectors(frame).collect()))
    linked = [(0, 4, 1, False), (1, 4, 1, True), (2, 4, 1, False), (2, 4, 1, False), (10, 4, 1, False)]
    assert found == sorted([*linked, *((k, 0, k, True) for k in (3, 4, 5, 6, 7, 8, 9, 11))])
    assert near_vectors(frame.limit(0)).count() == 0
