"""Clustering: equal to plain iteration over all distances, with bounds that hold and are worth keeping."""

import hashlib

import numpy as np
import pytest

from lockdesk.llm import centroids


def plain(rows, k, rounds, seed=3):
    """Every vector compared with every centroid in every round."""
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"{seed}:{rows[i][0]}".encode()).hexdigest())
    x = np.floor(1024 * np.array([v for _, v in rows], np.float32).astype(float)).astype(np.int64)
    means = x[order[:k]].copy()
    near = lambda: ((x[:, None] - means) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = near().argmin(axis=1)
        for c in set(own.tolist()):
            means[c] = x[own == c].sum(axis=0) // (own == c).sum()
    return near().argmin(axis=1), near().min(axis=1), means


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    spots = draw.normal(size=(12, 8))
    made = [(int(i), (spots[i % 12] + 0.2 * draw.normal(size=8)).astype(np.float32).tolist()) for i in range(600)]
    return made + [(1000, [0.25] * 8), (1001, [0.25] * 8), (1002, [0.0] * 8)]


@pytest.mark.parametrize("k, rounds", [(8, 10), (1, 3), (5, 0)])
def test_equals_plain_iteration(spark, rows, k, rounds):
    odd = [(2000, None), (2001, []), (2002, [1.0] * 7), (2003, [float("nan")] * 8), (2004, [float("inf")] * 8),
           (2005, [None] + [1.0] * 7), (2006, [1e30] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, cluster string")
    found, means = centroids.cluster_vectors(table.repartition(3), k=k, rounds=rounds, width=8)
    own, distance, expected = plain(rows, k, rounds)
    assert sorted(map(tuple, found.collect())) == sorted(zip([i for i, _ in rows], own.tolist(), distance.tolist()))
    assert [r.centroid for r in means.orderBy("cluster").collect()] == expected.tolist()


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(7, [0.5, 0.5])] * 2, "vec_id long, embedding array<float>")
    found, means = centroids.cluster_vectors(table, width=2)
    assert [tuple(r) for r in found.collect()] == [(7, 0, 0)] * 2 and means.count() == 2
    found, means = centroids.cluster_vectors(table.where("vec_id is null"), width=2)
    assert found.count() == means.count() == 0


def test_no_vector_comes_closer_than_its_cluster_allows():
    draw = np.random.default_rng(1)
    saved = []
    for _ in range(200):
        old = draw.normal(size=(6, 3)) * 10
        new, radius = old + draw.normal(size=(6, 3)) * draw.choice([0.1, 5]), draw.uniform(0, 8, 6)
        allowed = centroids.loosening(old, new, radius)
        drift = np.sqrt(((new - old) ** 2).sum(axis=1))
        for i in range(6):
            way = draw.normal(size=(300, 3))
            inside = old[i] + way / np.linalg.norm(way, axis=1, keepdims=True) * radius[i] * draw.uniform(0.5, 1, (300, 1))
            others = [j for j in range(6) if j != i]
            closer = [np.linalg.norm(inside - old[j], axis=1) - np.linalg.norm(inside - new[j], axis=1) for j in others]
            assert np.max(closer) <= allowed[i]
            saved.append(1 - allowed[i] / drift[others].max())
    assert np.mean(saved) > 0.05 and min(saved) > -1e-6


def test_bounds_spare_most_comparisons():
    draw = np.random.default_rng(2)
    means = draw.integers(-1000, 1000, (8, 16))
    x = (means[np.arange(4000) % 8] + draw.integers(-60, 60, (4000, 16))).astype(np.int64)
    cluster, upper, lower = np.zeros(4000, np.int32), np.full(4000, np.inf), np.zeros(4000)
    assert centroids.Move(means)(x, cluster, upper, lower) == 4000
    radius = np.array([upper[cluster == c].max() for c in range(8)])
    step = centroids.Move(means + draw.integers(-20, 20, means.shape), means, radius)
    assert step(x, cluster, upper, lower) < 400
    assert (cluster == ((x[:, None] - step.centroids) ** 2).sum(axis=2).argmin(axis=1)).all()
