"""Nearest neighbours against brute force."""

import numpy as np

from lockdesk.llm import forest

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(vectors, query, k):
    x = np.array(list(vectors.values()), dtype=np.float32).astype(float)
    far = np.sqrt(((x - x[list(vectors).index(query)]) ** 2).sum(axis=1))
    return sorted((d, i) for i, d in zip(vectors, far.tolist()) if i != query)[:k]


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert len(out[r.query_id]) == r.rank
    return out


def test_ties_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    good = {i: rng.integers(-2, 3, 4).astype(float).tolist() for i in range(300)}
    good = {i: v for i, v in good.items() if any(v)} | {i: [1.0, 1.0, 0.0, 2.0] for i in range(400, 600)}
    odd = [(1000, None), (1010, [0.0] * 4), (1020, [1.0, None, 0.0, 0.0]), (1030, [float("nan"), 1.0, 0.0, 0.0]), (1040, []), (1050, [1.0])]
    rows = spark.createDataFrame([(i, v, "x") for i, v in [*good.items(), *odd]], SCHEMA)
    got = found(forest.nearest(rows, "vec_id % 10 = 0", k=5, shard_rows=50, block_rows=10))
    assert got == {i: brute(good, i, 5) for i in good if i % 10 == 0}


def test_recall_where_the_trees_stop_early(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 32))
    good = {i: (centres[i % 40] + 0.3 * rng.normal(size=32)).tolist() for i in range(4_000)}
    rows = spark.createDataFrame([(i, v, "x") for i, v in good.items()], SCHEMA)
    got = found(forest.nearest(rows, "vec_id % 100 = 0", breadth=0.5, least=1_000, shard_rows=10_000))
    hits = sum(len({i for _, i in got[q]} & {i for _, i in brute(good, q, 10)}) for q in got)
    assert len(got) == 40 and hits >= 0.9 * 400


def test_breadth_follows_the_structure():
    rng = np.random.default_rng(3)
    clustered = np.repeat(rng.normal(size=(50, 32)), 60, axis=0) + 0.1 * rng.normal(size=(3000, 32))
    rng.shuffle(clustered)
    loose = rng.normal(size=(3000, 32))
    narrow, wide = (forest.measured_breadth(v, forest.Cuts(v, 24), 10) for v in (clustered, loose))
    assert narrow <= 0.4 < wide


def test_few_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], "x"), (3, [0.0, 1.0], "x")], SCHEMA)
    assert found(forest.nearest(rows, "vec_id = 0")) == {0: [(2 ** 0.5, 3)]}
    assert forest.nearest(rows.limit(0), "vec_id = 0").count() == 0
