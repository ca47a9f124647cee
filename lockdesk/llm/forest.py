"""Nearest neighbours with a forest of hash prefixes.

In each tree a vector has a long string of bits, one for each random cut between two sampled vectors,
and the strings stand in a sorted array.  A query descends to its longest matching prefix in every
tree; then all trees ascend together, one bit at a time, until the vectors under the prefixes are
enough.  Those are ranked by exact distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.common import materialize
from .sizes import bounded_sample

DEPTH = 32


class Cuts:
    """The trees' hash functions: on which side of each plane between two sampled vectors does a vector lie?"""

    def __init__(self, sample: np.ndarray, trees: int, seed: int = 7):
        pick = np.random.default_rng(seed).integers(0, len(sample), (2, trees * DEPTH))
        a, b = sample[pick[0]], sample[pick[1]]
        self.trees, self.normal, self.offset = trees, (a - b).T, ((a - b) * (a + b) / 2).sum(axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """(tree, vector) bit strings as integers, the first bit highest."""
        bits = np.concatenate([vectors[i:i + 4096] @ self.normal > self.offset for i in range(0, len(vectors), 4096)])
        return (bits.reshape(-1, self.trees, DEPTH) @ (1 << np.arange(DEPTH - 1, -1, -1, dtype=np.int64))).T


def search(base: np.ndarray, queries: np.ndarray, cuts: Cuts, k: int, candidates: int) -> tuple[np.ndarray, ...]:
    """(query, position in ``base``, distance) of the nearest ``k`` found of each query.

    The trees ascend until they hold ``candidates`` vectors together, those in several trees counted in each.
    """
    strings, wanted = cuts.strings(base), cuts.strings(queries)
    order = np.argsort(strings, axis=1, kind="stable")
    under = np.empty((DEPTH + 1, cuts.trees, 2, len(queries)), dtype=np.int64)  # bounds of each prefix in the array
    for tree in range(cuts.trees):
        array = strings[tree][order[tree]]
        for length in range(DEPTH + 1):
            low = wanted[tree] >> (DEPTH - length) << (DEPTH - length)
            under[length, tree] = np.searchsorted(array, [low, low + (1 << (DEPTH - length))])
    held = (under[:, :, 1] - under[:, :, 0]).sum(axis=1)
    level = (held >= min(candidates, cuts.trees * len(base))).sum(axis=0) - 1  # the longest prefix that holds enough
    found = []
    for q, vector in enumerate(queries):
        near = np.zeros(len(base), dtype=bool)
        for tree, (low, high) in enumerate(under[level[q], :, :, q]):
            near[order[tree, low:high]] = True
        at = np.flatnonzero(near)
        distance = np.sqrt(((base[at] - vector) ** 2).sum(axis=1))
        if len(at) > k:  # all that tie with the last stay, for the caller to choose from
            keep = distance <= np.partition(distance, k - 1)[k - 1]
            at, distance = at[keep], distance[keep]
        found.append((np.full(len(at), q), at, distance))
    return tuple(np.concatenate(x) for x in zip(*found))


def measured_breadth(sample: np.ndarray, cuts: Cuts, k: int, recall: float = 0.95, queries: int = 100) -> float:
    """The least breadth, as a multiple of the vectors searched, that finds ``recall`` of the true neighbours in the sample.

    Where vectors are denser than in the sample, neighbours are closer, so that the breadth finds as many or more.
    """
    asked, k = sample[:queries], min(k, len(sample) - 1)
    last = np.array([np.partition(((sample - v) ** 2).sum(axis=1), k)[k] for v in asked]) ** 0.5
    for breadth in (0.05, 0.1, 0.2, 0.4, 0.8, 1.5):
        q, _, distance = search(sample, asked, cuts, k + 1, int(breadth * len(sample)))
        hits = np.minimum(np.bincount(q[distance <= last[q]], minlength=len(asked)), k + 1) - 1  # without the vector itself
        if hits.sum() >= recall * k * len(asked):
            return breadth
    return float(cuts.trees)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector array<double>) of the vectors that have a direction: not null, not zero, all components finite."""
    vector = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select("vec_id", vector.alias("vector")).where(
        F.forall("vector", lambda x: F.coalesce(finite(x), F.lit(False))) & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, is_query: str, k: int = 10, trees: int = 24, breadth: float | None = None, least: int = 4_000,
            sample_rows: int = 5_000, shard_rows: int = 25_000, block_rows: int = 25_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest others found for each row that meets ``is_query``.

    ``score`` is the Euclidean distance; of equals, the smaller vec_id comes first.  Each shard of about
    ``shard_rows`` different vectors holds its own forest, and each block of queries visits every shard.
    There the trees ascend until they hold ``least`` vectors, or ``breadth`` times the shard if that is more.
    Unless it is given, the breadth is measured on the sample: clustered vectors need far less than random ones.
    Equal vectors are searched once.  The planes are laid through at most ``sample_rows`` vectors.
    Vectors of another length than most of the sample take no part.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    sample = [r.vector for r in bounded_sample(rows, "vec_id", sample_rows).select("vector").collect()]
    width = max({len(v) for v in sample}, key=lambda n: (sum(len(v) == n for v in sample), n), default=0)
    sample = np.array([v for v in sample if len(v) == width] or [[0.0]])
    rows = rows.where(F.size("vector") == width).withColumn("same", F.xxhash64("vector"))

    # Of equal vectors, k + 1 can be among the nearest of one that is itself among them.
    first = F.row_number().over(Window.partitionBy("same", "vector").orderBy("vec_id"))
    members = materialize(rows.withColumn("n", first).where(F.col("n") <= k + 1))
    base = members.where("n = 1").select(F.col("vec_id").alias("base_id"), "vector")
    asked = materialize(rows.where(is_query).select("vec_id", "same", "vector"))
    queries = asked.groupBy("same", "vector").agg(F.min("vec_id").alias("base_id"))
    shards = -(-base.count() // shard_rows) or 1
    blocks = -(-queries.count() // block_rows) or 1
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("base_id"), F.lit(n)).cast("int")
    left = base.withColumn("shard", dealt(shards)).withColumn("block", spread(blocks))
    right = queries.drop("same").withColumn("block", dealt(blocks)).withColumn("shard", spread(shards))
    planes = Cuts(sample, trees)
    breadth = measured_breadth(sample, planes, k) if breadth is None else breadth
    cuts = spark.sparkContext.broadcast(planes)

    def visit(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(block):
            return pd.DataFrame({"query": [], "found": [], "score": []})
        q, at, distance = search(np.stack(shard["vector"]), np.stack(block["vector"]), cuts.value, k + 1,
                                 max(least, int(breadth * len(shard))))
        return pd.DataFrame({"query": block["base_id"].to_numpy()[q], "found": shard["base_id"].to_numpy()[at], "score": distance})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(
        visit, f"query {kind}, found {kind}, score double")
    best = F.row_number().over(Window.partitionBy("query").orderBy("score", "found"))
    found = found.withColumn("n", best).where(F.col("n") <= k + 1).drop("n")

    # From different vectors to rows: the members of each found vector, for every row that asked.
    ids = members.select(F.col("vec_id"), "same", "vector")
    named = base.select(F.col("base_id").alias("found"), "vector").join(found, "found").join(ids, "vector")
    top = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    named = named.withColumn("n", top).where(F.col("n") <= k + 1).select("query", "vec_id", "score")
    askers = asked.join(queries.select("same", "vector", F.col("base_id").alias("query")), ["same", "vector"]).select(
        F.col("vec_id").alias("query_id"), "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (askers.join(named, "query").where("vec_id <> query_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
