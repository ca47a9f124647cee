"""Clustering of vectors around centroids, in whole numbers, with bounds that spare most distances.

Each vector keeps an upper bound of the distance to its own centroid and a lower bound of the distance to
all others.  When centroids move, the lower bound need not fall by their whole drift.  A cluster's vectors
lie in a sphere, and seen from the middle of another centroid's move that sphere lies in a cone.  In the
plane of the move and the sphere's centre, the drift counts only by the cosine of the angle between the
move and the cone's nearest edge.  Vectors whose bounds cross are compared with every centroid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import fresh_root, remove_folder

SLACK = 1e-9  # bounds are wider by this share, which is far more than rounding can take
LARGEST = 2 ** 27  # squared distances between vectors with smaller components fit 64 bits


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, vector array<int>): ``floor(scale * x)`` of each component.

    Vectors that are null or of another length take no part, nor do those with a component that is null,
    not finite or, once scaled, of 2**27 or more.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    fits = F.forall("scaled", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    return vectors.select("vec_id", scaled.alias("scaled")).where((F.size("scaled") == width) & fits).select(
        "vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"))


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much at most any vector of each cluster comes closer to one of the other centroids.

    Cluster i's vectors lie within ``radius[i]`` of ``old[i]``.
    """
    most = np.zeros(len(old))
    for j, move in enumerate(new - old):
        drift = np.sqrt(move @ move)
        if not drift:
            continue
        arm = old - (old[j] + new[j]) / 2
        far = np.sqrt((arm ** 2).sum(axis=1))
        cone = np.minimum(radius / np.maximum(far, 1e-300), 1)  # sine of half the cone's angle
        axis = np.clip(arm @ move / np.maximum(far * drift, 1e-300), -1, 1)
        edge = np.sqrt(1 - cone ** 2)
        nearest = axis * edge + np.sqrt(1 - axis ** 2) * cone
        share = np.where((cone == 1) | (axis >= edge), 1, np.clip(nearest + 1e-6, 0, 1))
        share[j] = 0
        most = np.maximum(most, share * drift * (1 + SLACK))
    return most


def squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, exactly, of vectors to one centroid or to one each."""
    return ((vectors - centroids) ** 2).sum(axis=1)


class Move:
    """Brings a vector's cluster and bounds up to date after the centroids have moved."""

    def __init__(self, centroids: np.ndarray, old: np.ndarray | None = None, radius: np.ndarray | None = None):
        self.centroids = centroids
        if old is None:
            self.drift = self.loosen = np.zeros(len(centroids))
        else:
            self.drift = np.sqrt(squares(centroids, old)) * (1 + SLACK)
            self.loosen = loosening(old.astype(float), centroids.astype(float), radius)

    def __call__(self, vectors: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> int:
        """Updates the last three in place; returns how many vectors were compared with every centroid."""
        upper += self.drift[cluster]
        lower -= self.loosen[cluster]
        unsure = np.flatnonzero(upper >= lower)
        upper[unsure] = np.sqrt(squares(vectors[unsure], self.centroids[cluster[unsure]])) * (1 + SLACK)
        unsure = unsure[upper[unsure] >= lower[unsure]]
        if len(unsure):
            near = np.stack([squares(vectors[unsure], c) for c in self.centroids], axis=1)
            cluster[unsure] = near.argmin(axis=1)  # of equals, the first
            near.sort(axis=1)
            upper[unsure] = np.sqrt(near[:, 0]) * (1 + SLACK)
            lower[unsure] = np.sqrt(near[:, 1]) * (1 - SLACK) if len(self.centroids) > 1 else np.inf
        return len(unsure)


def columns(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """A batch's vectors, clusters and bounds, as arrays that can be changed."""
    vectors = batch.column("vector").flatten().to_numpy().reshape(-1, width).astype(np.int64)
    return vectors, *(batch.column(c).to_numpy().copy() for c in ("cluster", "upper", "lower"))


def assign(state: DataFrame, move: Move, path: str) -> DataFrame:
    """Write the vectors' new state under ``path``, and beside it the sums of each task's vectors per cluster.

    Sums stand in rows of their own, which alone have a ``total``.  One pass over the vectors thus gives both.
    """
    shared, k, width = state.sparkSession.sparkContext.broadcast(move), *move.centroids.shape
    schema = (f"vec_id {state.schema['vec_id'].dataType.simpleString()}, vector array<int>, cluster int, upper double, "
              "lower double, total array<long>, n long, radius double")

    def compute(batches):
        total, n, radius = np.zeros((k, width), np.int64), np.zeros(k, np.int64), np.zeros(k)
        kind = None
        for batch in batches:
            kind = batch.schema.field("vec_id").type
            vectors, cluster, upper, lower = columns(batch, width)
            shared.value(vectors, cluster, upper, lower)
            np.add.at(total, cluster, vectors)
            n += np.bincount(cluster, minlength=k)
            np.maximum.at(radius, cluster, upper)
            none = lambda t: pa.nulls(len(cluster), t)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cluster), pa.array(upper), pa.array(lower),
                 none(pa.list_(pa.int64())), none(pa.int64()), none(pa.float64())],
                ["vec_id", "vector", "cluster", "upper", "lower", "total", "n", "radius"])
        if kind is not None:
            none = lambda t: pa.nulls(k, t)
            yield pa.RecordBatch.from_arrays(
                [none(kind), none(pa.list_(pa.int32())), pa.array(np.arange(k, dtype=np.int32)), none(pa.float64()),
                 none(pa.float64()), pa.array(list(total), pa.list_(pa.int64())), pa.array(n), pa.array(radius)],
                ["vec_id", "vector", "cluster", "upper", "lower", "total", "n", "radius"])

    state.mapInArrow(compute, schema).write.parquet(path)
    return state.sparkSession.read.schema(schema).parquet(path)


def moved(written: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each cluster's mean, rounded down, and the radius of the sphere around its old centroid; empty ones stay."""
    sums = written.where("total is not null")
    new, radius = centroids.copy(), np.zeros(len(centroids))
    count = {}
    for r in sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.max("radius").alias("radius")).collect():
        count[r.cluster], radius[r.cluster] = r.n, r.radius
    places = sums.select("cluster", F.posexplode("total").alias("at", "x"))
    for r in places.groupBy("cluster", "at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect():
        if count[r.cluster]:
            new[r.cluster, r.at] = int(r.x) // count[r.cluster]
    return new, radius


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024,
                    seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """(vec_id, cluster, distance) of each vector and (cluster, centroid) of each cluster.

    Components are scaled and rounded down to whole numbers, so that every machine gets the same result; see
    ``whole_vectors`` for those that take no part.  The first centroids are the ``k`` vectors whose ids have
    the smallest SHA-256 with the seed, fewer if there are no more vectors; a repeated row counts as often as
    it stands there.  ``distance`` is squared, and of equal ones the smaller cluster number wins.  Each round
    writes the vectors with their bounds to the shared folder and removes those of the round before.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, width, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, width)
    # With these bounds, the first round compares every vector with every centroid.
    state = rows.select("*", F.lit(0).alias("cluster"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    move, root, last = Move(centroids), fresh_root(spark, "centroids"), None
    for n in range(rounds):
        path = f"{root}/round-{n}"
        written = assign(state, move, path)
        if last:
            remove_folder(spark, last)
        state, last = written.where("total is null").select("vec_id", "vector", "cluster", "upper", "lower"), path
        old = centroids
        centroids, radius = moved(written, old)
        move = Move(centroids, old, radius)
        if (centroids == old).all():
            break

    shared = spark.sparkContext.broadcast(move)

    def settle(batches):
        for batch in batches:
            vectors, cluster, upper, lower = columns(batch, width)
            shared.value(vectors, cluster, upper, lower)
            distance = squares(vectors, shared.value.centroids[cluster])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = state.mapInArrow(settle, f"vec_id {kind}, cluster int, distance long")
    means = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    return found, means
