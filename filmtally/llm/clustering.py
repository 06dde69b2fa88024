"""Clusters integer vectors around centroids by a tournament of bisectors.

Two centroids are separated by the plane half-way between them, given by an
integer normal and threshold. The sign of a vector's position beside that
plane says which of the two is nearer, so k - 1 such tests leave one centroid
of k; a zero keeps the smaller number. Only the winner's distance is computed.
All sums are exact, so clusters do not depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.llm.files import written

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
#: Vectors are cut to whole multiples of one part in this many.
SCALE = 1024


def integer_vectors(vectors: DataFrame, column: str = "embedding", dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``x``, the components times ``scale`` rounded down.

    Vectors that are null, have another number of components or a null, NaN or
    infinite one are left out. Components so large that a squared distance
    could exceed 64 bits stop the run with a message."""
    x = F.transform(column, lambda v: v.cast("double"))
    usable = (F.size(column) == dimensions) & F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    most = int(2**30 / math.sqrt(dimensions))
    whole = lambda v: F.when(F.abs(v) < most / scale, F.floor(v * scale).cast("int")).otherwise(
        F.raise_error(F.lit(f"components have to lie within {most / scale}")).cast("int"))
    return vectors.where(F.col(column).isNotNull()).where(usable).select("vec_id", F.transform(x, whole).alias("x"))


class Bisectors:
    """The planes half-way between each two of some centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self._normals = 2 * (centroids[None] - centroids[:, None])  # from the first to the second
        self._thresholds = squares[None] - squares[:, None]

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the smaller number of equal ones, and its squared distance."""
        best = np.zeros(len(x), np.int64)
        for other in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", x, self._normals[best, other]) - self._thresholds[best, other]
            best[side > 0] = other
        return best, ((x - self.centroids[best])**2).sum(axis=1)


def _per_batch(x: DataFrame, centroids: np.ndarray, work: Callable, columns: str) -> DataFrame:
    """Rows that ``work`` makes of each batch, its vectors, their centroids and distances."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        planes = Bisectors(centroids)
        for batch in batches:
            if len(batch):
                vectors = batch.column("x").flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
                yield pa.RecordBatch.from_pydict(work(batch, vectors, *planes.nearest(vectors)))

    return x.mapInArrow(run, columns)


def _exact_sum(column: str) -> Column:
    return F.sum(F.col(column).cast("decimal(38,0)"))


def moved_centroids(x: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each one's vectors' mean, rounded down.
    One without vectors stays.

    Every batch adds its vectors up, so only one row for each centroid and
    component is shuffled per batch, whatever the size of a cluster."""
    k, dimensions = centroids.shape

    def add(batch, vectors, cluster, distance):
        sums = np.array([vectors[cluster == c].sum(axis=0) for c in range(k)])
        number, place = np.divmod(np.arange(k * dimensions), dimensions)
        return {"cluster": number, "place": place, "total": sums.ravel(),
                "n": np.bincount(cluster, minlength=k).repeat(dimensions)}

    parts = _per_batch(x, centroids, add, "cluster long, place long, total long, n long")
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "place").agg(_exact_sum("total").alias("total"), F.sum("n").alias("n")).collect():
        if r.n:
            moved[r.cluster, r.place] = int(r.total) // r.n
    return moved


def cluster(x: DataFrame, start: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` (squared) of written ``x (vec_id, x)``, and
    the final centroids, which begin as ``start`` and move ``rounds`` times."""
    centroids = start.astype(np.int64)
    for _ in range(rounds):
        centroids = moved_centroids(x, centroids)

    def keep(batch, vectors, cluster, distance):
        return {"vec_id": batch.column("vec_id"), "cluster": cluster.astype(np.int32), "distance": distance}

    return _per_batch(x, centroids, keep, "vec_id long, cluster int, distance long"), centroids


def starting_vectors(x: DataFrame, k: int = CLUSTERS, salt: str = "3:") -> np.ndarray:
    """The ``k`` vectors whose salted ids have the smallest SHA-256 hashes, or
    all if there are fewer; a null id counts as an empty one."""
    hashed = F.sha2(F.concat(F.lit(salt), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.x for r in x.orderBy(hashed, "x").limit(k).collect()], np.int64)


def clustered(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Every usable vector of ``vectors (vec_id, embedding)`` with its cluster,
    the sums of squared distances and a digest of its centroid.

    Repeated rows count once each. Without usable vectors the result is empty."""
    spark = vectors.sparkSession
    x = written(spark, integer_vectors(vectors), "integer-vectors")
    start = starting_vectors(x, k)
    found, centroids = cluster(x, start if len(start) else np.zeros((1, DIMENSIONS)), rounds)
    found = written(spark, found, "clusters")
    sums = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(_exact_sum("distance").alias("total")).collect()}
    rows = [(c, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
            for c, total in sums.items()]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", *known.columns[1:])


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clusters of all embeddings."""
    return clustered(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
