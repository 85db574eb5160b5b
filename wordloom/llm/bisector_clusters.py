"""K-means over whole-number vectors, exact to the last bit.

Which of two centroids a vector is nearer to is the side of their bisecting plane on
which it lies: the sign of one inner product less a threshold. For every pair
of centroids the plane's normal and threshold are worked out beforehand, in whole
numbers. Each vector then holds a tournament, in which every test sends one
centroid out, so k centroids take k - 1 tests and no distance but the winner's.
A vector on the plane itself stays with the centroid of the smaller number.

Spark adds up the vectors of each cluster, first within tasks. Only k sums and
counts reach Spark's driver, so results do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import stored

# Greatest absolute value of a component; with it, squared distances of up to
# 2**13 components fit a long.
GREATEST = 2**24
# Vectors that hold their tournaments together.
BLOCK = 4096


def whole_vectors(vectors: DataFrame, size: int, scale: float = 1.0) -> DataFrame:
    """(vec_id, v) of the vectors with exactly ``size`` components, each as floor(scale * x).

    Vectors that are null or hold null or non-finite components are left out. A component
    beyond ``GREATEST`` counts as ``GREATEST``.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    limit = float(GREATEST)
    whole = F.transform(x, lambda v: F.greatest(F.lit(-limit), F.least(F.floor(v * scale).cast("double"), F.lit(limit))).cast("long"))
    return vectors.where((F.size("embedding") == size) & usable).select("vec_id", whole.alias("v"))


class Tournament:
    """Finds the nearest of k centroids by k - 1 sign tests."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        # A vector x is nearer to b than to a when x . (2b - 2a) > b . b - a . a.
        squares = (centroids**2).sum(1)
        self.normal = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.threshold = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid, ties to the smaller number."""
        winner = np.zeros(len(vectors), dtype=np.int64)
        for start in range(0, len(vectors), BLOCK):
            part, best = vectors[start : start + BLOCK], winner[start : start + BLOCK]
            for rival in range(1, len(self.centroids)):
                side = np.einsum("ij,ij->i", part, self.normal[best, rival]) - self.threshold[best, rival]
                best[side > 0] = rival
        return winner

    def distance(self, vectors: np.ndarray, winner: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to its centroid."""
        return ((vectors - self.centroids[winner]) ** 2).sum(1)


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("v").flatten().to_numpy().reshape(-1, size)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: the floor of its vectors' mean, or the old one if it has none."""
    k, size = centroids.shape
    known = Tournament(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 1), dtype=np.int64)
        for batch in batches:
            matrix = _matrix(batch, size)
            winner = known.nearest(matrix)
            np.add.at(sums, winner, np.column_stack((matrix, np.ones(len(matrix), dtype=np.int64))))
        cell = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums.ravel()[cell])], names=["cell", "total"])

    sums = np.zeros((k, size + 1), dtype=object)
    parts = vectors.select("v").mapInArrow(add, "cell long, total long")
    for r in parts.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[divmod(r.cell, size + 1)] = int(r.total)
    out = centroids.copy()
    for i in np.flatnonzero(sums[:, size] > 0).tolist():
        out[i] = [x // sums[i, size] for x in sums[i, :size]]
    return out


def clusters(vectors: DataFrame, first: Sequence[Sequence[int]], rounds: int) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of every vector row.

    ``vectors`` holds ``vec_id`` and whole-number arrays ``v`` of one length; the centroids
    start at ``first`` and are moved ``rounds`` times. ``distance`` is squared, ``cluster_inertia``
    and ``inertia`` are its sums over the cluster and over all vectors, and ``centroid`` is the
    cluster's final place. Without vectors or centroids the result is empty.
    """
    spark = vectors.sparkSession
    centroids = np.array(first, dtype=np.int64)
    if not len(centroids):
        kind = vectors.schema["vec_id"].dataType.simpleString()
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    last = Tournament(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch, centroids.shape[1])
            winner = last.nearest(matrix)
            columns = [batch.column("vec_id"), pa.array(winner, pa.int32()), pa.array(last.distance(matrix, winner))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    assigned = stored(vectors.select("vec_id", "v").mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, x, sum(inertia.values()), centroids[c].tolist()) for c, x in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
