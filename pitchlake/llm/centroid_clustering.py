"""Cluster vectors by k-means in whole numbers, with distances filtered in a rotated space.

Components become integers, and centroids are rounded down to integers, so every
run gives the same clusters whatever the order of the rows. To compare a vector
with few centroids only, the space is rotated to its principal axes. Each vector is
stored with its leading rotated coordinates and the length of the rest of it. The
distance between leading coordinates plus the squared difference of the two lengths
is never more than the true squared distance. Centroids whose bound is above the
distance of the best one are out; the others are measured exactly, in integers.

Vectors of another length than `components`, NULL ones, and those with a NULL or
non-finite component take no part. Repeated rows count each time. With fewer vectors
than clusters, each vector starts one. A component that is too large for exact 64-bit
distances (131072 at a scale of 1024 and 64 components) ends the job with an error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.relational import materialize

SUMS = "cluster int, place int, total long, n long"


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, components: int, scale: int) -> DataFrame:
    """(vec_id, numbers) of the complete vectors: floor(scale * x) of each component."""
    v = F.col("v")
    complete = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    largest = 1 << (62 - math.ceil(math.log2(components))) // 2 - 1
    too_large = F.raise_error(F.lit(f"a component is too large for exact distances: {largest // scale} is the limit"))
    whole = lambda x: F.when(F.abs(x) < largest // scale, F.floor(x * F.lit(float(scale))).cast("int")).otherwise(too_large.cast("int"))
    return rows.where(v.isNotNull() & (F.size(v) == components) & complete).select("vec_id", F.transform(v, whole).alias("numbers"))


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(kind)


def principal_axes(vectors: DataFrame, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of all vectors and their principal axes (columns), the widest first. Tasks send sums of products only."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            x = _matrix(batch["numbers"], components, float)
            x = np.hstack([x, np.ones((len(x), 1))])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "total"])

    sums = vectors.select("numbers").mapInArrow(moments, "place int, total double").groupBy("place").agg(F.sum("total")).collect()
    total = np.zeros((components + 1) ** 2)
    for place, value in sums:
        total[place] = value
    total = total.reshape(components + 1, -1)
    mean = total[-1, :-1] / max(total[-1, -1], 1)
    _, axes = np.linalg.eigh(total[:-1, :-1] - total[-1, -1] * np.outer(mean, mean))
    return mean, axes[:, ::-1]


def rotate(vectors: np.ndarray, mean: np.ndarray, axes: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading coordinates of each row and the length of what they leave out."""
    turned = (vectors - mean) @ axes
    return turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1)


def nearest_centroids(numbers: np.ndarray, near: np.ndarray, rest: np.ndarray, centroids: np.ndarray, centre_near: np.ndarray,
                      centre_rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equal ones the first) and its squared distance, both exact."""
    bound = ((near[:, None, :] - centre_near[None]) ** 2).sum(axis=2) + (rest[:, None] - centre_rest[None]) ** 2
    # room for the rounding of the bounds, which are sums of squares of these lengths
    size = (near**2).sum(axis=1) + rest**2 + ((centre_near**2).sum(axis=1) + centre_rest**2).max()
    bound -= 1e-9 * (size[:, None] + 1)

    def measure(rows: np.ndarray, clusters: np.ndarray | int) -> np.ndarray:
        apart = numbers[rows] - centroids[clusters]
        return np.einsum("ij,ij->i", apart, apart)

    cluster = bound.argmin(axis=1)
    distance = measure(np.arange(len(numbers)), cluster)
    for c in range(len(centroids)):
        rows = np.flatnonzero((bound[:, c] <= distance) & (cluster != c))
        exact = measure(rows, c)
        better = (exact < distance[rows]) | ((exact == distance[rows]) & (c < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = c, exact[better]
    return cluster, distance


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 8, rounds: int = 10,
                    components: int = 64, scale: int = 1024, leading: int = 16) -> DataFrame:
    """Per complete vector: vec_id, cluster, distance, cluster_inertia, inertia and the cluster's `centroid`.

    The first centroids are the vectors with the smallest SHA-256 of `3:<vec_id>`. Each round assigns all vectors
    to the nearest centroid and moves every centroid that has any to floor(mean). A last assignment follows.
    """
    whole = materialize(integer_vectors(vectors, id_col, vector_col, components, scale))
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    centroids = np.array([r["numbers"] for r in whole.orderBy(order, "numbers").limit(clusters).collect()], np.int64)
    if not len(centroids):
        empty = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        return vectors.sparkSession.createDataFrame([], empty)
    mean, axes = principal_axes(whole, components)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, rest = rotate(_matrix(batch["numbers"], components, float), mean, axes, leading)
            rows = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel()), near.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["numbers"], rows, pa.array(rest)], ["vec_id", "numbers", "near", "rest"])

    stored = materialize(whole.mapInArrow(store, "vec_id long, numbers array<int>, near array<double>, rest double"))

    def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        numbers = _matrix(batch["numbers"], components, np.int64)
        near, rest = _matrix(batch["near"], min(leading, components), float), batch["rest"].to_numpy()
        return numbers, *nearest_centroids(numbers, near, rest, centroids, *rotate(centroids, mean, axes, leading))

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                numbers, cluster, _ = assign(batch, centroids)
                for c in np.unique(cluster):
                    rows = numbers[cluster == c]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(components, c, np.int32)), pa.array(np.arange(components, dtype=np.int32)),
                        pa.array(rows.sum(axis=0)), pa.array(np.full(components, len(rows)))], ["cluster", "place", "total", "n"])

        sums = stored.mapInArrow(add_up, SUMS).groupBy("cluster", "place").agg(
            F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).collect()
        result = centroids.copy()
        for c, place, total, n in sums:
            result[c, place] = int(total) // n
        return result

    for _ in range(rounds):
        centroids = moved(centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assign(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    labelled = materialize(stored.mapInArrow(label, "vec_id long, cluster int, distance long"))
    per_cluster = labelled.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    per_cluster = per_cluster.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    final = vectors.sparkSession.createDataFrame([(c, row) for c, row in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    # one row per cluster
    return labelled.join(F.broadcast(per_cluster.join(final, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
