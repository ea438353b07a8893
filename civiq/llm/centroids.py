"""Clusters of vectors around centroids, with a table of distances to fixed pivots that saves work.

Each vector's distances to a few pivots are stored once. By the triangle inequality, a vector is at
least as far from a centroid as their distances to any pivot differ, so most centroids are ruled out
each round without looking at the vector's components. Those that stay are compared in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.tables import read_table
from civiq.operators.joins import materialize

COMPONENTS = 64
CLUSTERS = 8
ROUNDS = 10
PIVOTS = 8
# Components are multiplied by this and rounded down to integers.
SCALE = 1024
# Largest integer component: squared distances then fit into 64 bits.
LARGEST = 1 << 27
# Vectors among which the pivots are chosen; they affect speed only.
PIVOT_SAMPLE = 256
# Relative room for rounding in distances of floating-point numbers.
SLACK = 1e-9


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector): the vectors of ``COMPONENTS`` finite components as integers."""
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * SCALE)
    fits = F.forall("scaled", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return (vectors.where(F.size(vector_col) == COMPONENTS).select(F.col(id_col).alias("id"), scaled.alias("scaled"))
            .where(fits).select("id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector")))


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distance of each integer vector from ``point``."""
    gap = vectors - point
    return np.einsum("ij,ij->i", gap, gap)


def choose_pivots(sample: np.ndarray, number: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample that lie far apart: each next one is the farthest from those chosen."""
    chosen = [0]
    nearest = squared_distances(sample, sample[0])
    while len(chosen) < min(number, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(sample, sample[chosen[-1]]))
    return sample[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector from each pivot."""
    return np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], 1))


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance from each vector's nearest centroid; the smaller number wins ties."""
    of_centroids = pivot_distances(centroids, pivots)
    bounds = np.abs(to_pivots[:, None, :] - of_centroids).max(2)
    bounds -= SLACK * (to_pivots.max(1)[:, None] + of_centroids.max(1) + 1)
    rows = np.arange(len(vectors))
    cluster = bounds.argmin(1)
    gap = vectors - centroids[cluster]
    distance = np.einsum("ij,ij->i", gap, gap)
    first = cluster.copy()
    for number, centroid in enumerate(centroids):
        open_rows = rows[(bounds[:, number] <= np.sqrt(distance)) & (first != number)]
        found = squared_distances(vectors[open_rows], centroid)
        closer = (found < distance[open_rows]) | ((found == distance[open_rows]) & (number < cluster[open_rows]))
        cluster[open_rows[closer]], distance[open_rows[closer]] = number, found[closer]
    return cluster, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """One row per vector: id, cluster, distance (squared), cluster_inertia, inertia, centroid_sha256.

    Vectors count if they have ``COMPONENTS`` components, none null or non-finite and none of 131,072 or
    more in size, whose squared distances would not fit into 64 bits; others have no row. The first
    centroids are the vectors whose ids have the smallest hashes. Each round assigns every vector and
    moves each centroid to the mean of its vectors, rounded down; a centroid without vectors stays. With
    fewer vectors than ``clusters`` each starts one. Repeated rows each count, rows without an id too
    (their hash comes last); an empty table gives an empty result.

    Only sums per cluster reach the driver, never vectors beyond the ``PIVOT_SAMPLE`` first ones.
    """
    spark = vectors.sparkSession
    kept = materialize(integer_vectors(vectors, id_col, vector_col), "vectors")
    id_type = kept.schema["id"].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)
    sample = [r.vector for r in kept.orderBy(digest.asc_nulls_last(), "vector").limit(max(PIVOT_SAMPLE, clusters)).collect()]
    schema = f"{id_col} {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not sample:
        return spark.createDataFrame([], schema)
    sample = np.array(sample, np.int64)
    centroids, pivots = sample[:clusters], choose_pivots(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(_matrix(batch.column("vector"), COMPONENTS).astype(np.int64), pivots)
            edges = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(pivots))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(edges, pa.array(distances.ravel()))], ["id", "vector", "to_pivots"])

    table = materialize(kept.mapInArrow(measure, f"id {id_type}, vector array<int>, to_pivots array<double>"), "pivot-table")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = _matrix(batch.column("vector"), COMPONENTS).astype(np.int64)
        return rows, *nearest_centroids(rows, _matrix(batch.column("to_pivots"), len(pivots)), centroids, pivots)

    def sums(centroids: np.ndarray) -> DataFrame:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # The last column counts the vectors.
            totals = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
            for batch in batches:
                rows, cluster, _ = assigned(batch, centroids)
                for number in np.unique(cluster):
                    own = rows[cluster == number]
                    totals[number] += np.append(own.sum(0), len(own))
            numbers, places = np.indices(totals.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (numbers, places, totals)],
                                             ["cluster", "place", "total"])

        parts = table.select("vector", "to_pivots").mapInArrow(add_up, "cluster int, place int, total long")
        return parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"))

    for _ in range(rounds):
        totals = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
        for row in sums(centroids).collect():
            totals[row.cluster, row.place] = row.total
        filled = totals[:, -1] > 0
        moved = centroids.copy()
        moved[filled] = totals[filled, :-1] // totals[filled, -1:]
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    final = materialize(table.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "assigned")
    inertia = {r.cluster: r.total for r in final.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    summary = spark.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()),
          hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
         for number, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (final.join(F.broadcast(summary), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all vectors of the table ``embeddings``."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
