"""Clustering of vectors around centroids, with the nearest centroid found by Orchard's search.

For each centroid all others are listed by distance. A vector starts at one centroid and walks along its list; at a closer centroid
it goes on with that one's list, skips those already seen, and stops where the listed centroid lies farther off than twice the current distance: by the triangle
inequality neither it nor a later one can be closer. Components are whole numbers, so all distances, sums and ties are exact and
the result depends neither on the order of rows nor on how they are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.llm.tables import stored
from safra.llm.vectors import select_usable, whole_numbers

#: Vectors searched together.
TOGETHER = 4096
CLUSTERS = "cluster int, centroid array<bigint>, n_vectors bigint, inertia decimal(38,0)"


class OrchardSearch:
    """The nearest of some centroids for many vectors at once; equally near ones go by their number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.gaps = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        self.neighbours = np.argsort(self.gaps, axis=1, kind="stable")
        self.start = int(self.gaps.astype(float).sum(axis=1).argmin())

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid and the squared distance to it."""
        n, k = len(vectors), len(self.centroids)
        at, place = np.full(n, self.start), np.zeros(n, np.int64)
        distance = ((vectors - self.centroids[self.start]) ** 2).sum(axis=1)
        seen = np.zeros((n, k), bool)
        seen[:, self.start] = True
        live = np.arange(n)
        while len(live):
            near = self.neighbours[at[live], place[live]]
            go_on = self.gaps[at[live], near] <= 4 * distance[live]
            live, near = live[go_on], near[go_on]
            place[live] += 1
            fresh = ~seen[live, near]
            rows, near = live[fresh], near[fresh]
            seen[rows, near] = True
            found = ((vectors[rows] - self.centroids[near]) ** 2).sum(axis=1)
            closer = (found < distance[rows]) | (found == distance[rows]) & (near < at[rows])
            rows = rows[closer]
            at[rows], distance[rows], place[rows] = near[closer], found[closer], 0
            live = live[place[live] < k]
        return at, distance


def _searched(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    search = OrchardSearch(centroids)
    for batch in batches:
        for begin in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(begin, TOGETHER)
            vectors = whole_numbers(part.column(1), centroids.shape[1], scale)
            yield part.column(0), vectors, *search.nearest(vectors)


def _sums(centroids: np.ndarray, scale: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors, at, _ in _searched(batches, centroids, scale):
            counts += np.bincount(at, minlength=len(counts))
            order = np.argsort(at, kind="stable")
            filled = np.unique(at)
            sums[filled] += np.add.reduceat(vectors[order], np.searchsorted(at[order], filled), axis=0)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])
    return add


def _assigned(centroids: np.ndarray, scale: int):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, at, distance in _searched(batches, centroids, scale):
            yield pa.RecordBatch.from_arrays([ids, pa.array(at.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])
    return assign


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, dims: int = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Assign every vector to one of ``k`` centroids. Returns the vectors (vec_id, cluster, distance) and the clusters (cluster, centroid, n_vectors, inertia).

    Each component x becomes floor(``scale`` * x). The first centroids are the vectors with the smallest SHA-256 of ``seed:id``, in that
    order. Each of the ``rounds`` assigns all vectors to their nearest centroid by squared Euclidean distance (ties: the smaller number) and moves
    each centroid to the floor of its vectors' mean; one without vectors stays. Then the vectors are assigned once more. ``inertia`` is the sum of
    a cluster's distances.

    Vectors that are null, of another length than ``dims``, or hold a component that is null, not finite or too large for exact 64-bit distances
    (see ``largest_component``) are left out. Repeated rows count each; a row without an id is assigned, but is never a first centroid as long as others are
    left. With fewer vectors than ``k`` there are fewer centroids, and none for an empty table. Other columns are ignored. ``vectors`` is read ``rounds`` + 2 times.
    """
    spark = vectors.sparkSession
    rows = select_usable(vectors, id_col, vector_col, dims, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), spark.createDataFrame([], CLUSTERS)
    centroids = np.floor(np.array([r.vector for r in first]) * scale).astype(np.int64)
    for _ in range(rounds):
        parts = rows.mapInArrow(_sums(centroids, scale), "cluster int, n bigint, sums array<bigint>").select("cluster", "n", F.posexplode("sums").alias("place", "part"))
        centroids = centroids.copy()
        for r in parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():  # k * dims rows
            centroids[r.cluster, r.place] = int(r.total) // r.n
    assigned = stored(rows.mapInArrow(_assigned(centroids, scale), "vec_id bigint, cluster int, distance bigint"), "assigned")
    totals = {r.cluster: r for r in assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    clusters = [(i, c.tolist(), totals[i].n if i in totals else 0, totals[i].inertia if i in totals else Decimal(0)) for i, c in enumerate(centroids)]
    return assigned, spark.createDataFrame(clusters, CLUSTERS)
