"""Centroid clustering in whole numbers, with Orchard's search for the nearest centroid.

Vectors and centroids are whole numbers, so sums, means and distances are exact
and the result does not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwright.llm.exact_search import matrices

# Squared distances between components below this fit 64 bits for up to 256 components.
LARGEST = 1 << 27
# Marks (row by centroid) that are kept at once.
VISITED = 1 << 22


class OrchardSearch:
    """For each centroid the others in order of distance, which a search walks until none can be nearer."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.gaps = np.array([((centroids - c) ** 2).sum(1) for c in centroids])
        others = np.argsort(self.gaps, axis=1, kind="stable")
        self.lists = others[others != np.arange(len(centroids))[:, None]].reshape(len(centroids), -1)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest centroid (the smaller number, if several are) and its squared distance."""
        step = max(1, VISITED // len(self.centroids))
        found = [self._nearest(x[i : i + step]) for i in range(0, len(x), step)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        current, place = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        distance = ((x - self.centroids[0]) ** 2).sum(1)
        visited = np.zeros((len(x), len(self.centroids)), bool)
        visited[:, 0] = True
        left = np.arange(len(x))
        while True:
            left = left[place[left] < self.lists.shape[1]]
            own = current[left]
            other = self.lists[own, place[left]]
            # A centroid beyond twice the current distance from the current one is farther from the row.
            near = self.gaps[own, other] <= 4 * distance[left]
            left, other = left[near], other[near]
            if not len(left):
                return current, distance
            place[left] += 1
            new = ~visited[left, other]
            row, other = left[new], other[new]
            visited[row, other] = True
            d = ((x[row] - self.centroids[other]) ** 2).sum(1)
            closer = (d < distance[row]) | ((d == distance[row]) & (other < current[row]))
            row = row[closer]
            current[row], distance[row], place[row] = other[closer], d[closer], 0


def whole_vectors(vectors: pa.Array, length: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors of this length, and their components x as floor(scale * x)."""
    at, x = matrices(vectors).get(length, (np.empty(0, np.int64), np.empty((0, length))))
    x = np.floor(scale * x)
    if (np.abs(x) >= LARGEST).any():
        raise ValueError(f"a component times {scale} reaches {LARGEST}; its distances would not fit 64 bits")
    return at, x.astype(np.int64)


def first_centroids(vectors: DataFrame, k: int, length: int, scale: int, seed: int, id_col: str, vector_col: str) -> np.ndarray:
    """The k usable vectors whose ids have the smallest salted hashes, in that order."""

    def run(batches):
        for batch in batches:
            at, x = whole_vectors(batch.column(1), length, scale)
            rows = pa.ListArray.from_arrays(np.arange(0, x.size + 1, length, dtype=np.int32), x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), rows], ["place", "vector"])

    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = vectors.select(place.alias("place"), F.col(vector_col).alias("vector")).mapInArrow(run, "place string, vector array<bigint>")
    first = rows.orderBy("place", "vector").limit(k).toArrow().column("vector").to_pylist()
    return np.array(first, np.int64).reshape(-1, length)


def fit_centroids(vectors: DataFrame, k: int, rounds: int, length: int, scale: int = 256, seed: int = 2, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> np.ndarray:
    """Centroids of the vectors after ``rounds`` rounds of assigning and averaging, one row each.

    Components x count as floor(scale * x). Vectors that are null, of another
    length, or hold null or non-finite components take no part; a component too
    large for exact distances raises an error. The start is drawn by a hash of ``seed`` and the id
    (a null id counts as empty text, repeated rows each count). A mean is rounded down; a centroid without vectors
    stays. With fewer than k usable vectors there are as many centroids as vectors,
    none for an empty table. A task sends one sum for each centroid and component, however many rows it read.
    """
    centroids = first_centroids(vectors, k, length, scale, seed, id_col, vector_col)
    for _ in range(rounds if len(centroids) else 0):
        search = OrchardSearch(centroids)

        def run(batches, search=search):
            sums = np.zeros((len(search.centroids), length + 1), np.int64)  # the last column counts vectors
            for batch in batches:
                _, x = whole_vectors(batch.column(0), length, scale)
                if len(x):
                    cluster, _ = search.nearest(x)
                    order = np.argsort(cluster)
                    used, first = np.unique(cluster[order], return_index=True)
                    sums[used] += np.add.reduceat(np.hstack([x, np.ones((len(x), 1), np.int64)])[order], first)
            cluster, place = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums[cluster, place])], ["cluster", "place", "part"])

        parts = vectors.select(vector_col).mapInArrow(run, "cluster bigint, place bigint, part bigint")
        total = parts.groupBy("cluster", "place").agg(F.sum("part").alias("total")).toArrow()
        sums = np.zeros((len(centroids), length + 1), np.int64)
        sums[total.column("cluster").to_numpy(), total.column("place").to_numpy()] = total.column("total").to_numpy()
        size = sums[:, -1:]
        centroids = np.where(size > 0, sums[:, :-1] // np.maximum(size, 1), centroids)
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray, scale: int = 256, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``id_col``, cluster (the number of the nearest centroid) and squared distance of every usable vector.

    Ties go to the smaller number; rows that repeat or lack an id stay. Without centroids there are no rows.
    """
    search = OrchardSearch(centroids) if len(centroids) else None

    def run(batches):
        for batch in batches:
            at, x = whole_vectors(batch.column(1), centroids.shape[1], scale)
            if search and len(x):
                cluster, distance = search.nearest(x)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(cluster.astype(np.int32)), pa.array(distance)], [id_col, "cluster", "distance"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, vector_col).mapInArrow(run, f"`{id_col}` {kind}, cluster int, distance bigint")
