"""Clustering vectors around centroids, with a threshold algorithm for the nearest one.

For each dimension the centroids are listed in order of their value.  A vector starts at
its own value in every list and walks outward, one centroid a step.  Each centroid that
it meets is compared exactly.  A centroid that it has not met in any list lies, in every
dimension, at least as far away as the list's frontier.  So once the squares of these
distances add up to more than the best exact distance, no other centroid can be nearer or
as near.

Many vectors walk side by side.  Tasks add up the vectors of each cluster, so that only
sums travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casavista.llm.vectors import SCALE, integer_rows

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SEED = 2
SIDE_BY_SIDE = 1024


class NearestCentroid:
    """Finds the nearest of a few centroids; of equally near ones, that with the smallest number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self._order = np.argsort(centroids, axis=0, kind="stable").T
        self._values = np.take_along_axis(centroids.T, self._order, axis=1)

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid of each vector, and the squared distance to it."""
        parts = [self._walk(vectors[i:i + SIDE_BY_SIDE]) for i in range(0, len(vectors), SIDE_BY_SIDE)]
        return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.int64),) * 2

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, width = self.centroids.shape
        lists = np.arange(width)
        nearest = np.full(len(vectors), count)
        distance = np.full(len(vectors), np.iinfo(np.int64).max)
        met = np.zeros((len(vectors), count), bool)
        active = np.arange(len(vectors))
        above = np.stack([np.searchsorted(values, x) for values, x in zip(self._values, vectors.T)], axis=1) \
            if width else np.zeros((len(vectors), 0), np.int64)
        below = above - 1
        while len(active):
            x = vectors[active]
            down, up = self._gaps(x, below, above)
            lower = (above >= count) | ((below >= 0) & (down <= up))
            seen = self._order[lists, np.where(lower, below, above)]
            below, above = below - lower, above + ~lower
            new = np.zeros((len(active), count), bool)
            new[np.arange(len(active))[:, None], seen] = True
            if not width:
                new[:] = True
            new &= ~met[active]
            met[active] |= new
            row, centroid = np.nonzero(new)
            exact = np.full((len(active), count), np.iinfo(np.int64).max)
            exact[row, centroid] = ((x[row] - self.centroids[centroid]) ** 2).sum(axis=1)
            # The first minimum is that of the smallest number; an older one wins a tie only with a smaller number.
            best = exact.argmin(axis=1)
            least = exact[np.arange(len(active)), best]
            better = (least < distance[active]) | ((least == distance[active]) & (best < nearest[active]))
            nearest[active[better]], distance[active[better]] = best[better], least[better]

            down, up = self._gaps(x, below, above)
            ended = ((below < 0) & (above >= count)).any(axis=1) | met[active].all(axis=1)
            frontier = np.where(below < 0, up, np.where(above >= count, down, np.minimum(down, up)))
            go_on = ~ended & ((frontier ** 2).sum(axis=1) <= distance[active])
            active, below, above = active[go_on], below[go_on], above[go_on]
        return nearest, distance

    def _gaps(self, x: np.ndarray, below: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far the next centroid lies on either side, in every list; meaningless past the end of a list."""
        lists, last = np.arange(x.shape[1]), len(self.centroids) - 1
        return x - self._values[lists, np.maximum(below, 0)], self._values[lists, np.minimum(above, last)] - x


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray,
              scale: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and distances, a batch at a time."""
    nearest = NearestCentroid(centroids)
    for batch in batches:
        kept, vectors = integer_rows(batch.column("vector"), scale, centroids.shape[1])
        yield batch.column("id").take(pa.array(kept)), vectors, *nearest(vectors)


def first_centroids(rows: DataFrame, clusters: int, width: int, seed: int, scale: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    def keep(batches):
        for batch in batches:
            kept, _ = integer_rows(batch.column("vector"), scale, width)
            yield batch.take(pa.array(kept))

    chosen = rows.mapInArrow(keep, rows.schema) \
        .orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "vector").limit(clusters)
    return integer_rows(chosen.toArrow().column("vector").combine_chunks(), scale, width)[1]


def _sums(rows: DataFrame, centroids: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Size, inertia and componentwise sum of each cluster."""
    count, width = centroids.shape

    def add_up(batches):
        sizes, inertia, total = (np.zeros(shape, np.int64) for shape in (count, count, (count, width)))
        for _, vectors, cluster, distance in _assigned(batches, centroids, scale):
            np.add.at(inertia, cluster, distance)
            sizes += np.bincount(cluster, minlength=count)
            order = np.argsort(cluster, kind="stable")
            present, begin = np.unique(cluster[order], return_index=True)
            if len(present):
                total[present] += np.add.reduceat(vectors[order], begin, axis=0)
        values = np.column_stack((sizes, inertia, total))
        cluster, place = np.nonzero(values)
        yield pa.record_batch([pa.array(cluster), pa.array(place), pa.array(values[cluster, place])],
                              ["cluster", "place", "value"])

    values = np.zeros((count, width + 2), object)
    for r in rows.mapInArrow(add_up, "cluster long, place long, value long") \
            .groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        values[r.cluster, r.place] = int(r.value)
    return values[:, 0], values[:, 1], values[:, 2:]


def cluster_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, width: int = DIMENSIONS, seed: int = SEED,
                    scale: int = SCALE) -> tuple[DataFrame, DataFrame]:
    """Cluster vectors; returns the cluster of each vector, and the clusters.

    The first result has the id, cluster and distance (squared Euclidean) of each vector.  The
    second has one row per cluster: cluster, centroid, size, inertia and total_inertia.  Components are rounded to integers,
    and a centroid is the mean of its vectors, rounded down.  An empty cluster keeps its
    centroid.

    Vectors of another width, null vectors and those with a null or infinite component are left
    out.  Equal vectors get equal clusters, and rows that repeat an id are rows of their own.  With
    fewer vectors than clusters there are as many clusters as vectors; an empty
    table gives empty results.  Other columns are not read.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    centroids = first_centroids(rows, clusters, width, seed, scale)
    for _ in range(rounds if len(centroids) else 0):
        sizes, _, sums = _sums(rows, centroids, scale)
        held = np.flatnonzero(sizes)
        centroids = centroids.copy()
        centroids[held] = sums[held] // sizes[held, None]
    sizes, inertia, _ = _sums(rows, centroids, scale) if len(centroids) else ([], [], [])
    found = rows.sparkSession.createDataFrame(
        [(i, c.tolist(), n, s, sum(inertia)) for i, (c, n, s) in enumerate(zip(centroids, sizes, inertia))],
        "cluster int, centroid array<long>, size long, inertia long, total_inertia long")

    def assign(batches):
        if len(centroids):
            for ids, _, cluster, distance in _assigned(batches, centroids, scale):
                yield pa.record_batch([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                      [id_col, "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(assign, f"`{id_col}` {kind}, cluster int, distance long"), found
