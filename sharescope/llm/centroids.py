"""Clustering of vectors around centroids, with distances bounded in a simplex of pivots.

Every vector's distances to a few fixed pivots are measured once. They place the
vector as the apex of a simplex over the pivots, with one coordinate for each pivot.
The distance of two apexes is never more than that of their vectors, and with one
apex mirrored in the base it is never less. In every round the centroids get apexes
of their own, and a vector is compared exactly, in whole numbers, only with those
centroids that the bounds leave open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import settled

SCALE = 1024
PIVOTS = 16
# Components from here on are refused: a squared distance must fit in 64 bits.
LARGEST = 1 << 27


class Simplex:
    """A simplex of pivots; those that lie in the space of the ones before are left out."""

    def __init__(self, pivots: np.ndarray):
        self.pivots, self.base = np.zeros((0, pivots.shape[1])), np.zeros((0, 0))
        for p in pivots.astype(float):
            place = self.apexes(p[None])[0] if len(self.pivots) else np.zeros(0)
            if len(self.pivots) and place[-1] <= 1e-3 * (1 + np.abs(place).max()):
                continue
            n = len(self.pivots)
            base = np.zeros((n + 1, n))
            base[:n, : max(0, n - 1)] = self.base
            base[n] = place
            self.pivots, self.base = np.vstack([self.pivots, p]), base

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """A row of coordinates for each vector, the last one its height over the pivots."""
        x = vectors.astype(float)
        squares = np.stack([((x - p) ** 2).sum(1) for p in self.pivots], 1)
        out = np.zeros(squares.shape)
        # Pivot k has k coordinates; the difference of two distances gives the next one.
        for k in range(1, len(self.pivots)):
            b = self.base[k]
            out[:, k - 1] = (squares[:, 0] - squares[:, k] + (b**2).sum() - 2 * (out[:, : k - 1] * b[: k - 1]).sum(1)) / (2 * b[k - 1])
        out[:, -1] = np.sqrt(np.maximum(0, squares[:, 0] - (out[:, :-1] ** 2).sum(1)))
        return out


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid, the first of equally near ones, its squared distance, and how many were compared."""
    low = np.stack([((apexes - t) ** 2).sum(1) for t in tops], 1)
    high = low + 4 * apexes[:, -1:] * tops[:, -1]
    # Rounding errors grow with the coordinates, not with the distance.
    slack = 1e-9 * (1 + (apexes**2).sum(1, keepdims=True) + (tops**2).sum(1).max())
    row, centroid = np.nonzero(low <= high.min(1, keepdims=True) + slack)
    exact = np.full(low.shape, np.iinfo(np.int64).max)
    exact[row, centroid] = ((vectors[row] - centroids[centroid]) ** 2).sum(1)
    best = exact.argmin(1)
    return best, exact[np.arange(len(best)), best], len(row)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", width: int = 64, clusters: int = 8, iterations: int = 10, seed: int = 3
) -> DataFrame:
    """One row per usable vector: its cluster, the squared distance to the centroid and sums of it.

    Vectors count that have exactly ``width`` components, none null, infinite or NaN;
    others give no row. Each component x becomes floor(1024 * x), and all that follows
    is in whole numbers. The first centroids are the vectors whose ids have the
    smallest SHA-256 of ``seed:id``; rows that repeat an id are taken in order of
    their components, and a null id comes last. Every round moves each centroid to
    the floor of its vectors' mean; one without vectors stays. With fewer vectors than
    ``clusters`` there are as many centroids as vectors. Components of 2 ** 27 or more
    after scaling raise an error. No usable rows give no rows.
    """
    v = F.col(vector_col)
    usable = (F.size(v) == width) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(id_col).alias("id"), v.cast("array<double>").alias("x"))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(SCALE * _matrix(batch.column(1), width))
            if len(x) and np.abs(x).max() >= LARGEST:
                raise OverflowError(f"vector components must be below {LARGEST // SCALE}")
            flat = pa.array(x.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.FixedSizeListArray.from_arrays(flat, width).cast(pa.list_(pa.int32()))], ["id", "x"])

    whole = settled(rows.mapInArrow(scaled, f"id {kind}, x array<int>"), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(drawn.asc_nulls_last(), "x").limit(max(clusters, PIVOTS)).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], f"{id_col} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    pivots = np.array([r.x for r in first], np.int64)
    simplex, centroids = Simplex(pivots), pivots[:clusters].copy()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column(1), width))
            flat = pa.FixedSizeListArray.from_arrays(pa.array(apexes.ravel()), apexes.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, flat.cast(pa.list_(pa.float64()))], ["id", "x", "apex"])

    # The distances to the pivots are kept with the vectors, as coordinates.
    table = settled(whole.mapInArrow(placed, f"id {kind}, x array<int>, apex array<double>"), "placed-vectors", instead_of=whole)

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = _matrix(batch.column(1), width).astype(np.int64)
        return x, *nearest(x, _matrix(batch.column(2), tops.shape[1]), centroids, tops)[:2]

    def sums(centroids: np.ndarray):
        tops = simplex.apexes(centroids)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), width + 1), np.int64)
            for batch in batches:
                x, cluster, _ = assigned(batch, centroids, tops)
                for c in np.unique(cluster):
                    own = x[cluster == c]
                    total[c] += [*own.sum(0), len(own)]
            cluster, place = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total[cluster, place])], ["cluster", "place", "total"])

        return run

    for _ in range(iterations):
        total = np.zeros((len(centroids), width + 1), np.int64)
        parts = table.mapInArrow(sums(centroids), "cluster long, place long, total long")
        # One number for each component of each centroid reaches the driver.
        for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
            total[r.cluster, r.place] = r.total
        held = total[:, -1] > 0
        centroids = centroids.copy()
        centroids[held] = total[held, :-1] // total[held, -1:]

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = simplex.apexes(centroids)
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids, tops)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    found = settled(table.mapInArrow(final, f"id {kind}, cluster int, distance long"), "clusters", instead_of=table)
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of = lambda values, kind: F.get(F.array(*(F.lit(v).cast(kind) for v in values)), F.col("cluster"))
    return found.select(
        F.col("id").alias(id_col), "cluster", "distance", of([inertia.get(c, 0) for c in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of(digests, "string").alias("centroid_sha256"),
    )
