"""Exact k-means on integer vectors, using pairwise bisecting hyperplanes to find the nearest centroid.

A point ``x`` is closer to centroid ``b`` than to ``a`` if and only if ``2 (b - a) . x > |b|^2 - |a|^2``. With this
normal and threshold precomputed for every pair, one sign test compares each centroid with the nearest so far,
and only the distance to the nearest is computed. Integer arithmetic makes the results independent of
partitioning. Each iteration is one pass over the vectors and shuffles only per-cluster totals.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import null_to_false, is_finite
from tickloom.llm.batches import Columns, annotate, iter_chunks, cache_per_worker

# Limit on the total components of all pairwise normals, which every Python worker holds in memory.
MAX_NORMAL_COMPONENTS = 1 << 25

# Totals are split into digits of this many bits so Spark can sum arbitrarily large values without overflow.
_DIGIT_BITS = 32
_INT64_LIMIT = 2**63


@dataclass(frozen=True)
class Quantizer:
    """Quantizes vectors of size ``dimensions`` by mapping each component ``x`` to ``floor(scale * x)``."""

    dimensions: int
    scale: int = 256

    def usable(self, vectors: DataFrame) -> DataFrame:
        """Keep rows whose ``embedding`` has the expected size and only finite, non-null components."""
        all_finite = F.forall(
            "embedding", lambda component: null_to_false(is_finite(component))
        )
        return vectors.filter((F.size("embedding") == self.dimensions) & all_finite)

    def points(self, embeddings: pa.ListArray) -> np.ndarray:
        """Quantize embeddings to an int64 matrix, one row per vector, falling back to Python ints to avoid overflow."""
        values = (
            embeddings.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, self.dimensions)
        )
        if np.abs(values).max(initial=0) < 2**62 / self.scale:
            return np.floor(self.scale * values).astype(np.int64)
        return np.frompyfunc(self._unbounded, 1, 1)(values)

    def _unbounded(self, value: float) -> int:
        return (
            self.scale * int(value)
            if abs(value) >= 2**53
            else int(self.scale * value // 1)
        )


@dataclass(frozen=True)
class Clusters:
    """A fitted k-means model: each cluster's centroid, size and inertia (sum of squared distances)."""

    lattice: Quantizer
    centroids: list[list[int]]
    sizes: list[int]
    inertias: list[int]


class CentroidBisectors:
    """Precomputed bisecting hyperplanes between each centroid and every lower-indexed centroid."""

    def __init__(self, centroids: list[list[int]]):
        exact = np.array(centroids, object)
        self._reach = _max_abs(exact)
        self._centroids = (
            exact.astype(np.int64) if self._fits(self._reach, exact.shape[1]) else exact
        )
        squared_norms = (self._centroids**2).sum(axis=1)
        self._bisectors = [
            (2 * (centroid - self._centroids[:i]), squared_norms[i] - squared_norms[:i])
            for i, centroid in enumerate(self._centroids)
        ]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance. Ties go to the lowest index."""
        if not self._fits(max(self._reach, _max_abs(points)), points.shape[1]):
            points = points.astype(object)
        labels = np.zeros(len(points), np.int32)
        for candidate, (normals, thresholds) in enumerate(self._bisectors[1:], 1):
            labels[np.vecdot(points, normals[labels]) > thresholds[labels]] = candidate
        residuals = points - self._centroids[labels]
        return labels, np.vecdot(residuals, residuals)

    @staticmethod
    def _fits(magnitude: int, dimensions: int) -> bool:
        return 4 * magnitude**2 * dimensions < _INT64_LIMIT


def fit(
    vectors: DataFrame, quantizer: Quantizer, k: int, rounds: int, seed: int
) -> Clusters:
    """Fit k-means on the valid rows of a DataFrame with ``vec_id`` and ``embedding``, scanning it once per iteration.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash order;
    null ids sort last and ties are broken by embedding. Each iteration moves a centroid to the floor of its
    cluster's mean, or leaves it unchanged if the cluster is empty. Duplicate rows are counted separately. With
    fewer than ``k`` vectors there is one centroid per vector, so empty input produces none.
    """
    if k < 1 or k * (k - 1) // 2 * quantizer.dimensions > MAX_NORMAL_COMPONENTS:
        raise ValueError(
            f"k must be positive, and its pairs' normals at most {MAX_NORMAL_COMPONENTS} numbers"
        )
    valid_vectors = quantizer.usable(vectors.select("vec_id", "embedding"))
    sample_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = (
        valid_vectors.orderBy(sample_hash.asc_nulls_last(), "embedding")
        .select("embedding")
        .take(k)
    )
    if not initial_rows:
        return Clusters(quantizer, [], [], [])

    centroids = quantizer.points(
        pa.array([row.embedding for row in initial_rows])
    ).tolist()
    for _ in range(rounds):
        totals = _aggregate_clusters(valid_vectors, quantizer, centroids)
        centroids = [
            [t // size for t in sums] if size else old
            for old, (size, _, *sums) in zip(centroids, totals)
        ]
    sizes, inertias, *_ = zip(*_aggregate_clusters(valid_vectors, quantizer, centroids))
    return Clusters(quantizer, centroids, list(sizes), list(inertias))


def assign(vectors: DataFrame, clusters: Clusters) -> DataFrame:
    """Return the valid rows of ``vectors`` with their nearest ``cluster`` and squared ``distance`` to its centroid.

    Ties go to the lowest cluster index. A distance that overflows int64 is null, but the assignment is still
    exact. Only ``embedding`` is read, and output columns overwrite input columns of the same name. The result
    is empty if there are no centroids.
    """
    quantizer = clusters.lattice
    get_bisectors = cache_per_worker(
        vectors.sparkSession, lambda: CentroidBisectors(clusters.centroids)
    )

    def assign_chunk(embeddings: pa.ListArray) -> Columns:
        cluster, distance = get_bisectors().nearest(quantizer.points(embeddings))
        overflow = distance >= _INT64_LIMIT
        return {
            "cluster": cluster,
            "distance": pa.array(
                np.where(overflow, 0, distance).astype(np.int64), mask=overflow
            ),
        }

    valid_vectors = quantizer.usable(vectors).filter(F.lit(bool(clusters.centroids)))
    return annotate(
        valid_vectors, assign_chunk, "cluster int, distance bigint", column="embedding"
    )


def _aggregate_clusters(
    valid_vectors: DataFrame, quantizer: Quantizer, centroids: list[list[int]]
) -> list[list[int]]:
    """Return each cluster's vector count, sum of squared distances and component-wise sums."""
    shape = len(centroids), 2 + quantizer.dimensions

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bisectors = CentroidBisectors(centroids)
        totals = np.zeros(shape, object)
        for _, embeddings in iter_chunks(batches, column="embedding"):
            points = quantizer.points(embeddings)
            cluster, distance = bisectors.nearest(points)
            terms = np.column_stack([np.ones_like(distance), distance, points])
            chunk_totals = np.zeros(
                shape,
                np.int64 if _max_abs(terms) * len(terms) < _INT64_LIMIT else object,
            )
            np.add.at(chunk_totals, cluster, terms.astype(chunk_totals.dtype))
            totals += chunk_totals.astype(object)
        yield from _split_into_digits(totals.ravel())

    digits = valid_vectors.select("embedding").mapInArrow(
        aggregate_partition, "cell bigint, shift bigint, digit bigint"
    )
    totals = np.zeros(shape, object)
    for cell, shift, digit in digits.groupBy("cell", "shift").sum("digit").collect():
        totals.flat[cell] += digit << shift
    return totals.tolist()


def _split_into_digits(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split values into signed digits such that summing ``digit << shift`` per ``cell`` restores each value."""
    for shift in range(0, _max_abs(values).bit_length(), _DIGIT_BITS):
        digit = (
            np.sign(values) * ((np.abs(values) >> shift) % 2**_DIGIT_BITS)
        ).astype(np.int64)
        cell = np.flatnonzero(digit)
        yield pa.record_batch(
            {"cell": cell, "shift": np.full_like(cell, shift), "digit": digit[cell]}
        )


def _max_abs(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))
