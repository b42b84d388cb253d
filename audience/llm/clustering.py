"""Exact k-means whose nearest centroids are found by the threshold algorithm.

Each dimension keeps the centroids sorted by their value in it. A vector walks
all these lists outward from its own values, one centroid a list and step, and
computes its exact distance to every centroid that it meets for the first time.
A centroid not met yet is at least as far in each dimension as the last one met
there. Once the sum of these distances strictly exceeds the best exact one, no
other centroid can win, nor draw level, and the walk stops.

Vectors are rounded down to multiples of a fixed step. All sums are then sums
of whole numbers, so that results don't depend on how Spark splits the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from audience.llm.batches import column, free_name
from audience.llm.vectors import usable

SCALE = 256
#: Steps from zero at which a component is cut off, so that distances fit into 64 bits.
FARTHEST = 1 << 25
#: Vectors that walk the lists together.
BLOCK_ROWS = 2_048

FIELDS = StructType([StructField("cluster", IntegerType()), StructField("distance", LongType())])


@dataclass(frozen=True)
class Clusters:
    """Centroids in steps of ``1 / scale``, and each one's vectors and sum of squared distances."""

    centroids: np.ndarray
    scale: int
    sizes: list[int]
    inertia: list[int]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of several, and its squared distance."""
    n, k = len(vectors), len(centroids)
    dims = np.arange(centroids.shape[1])
    order = np.argsort(centroids, axis=0, kind="stable")
    # One entry beyond either end stands for lists that are used up.
    lists = np.pad(np.take_along_axis(centroids, order, axis=0), ((1, 1), (0, 0)), constant_values=((-8 * FARTHEST, 8 * FARTHEST), (0, 0)))
    high = np.stack([np.searchsorted(lists[1:-1, d], vectors[:, d]) for d in dims], axis=1) + 1
    low = high - 1
    best, cluster = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
    met = np.zeros((n, k), bool)
    walking = np.arange(n)
    while len(walking):
        own = vectors[walking]
        below, above = own - lists[low[walking], dims], lists[high[walking], dims] - own
        down = below <= above
        reached = order[np.where(down, low[walking], high[walking]) - 1, dims]
        low[walking] -= down
        high[walking] += ~down
        fresh = np.zeros((len(walking), k), bool)
        fresh[np.arange(len(walking))[:, None], reached] = True
        fresh &= ~met[walking]
        met[walking] |= fresh

        at, number = np.nonzero(fresh)
        exact = np.full(fresh.shape, np.iinfo(np.int64).max)
        exact[at, number] = ((own[at] - centroids[number]) ** 2).sum(axis=1)
        first = exact.argmin(axis=1)
        least = exact[np.arange(len(walking)), first]
        better = (least < best[walking]) | (least == best[walking]) & (first < cluster[walking])
        best[walking[better]], cluster[walking[better]] = least[better], first[better]

        frontier = (np.minimum(below, above) ** 2).sum(axis=1)
        walking = walking[(frontier <= best[walking]) & ~met[walking].all(axis=1)]
    return cluster, best


def _steps(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    """A matrix of the vectors in whole steps."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return np.clip(np.floor(values * scale), -FARTHEST, FARTHEST).astype(np.int64)


def _found(batch: pa.RecordBatch, at: int, centroids: np.ndarray, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a batch with their vectors in steps, clusters and distances."""
    for start in range(0, batch.num_rows, BLOCK_ROWS):
        part = batch.slice(start, BLOCK_ROWS)
        vectors = _steps(part.column(at), centroids.shape[1], scale)
        yield part, vectors, *nearest(vectors, centroids)


def _totals(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """For each centroid its vectors' number, sum of distances and sum in each dimension."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 2), np.int64)
        for batch in batches:
            for _, own, cluster, distance in _found(batch, 0, centroids, scale):
                np.add.at(total, cluster, np.column_stack([np.ones_like(distance), distance, own]))
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.int64()))], ["cluster", "total"])

    parts = vectors.mapInArrow(run, "cluster long, total array<long>").select("cluster", F.posexplode("total"))
    out = np.zeros((k, size + 2), object)
    for row in parts.groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect():
        out[row.cluster, row.pos] = int(row.total)  # one row for each centroid and dimension at most
    return out


def _vectors(rows: DataFrame, vector: str, size: int) -> DataFrame:
    return rows.where(usable(vector, size)).select(column(vector).cast("array<double>").alias("vector"))


def fit(
    rows: DataFrame, clusters: int, size: int, rounds: int = 5, vector: str = "embedding", key: str = "vec_id", scale: int = SCALE, seed: int = 2
) -> Clusters:
    """Centroids of the vectors with ``size`` entries after so many rounds of k-means.

    They start as the vectors whose ``key`` has the smallest SHA-256 together
    with ``seed``, in that order; fewer vectors give fewer centroids. In each
    round every vector goes to its nearest centroid, at a tie to the one with
    the smaller number, and each centroid moves to the mean of its vectors,
    rounded down. A centroid without vectors stays. Repeated rows count as often
    as they occur, and other vectors, such as null ones, not at all.
    """
    own = rows.where(usable(vector, size)).select(
        F.sha2(F.concat_ws(":", F.lit(seed), column(key)), 256).alias("place"), column(vector).cast("array<double>").alias("vector")
    )
    first = own.orderBy("place", "vector").limit(clusters).collect()
    centroids = _steps(pa.array([r.vector for r in first], pa.list_(pa.float64())), size, scale)
    vectors = _vectors(rows, vector, size)
    for _ in range(rounds if len(centroids) else 0):
        total = _totals(vectors, centroids, scale)
        some = total[:, 0] > 0
        centroids = centroids.copy()
        centroids[some] = (total[some, 2:] // total[some, :1]).astype(np.int64)
    total = _totals(vectors, centroids, scale) if len(centroids) else np.zeros((0, 2), object)
    return Clusters(centroids, scale, total[:, 0].tolist(), total[:, 1].tolist())


def assign(rows: DataFrame, found: Clusters, vector: str = "embedding", output: str = "nearest", keep: Sequence[str] | None = None) -> DataFrame:
    """The rows that :func:`fit` would use, with a struct of their ``cluster`` and squared ``distance``.

    The distance counts steps of the clusters' scale. ``keep`` names the columns
    to return (all by default); one called like ``output`` gives way to it.
    """
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() != output.lower()]
    source = free_name(kept, "vector")
    centroids, scale = found.centroids, found.scale
    sent = rows.where(usable(vector, centroids.shape[1])).select(*map(column, kept), column(vector).cast("array<double>").alias(source))
    schema = StructType([*rows.select([column(c) for c in kept]).schema.fields, StructField(output, FIELDS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, cluster, distance in _found(batch, len(kept), centroids, scale):
                made = pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], ["cluster", "distance"])
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], made], [*kept, output])

    return (sent if len(centroids) else sent.limit(0)).mapInArrow(run, schema)
