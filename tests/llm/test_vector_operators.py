"""Clustering and whitening against plain numpy, on small made-up vectors."""

import hashlib

import numpy as np
import pytest

from audience.llm import clustering, whitening

SCHEMA = "vec_id long, embedding array<float>, vector string, cluster int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "kept", 7) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    spots = rng.normal(size=(6, 5))
    good = [(spots[i % 6] + rng.normal(size=5) / 4).astype(np.float32).tolist() for i in range(300)]
    good += [good[0]] * 40  # many copies of one vector
    odd = [None, [], [1.0, 2.0], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] + [0.0] * 4, [float("inf")] + [0.0] * 4]
    return odd + good


def k_means(points, ids, k, rounds):
    """All distances, in whole numbers."""
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = points[order[:k]]

    def near():
        apart = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        cluster, _ = near()
        centroids = np.array([points[cluster == i].sum(axis=0) // (cluster == i).sum() if (cluster == i).any() else c for i, c in enumerate(centroids)])
    return centroids, *near()


@pytest.mark.parametrize("k", [1, 9, 1000])
def test_clusters_equal_those_by_all_distances(spark, vectors, k):
    rows = table(spark, vectors)
    found = clustering.fit(rows, k, 5)
    got = sorted(clustering.assign(rows, found, output="vector").collect())
    ids = [i for i, v in enumerate(vectors) if v and len(v) == 5 and all(x is not None and np.isfinite(x) for x in v)]
    points = np.floor(np.array([vectors[i] for i in ids]) * 256).astype(np.int64)
    centroids, cluster, distance = k_means(points, ids, k, 5)
    assert (found.centroids == centroids).all()
    assert [(r.vec_id, r.vector.cluster, r.vector.distance, r.cluster) for r in got] == list(zip(ids, cluster, distance, [7] * len(ids)))
    assert sum(found.inertia) == distance.sum() and sum(found.sizes) == len(ids)


def test_the_walk_takes_the_smaller_number_at_a_tie():
    centroids = np.array([[4, 0], [0, 4], [-4, 0], [0, 4]])
    cluster, distance = clustering.nearest(np.array([[0, 0], [0, 5], [-1, 1]]), centroids)
    assert cluster.tolist() == [0, 1, 1] and distance.tolist() == [16, 1, 10]


def test_huge_components_are_cut_off(spark):
    rows = table(spark, [[3e38, 0.0], [-3e38, 0.0]])
    found = clustering.fit(rows, 1, 2)
    assert [r.nearest.distance for r in clustering.assign(rows, found).collect()] == [clustering.FARTHEST**2] * 2


def test_whitening_equals_numpy(spark, vectors, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 2)
    far = [v if v is None or len(v) != 5 else [None if x is None else x + 1000 for x in v] for v in vectors]
    found = whitening.whiten(table(spark, far), 4, output="cluster")
    got = sorted(found.rows.collect())
    good = [v for v in far if v and len(v) == 5 and all(x is not None and np.isfinite(x) for x in v)]
    points = np.array(good, np.float32).astype(float)
    variance, axes = np.linalg.eigh(np.cov(points.T, bias=True))
    variance, axes = variance[::-1], axes[:, ::-1]
    want = (points - points.mean(axis=0)) @ axes[:, :4] / np.sqrt(variance[:4])
    white = np.array([r.cluster for r in got])
    assert found.count == len(good) and [r.vector for r in got] == ["kept"] * len(good)
    np.testing.assert_allclose(abs(white), abs(want), atol=1e-8)
    np.testing.assert_allclose(found.explained, variance[:4] / variance.sum())
    assert found.identity_error < 1e-8 and abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-8


@pytest.mark.parametrize("rows, number", [([[1.0, 2.0, 3.0]] * 5, 0), ([[float(i), 2.0 * i, 1.0] for i in range(9)], 1)])
def test_directions_without_variance_are_left_out(spark, rows, number):
    found = whitening.whiten(table(spark, rows))
    assert [len(r.whitened) for r in found.rows.collect()] == [number] * len(rows)
    assert len(found.explained) == number


@pytest.mark.parametrize("rows", [[], [None, [], [None]]])
def test_tables_without_vectors(spark, rows):
    rows = table(spark, rows)
    found = clustering.fit(rows, 3, 5)
    assert found.inertia == [] and clustering.assign(rows, found).count() == 0
    found = whitening.whiten(rows)
    assert found.count == 0 and found.rows.collect() == [] and found.rows.columns == [*rows.columns, "whitened"]
