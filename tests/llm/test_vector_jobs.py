"""Exact clustering and vector codes, compared with plain versions on small rows."""

import hashlib
import math

import numpy as np
import pytest

from evmarket.llm import pivot_clusters, vector_codes

SCHEMA = "vec_id long, embedding array<float>, v string, label int"


def rows(n, dims, spread=1.0):
    """Clustered vectors with ties, repeated rows, and vectors that no job can use."""
    draw = np.random.default_rng(n)
    made = draw.normal(size=(n, dims)) * spread + draw.integers(0, 4, (n, 1))
    out = [(i, [float(np.float32(x)) for x in vector], "clash", i % 3 or None) for i, vector in enumerate(made.tolist())]
    out += out[:5] + [(n, [0.0] * dims, None, 1), (n + 1, [0.0] * dims, None, None)]
    good = list(out)
    bad = [None, [], [1.0], [math.nan] * dims, [math.inf] + [0.0] * (dims - 1), [None] + [0.0] * (dims - 1)]
    return good, good + [(n + 2 + i, vector, None, 1) for i, vector in enumerate(bad)]


def whole(good, scale):
    return np.floor(np.array([r[1] for r in good], float) * scale).astype(np.int64)


def assign(vectors, points):
    distance = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


def move(vectors, points, label):
    return np.array([vectors[label == j].sum(axis=0) // (label == j).sum() if (label == j).any() else p
                     for j, p in enumerate(points)])


@pytest.mark.parametrize("n", [2, 60])
def test_clusters_equal_plain_k_means(spark, n):
    good, given = rows(n, 6)
    vectors = whole(good, 64)
    order = sorted(range(len(good)), key=lambda i: hashlib.sha256(f"7:{good[i][0]}".encode()).hexdigest())
    points = vectors[order[:5]]
    for _ in range(4):
        points = move(vectors, points, assign(vectors, points)[0])
    label, distance = assign(vectors, points)
    found, centroids = pivot_clusters.cluster_vectors(
        spark.createDataFrame(given, SCHEMA).repartition(3), dims=6, scale=64, clusters=5, rounds=4, seed="7")
    assert sorted(map(tuple, found.collect())) == sorted(
        (r[0], int(a), int(d)) for r, a, d in zip(good, label, distance, strict=True))
    assert [(r.centroid, r.n_vectors, r.inertia) for r in centroids.orderBy("cluster").collect()] == [
        (p.tolist(), int((label == j).sum()), int(distance[label == j].sum())) for j, p in enumerate(points)]


def test_ptolemaic_bounds_never_exceed_the_distance():
    draw = np.random.default_rng(1)
    vectors = draw.integers(-50, 50, (400, 3))
    points, pivots = vectors[:40] + draw.integers(-1, 2, (40, 3)), vectors[:6]
    bound = pivot_clusters.lower_bounds(pivot_clusters.squared_distances(vectors, pivots), points, pivots)
    exact = pivot_clusters.squared_distances(vectors, points)
    assert (bound <= exact).all()
    assert (bound > 0.5 * exact).mean() > 0.3


@pytest.mark.parametrize("n", [3, 80])
def test_codes_equal_plain_assignment(spark, n):
    good, given = rows(n, 8, spread=0.3)
    vectors = whole(good, 32)
    first = sorted(range(len(good)), key=lambda i: (good[i][0], vectors[i].tolist()))[:6]
    books, codes, error = [], [], 0
    for part in np.split(vectors, 4, axis=1):
        points = part[first]
        for _ in range(5):
            points = move(part, points, assign(part, points)[0])
        label, distance = assign(part, points)
        books.append(points.tolist())
        codes.append(label)
        error = error + distance
    found, codebooks = vector_codes.encode_vectors(
        spark.createDataFrame(given, SCHEMA).repartition(3), "vec_id", "v", dims=8, scale=32, parts=4, entries=6, rounds=5)
    assert codebooks.tolist() == books
    assert sorted(((r.vec_id, r.v, r.codes, r.error) for r in found.collect()), key=str) == sorted(
        ((r[0], r[2], [int(c[i]) for c in codes], int(error[i])) for i, r in enumerate(good)), key=str)


def test_bounds_spare_full_comparisons_without_changing_codes():
    draw = np.random.default_rng(2)
    values = draw.integers(0, 6, (2000, 1)) * 400 + draw.integers(-30, 30, (2000, 2))
    history = values[None, None, :8].astype(np.int64)
    codes, stamps, bounds = np.full(2000, -1, np.int16), np.zeros(2000, np.int16), np.zeros(2000)
    compared = []
    for _ in range(8):
        error, full = vector_codes.reassign(values, history, 0, codes, stamps, bounds)
        label, distance = assign(values, history[-1, 0])
        assert (codes == label).all() and (error == distance).all()
        compared.append(full)
        history = np.concatenate([history, move(values, history[-1, 0], label)[None, None]])
    assert compared[0] == 2000 and compared[-1] < 1200


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None, None, None)], SCHEMA)
    assert [df.count() for df in pivot_clusters.cluster_vectors(none)] == [0, 0]
    coded, codebooks = vector_codes.encode_vectors(none, "vec_id")
    assert coded.count() == 0 and codebooks.shape == (8, 0, 8)
