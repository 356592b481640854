"""Clusters against comparing every vector with every centroid in every round. The vectors are made up."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from legacyshift.llm import clustering

ROWS = "vec_id long, embedding array<float>, cluster string"


def by_hand(ids: list[int], vectors: np.ndarray, k: int, rounds: int, seed: int = 2):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())
    centroids = vectors[order[:k]]
    for step in range(rounds + 1):
        far = ((vectors[:, None] - centroids) ** 2).sum(2)
        own = far.argmin(1)
        if step < rounds:
            centroids = np.array([vectors[own == j].sum(0) // (own == j).sum() if (own == j).any() else centroids[j]
                                  for j in range(len(centroids))])
    return own, far.min(1), centroids


@pytest.mark.parametrize("spread", [0.02, 1.0, 4000.0])
def test_clusters_equal_full_comparison(spark, spread):
    rng = np.random.default_rng(3)
    middle = rng.normal(0, 1, (9, 8))
    values = (middle[rng.integers(0, 9, 3000)] + rng.normal(0, spread, (3000, 8))).astype(np.float32)
    values[100:180] = values[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(9001, None, "x"), (9002, [], "x"), (9003, [1.0] * 7, "x"), (9004, [math.nan] * 8, "x"),
           (9005, [math.inf] + [0.0] * 7, "x"), (9006, [None] + [0.0] * 7, "x")]
    found, centroids = clustering.cluster_vectors(
        spark.createDataFrame(rows + odd, ROWS).repartition(4), k=12, rounds=6, dims=8)
    own, far, want = by_hand(list(range(3000)), np.floor(values.astype(float) * 256).astype(np.int64), 12, 6)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == {i: (own[i], far[i]) for i in range(3000)}
    assert (centroids == want).all()


def test_only_expired_gaps_are_compared():
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.integers(-9, 9, (50, 4)), rng.integers(991, 1009, (50, 4))])
    centroids = clustering.Centroids(np.array([[0] * 4, [1000] * 4]), np.zeros(2))
    block = clustering.Block.start(vectors, 2)
    assert len(block.advance(centroids)) == 100
    assert len(block.advance(centroids.moved(centroids.values + 3))) == 0
    assert len(block.advance(centroids.moved(np.array([[0] * 4, [5] * 4])))) > 0


def test_few_equal_and_no_vectors(spark):
    same = spark.createDataFrame([(i % 2, [0.5] * 64, "x") for i in range(5)] + [(None, [0.5] * 64, "x")], ROWS)
    found = clustering.cluster_report(same).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in found] == [(0, 0, 0)] * 6
    assert clustering.cluster_report(same.limit(0)).collect() == []


def test_huge_components_stay_in_range(spark):
    rows = spark.createDataFrame([(1, [3e38] * 64, "x"), (2, [-3e38] * 64, "x"), (3, [1.0] * 64, "x")], ROWS)
    assert all(r.distance >= 0 for r in clustering.cluster_vectors(rows, k=2)[0].collect())
