"""Clustering against plain k-means in Python integers, on vectors made up here."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import centroid_clusters as cc

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance string, vector string"


def by_hash(i):
    return F.sha2(F.concat(F.lit("3:"), i.cast("string")).cast("binary"), 256)


def plain_kmeans(rows, dims, k, rounds):
    kept = [(i, [int(x * 1024 // 1) for x in v]) for i, v in rows if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(b"3:%d" % r[0]).hexdigest(), r))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, g in groups.items():
            centroids[j] = [sum(c) // len(g) for c in zip(*g)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


@pytest.mark.parametrize("dims,k,coarse", [(3, 8, False), (2, 12, True), (3, 1, False), (3, 2, False)])
def test_clusters_equal_plain_kmeans(spark, dims, k, coarse):
    """Coarse vectors lie on a small grid, so that many are equally near to two centroids."""
    rng = random.Random(k)
    rows = [(i, [rng.randrange(-3, 4) / 512 if coarse else rng.gauss(i % 5, 0.4) for _ in range(dims)]) for i in range(400)]
    rows += [(1000, None), (1001, [0.5]), (1002, [None] * dims), (1003, [float("nan")] * dims), (1004, [float("inf")] * dims), (5, rows[5][1]), rows[7]]
    df = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)
    found = cc.cluster_vectors(df, by_hash, dims=dims, k=k, rounds=6)
    members, centroids = plain_kmeans(rows, dims, k, 6)
    assert found.centroids.tolist() == centroids
    assert sorted(map(tuple, found.members.collect())) == members


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, cc.cluster_vectors(two, by_hash, dims=2).members.collect())) == [(1, 0, 0), (2, 0, 0)]
    assert cc.cluster_vectors(two.limit(0), by_hash, dims=2).members.collect() == []


def test_bounds_spare_most_vectors_a_scan(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.integers(-5000, 5000, (20, 8))
    vectors = centres[rng.integers(0, 20, 3000)] + rng.integers(-200, 200, (3000, 8))
    state = [np.zeros(3000, np.int32), np.ones(3000, np.int32), np.full(3000, np.inf), np.zeros(3000)]
    cc.ShallotSearch(centres).assign(vectors, *state)
    scanned = []
    scan = cc.ShallotSearch._scan
    monkeypatch.setattr(cc.ShallotSearch, "_scan", lambda self, v, rows, *rest: (scanned.append(len(rows)), scan(self, v, rows, *rest)))
    cc.ShallotSearch(centres + 1, centres).assign(vectors, *state)
    assert sum(scanned) < 300
    assert (state[0] == [np.argmin(((centres + 1 - v) ** 2).sum(1)) for v in vectors]).all()
