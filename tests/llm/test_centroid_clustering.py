"""Centroid clustering against plain integer arithmetic over all vectors, on small invented rows."""

import hashlib

import numpy as np
import pytest

from kpiflow.llm.centroid_clustering import cluster_vectors

WIDTH = 5
SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def _clusters(rows, clusters, rounds, scale=64, seed="1"):
    """Every usable vector's cluster and distance, one vector at a time."""
    kept = [(i, [int(np.floor(float(np.float32(x)) * scale)) for x in v]) for i, v in rows
            if v is not None and len(v) == WIDTH and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]
    for turn in range(rounds + 1):
        nearest = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            nearest.append((i, distances.index(min(distances)), min(distances)))
        for c in range(len(centroids) if turn < rounds else 0):
            own = [v for (_, v), (_, cluster, _) in zip(kept, nearest) if cluster == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    return sorted(nearest), centroids


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    middle = rng.standard_normal((6, WIDTH))
    usable = [(i, [float(x) for x in middle[i % 6] + 0.3 * rng.standard_normal(WIDTH)]) for i in range(400)]
    copies = [(1000 + i, usable[3][1]) for i in range(200)]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 4), (2003, [1.0] * 6), (2004, [float("nan")] + [0.0] * 4),
           (2005, [None] + [0.0] * 4), (2006, [float("inf")] + [0.0] * 4), (2007, [0.0] * 5)]
    return usable + copies + odd + usable[:3]


@pytest.mark.parametrize("clusters, rounds", [(1, 1), (7, 3), (16, 0)])
def test_clusters_equal_plain_arithmetic(spark, rows, clusters, rounds):
    frame = spark.createDataFrame([(*r, "own", None) for r in rows], SCHEMA).repartition(5)
    assigned, described = cluster_vectors(frame, WIDTH, clusters, rounds)
    want, centroids = _clusters(rows, clusters, rounds)
    assert sorted(tuple(r) for r in assigned.collect()) == want
    got = {r["cluster"]: r for r in described.collect()}
    assert [got[c]["centroid"] for c in range(clusters)] == centroids
    for c, row in got.items():
        own = [distance for _, cluster, distance in want if cluster == c]
        assert (row["members"], row["inertia"]) == (len(own), sum(own))


def test_few_extreme_and_no_vectors(spark):
    far = spark.createDataFrame([(1, [3e38] * 5, "", ""), (None, [-3e38] * 5, "", ""), (3, [0.0] * 5, "", "")], SCHEMA)
    assigned, described = cluster_vectors(far, WIDTH)
    assert {r["vec_id"]: r["distance"] for r in assigned.collect()} == {1: 0, None: 0, 3: 0}
    assert described.count() == 3
    for none in (far.where("false"), far.where("vec_id = 9")):
        assigned, described = cluster_vectors(none, WIDTH)
        assert assigned.isEmpty() and described.isEmpty()
