"""Clustering against a plain loop, on vectors made up for the tests."""

import hashlib

import numpy as np
import pytest

from liftwright.llm import centroids, queries


def plain_clusters(x, ids, k, rounds):
    order = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"2:{'' if ids[i] is None else ids[i]}".encode()).hexdigest(), x[i].tolist()))
    middle = x[order[:k]]
    nearest = lambda: np.array([((x - c) ** 2).sum(1) for c in middle])
    for _ in range(rounds):
        own = nearest().argmin(0)
        middle = np.array([x[own == j].sum(0) // (own == j).sum() if (own == j).any() else c for j, c in enumerate(middle)])
    return middle, nearest().argmin(0), nearest().min(0)


@pytest.mark.parametrize("k", [1, 2, 17])
def test_search_finds_the_first_nearest_centroid(k):
    rng = np.random.default_rng(k)
    middle, x = rng.integers(-3, 3, (k, 4)), rng.integers(-4, 4, (3000, 4))  # small numbers: many ties and equal centroids
    distances = ((x[:, None] - middle) ** 2).sum(2)
    cluster, distance = centroids.OrchardSearch(middle).nearest(x)
    assert (cluster == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_clusters_match_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 8)).astype(np.float32)
    x[40:80] = x[3]
    ids = [None, 7, 7, *range(10, 307)]
    odd = [(900, None), (901, []), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [None] + [1.0] * 7), (905, [1.0] * 9)]
    rows = [(i, v.tolist(), 0) for i, v in zip(ids, x)] + [(*r, 0) for r in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, place int").repartition(5)
    middle, own, distance = plain_clusters(np.floor(256 * x.astype(float)).astype(int), ids, 12, 4)
    found = centroids.fit_centroids(table, 12, 4, 8)
    assert (found == middle).all()
    got = sorted(((r.vec_id or 0, r.cluster, r.distance) for r in centroids.assign_clusters(table, found).collect()))
    assert got == sorted((i or 0, c, d) for i, c, d in zip(ids, own.tolist(), distance.tolist()))


def test_few_none_and_too_large(spark, scratch):
    table = spark.createDataFrame([(1, [1.0] * 64), (2, [2.0] * 64)], "vec_id long, embedding array<float>")
    table.write.parquet(f"{scratch}/some/embeddings.parquet")
    rows = queries.vector_clusters(spark, f"{scratch}/some").collect()
    assert sorted((r.vec_id, r.distance, r.cluster_inertia, r.inertia) for r in rows) == [(1, 0, 0, 0), (2, 0, 0, 0)]
    digest = hashlib.sha256(",".join(["256"] * 64).encode()).hexdigest()
    assert next(r for r in rows if r.vec_id == 1).centroid_sha256 == digest
    table.limit(0).write.parquet(f"{scratch}/none/embeddings.parquet")
    assert queries.vector_clusters(spark, f"{scratch}/none").count() == 0
    with pytest.raises(ValueError, match="64 bits"):
        centroids.whole_vectors(table.selectExpr("embedding", "1").toArrow().column(0).combine_chunks(), 64, 1 << 27)
