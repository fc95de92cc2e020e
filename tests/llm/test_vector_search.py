"""Vector searches against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from liftwright.llm import exact_search, near_search


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(900, 16)).astype(np.float32)
    x[500:520] = x[3]  # ties
    odd = [(1000, None), (1001, []), (1002, [float("nan")] * 16), (1003, [0.0] * 16), (1004, [1.0, 2.0]), (1005, [None] + [1.0] * 15), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    return x.astype(float), spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)


@pytest.mark.parametrize("value", [-1.0, 1.0])
def test_equal_scores_go_to_smaller_ids(spark, value):
    rows = [(1000, [value, 1.0])] + [(i, [1.0, -2.0]) for i in range(600)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    got = exact_search.top_k(vectors, vectors.where("vec_id = 1000"), k=5).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [0, 1, 2, 3, 4] and len({r.score for r in got}) == 1 and got[0].score < 0


def test_inner_products_are_exact(table, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK", 20)
    x, vectors = table
    got = exact_search.top_k(vectors, vectors.where("vec_id % 25 = 0"), k=5).toPandas()
    whole = np.vstack([np.floor(256 * x), np.zeros(16)])
    ids = np.append(np.arange(900), 1003)
    for q, rows in got[got.query_id < 900].groupby("query_id"):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        assert rows.sort_values("rank")[["vec_id", "score"]].values.tolist() == [[ids[i], scores[i]] for i in best]
    assert got.query_id.nunique() == 36


def test_near_neighbours_reach_the_recall(table):
    x, vectors = table
    got = near_search.near_neighbours(vectors, vectors.where("vec_id % 10 = 0"), k=10).toPandas()
    found = []
    for q, rows in got[got.query_id < 900].groupby("query_id"):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(900), distance)) if i != q][:10]
        found.append(len(set(best) & set(rows.vec_id)) / 10)
        assert np.allclose(rows.score, distance[rows.vec_id], rtol=1e-12)
    assert len(found) == 90 and np.mean(found) >= 0.9


def test_recall_holds_where_the_first_rows_are_dense(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6000, 64))
    x[:2500] *= 0.5
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").coalesce(1)
    got = near_search.near_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=10).toPandas()
    found = {}
    for q, rows in got.groupby("query_id"):
        distance = ((x - x[q]) ** 2).sum(1)
        distance[q] = np.inf
        found[q] = len(set(np.argsort(distance)[:10]) & set(rows.vec_id)) / 10
    assert len(found) == 120
    assert np.mean([r for q, r in found.items() if q < 2500]) >= 0.9
    assert np.mean([r for q, r in found.items() if q >= 2500]) >= 0.9


def test_empty_tables(table):
    _, vectors = table
    none = vectors.limit(0)
    for search in (exact_search.top_k, near_search.near_neighbours):
        assert search(none, none, k=3).count() == 0 and search(vectors, none, k=3).count() == 0 and search(none, vectors, k=3).count() == 0
