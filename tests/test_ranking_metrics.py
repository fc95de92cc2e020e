"""Distributed ranking and the uplift metrics, against hand-worked values and brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from liftwright.operators import metrics
from liftwright.operators.ranking import exact_quantiles, grouped_quantiles, running_totals
from liftwright.plans import models as plans

SIX = [("1", 0.9, 1, 1), ("2", 0.8, 0, 0), ("3", 0.7, 1, 1), ("4", 0.6, 0, 1), ("5", 0.5, 1, 0), ("6", 0.4, 0, 0)]
SCHEMA = "client_id string, score double, t int, y int"


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 1000])
def test_qini_six_rows(spark, rows_per_bucket):
    df = spark.createDataFrame(SIX, SCHEMA)
    curve = metrics.qini_curve(df, rows_per_bucket=rows_per_bucket).orderBy("position").collect()
    assert [r["qini"] for r in curve] == [0, 1, 2, 1, 0.5, 1]
    assert [r["client_id"] for r in curve] == ["1", "2", "3", "4", "5", "6"]
    assert metrics.auuc(df, rows_per_bucket=rows_per_bucket).first()["auuc"] == pytest.approx(5 / 6)
    at = {r["k"]: (r["n"], r["uplift_at_k"]) for r in
          metrics.uplift_at_ks(df, [0.3, 0.7], rows_per_bucket=rows_per_bucket).collect()}
    assert at[0.3] == (1, 1.0) and at[0.7] == (4, 0.5)
    both = metrics.ranking_quality(df, 0.7, rows_per_bucket=rows_per_bucket).first()
    assert tuple(both) == (6, 0.5, pytest.approx(5 / 6))


def test_ties_order_by_id_and_one_row(spark):
    df = spark.createDataFrame([("b", 1.0, 1, 1), ("a", 1.0, 0, 0), ("c", None, 1, 0)], SCHEMA)
    curve = metrics.qini_curve(df, rows_per_bucket=1).orderBy("position").collect()
    assert [r["client_id"] for r in curve] == ["a", "b", "c"]
    one = spark.createDataFrame([("a", 0.5, 1, 1)], SCHEMA)
    assert metrics.auuc(one).first()["auuc"] == 0.0
    assert tuple(metrics.ranking_quality(one).first()) == (1, 1.0, 0.0)
    assert tuple(metrics.ranking_quality(one.limit(0)).first()) == (0, None, 0.0)


def test_top_count_truncates_the_double():
    assert metrics.top_count(100, 0.29) == 28 and metrics.top_count(3, 0.1) == 1


def _brute_curve(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.assign(_null=pdf.score.isna()).sort_values(["_null", "score", "client_id"],
                                                         ascending=[True, False, True])
    nt = (pdf.t == 1).cumsum()
    nc = (pdf.t == 0).cumsum()
    yt = ((pdf.t == 1) * pdf.y).cumsum()
    yc = ((pdf.t == 0) * pdf.y).cumsum()
    q = np.where(nc > 0, yt - yc * nt / nc.where(nc > 0, 1), 0.0)
    return pd.DataFrame({"client_id": pdf.client_id.values, "qini": q})


def test_running_totals_match_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 500
    # Random scores with heavy ties and missing values, made up for the test.
    score = rng.integers(0, 5, n).astype(float)
    score[rng.random(n) < 0.1] = np.nan
    pdf = pd.DataFrame({"client_id": [f"{i:05x}" for i in rng.permutation(n)], "score": score,
                        "t": rng.integers(0, 2, n), "y": rng.integers(0, 2, n)})
    df = spark.createDataFrame(pdf.astype({"score": "float64"}), SCHEMA).withColumn(
        "score", F.when(~F.isnan("score"), F.col("score")))
    got = metrics.qini_curve(df, rows_per_bucket=37).orderBy("position").toPandas()
    want = _brute_curve(pdf)
    assert list(got.client_id) == list(want.client_id)
    np.testing.assert_allclose(got.qini.values, want.qini.values, rtol=1e-12, atol=1e-12)
    grid = metrics.uplift_at_ks(df, [j / 10 for j in range(1, 11)], rows_per_bucket=37).toPandas()
    ordered = want.merge(pdf, on="client_id")
    for _, r in grid.iterrows():
        top = ordered.iloc[: int(r.n)]
        tr = top[top.t == 1].y.mean()
        ct = top[top.t == 0].y.mean()
        expect = (0 if np.isnan(tr) else tr) - (0 if np.isnan(ct) else ct)
        assert r.uplift_at_k == pytest.approx(expect)
    full = grid[grid.k == 1.0].uplift_at_k.iloc[0]
    assert full == pytest.approx(pdf[pdf.t == 1].y.mean() - pdf[pdf.t == 0].y.mean())


def test_running_totals_groups(spark):
    df = spark.createDataFrame([(g, i, 1) for g in ("x", "y") for i in range(20)], "g string, i int, one int")
    out = running_totals(df, [F.col("i").asc()], sums={"s": F.col("one")}, group=["g"], rows_per_bucket=3)
    rows = out.collect()
    assert all(r["_position"] == r["i"] + 1 == r["s"] for r in rows)


def test_exact_quantiles_both_paths(spark):
    df = spark.createDataFrame([(str(i), None if v is None else float(v)) for i, v in enumerate([1, 2, 3, 10, None, 3])],
                               "id string, v double")
    small = exact_quantiles(df, ["v"], [0.25, 0.5, 0.75])
    ranked = exact_quantiles(df, ["v"], [0.25, 0.5, 0.75], tie_break=["id"], in_memory_limit=0, rows_per_bucket=2)
    want = list(np.percentile([1, 2, 3, 10, 3], [25, 50, 75]))
    assert small["v"] == pytest.approx(want) and ranked["v"] == pytest.approx(want)
    four = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 10.0)], "id string, v double")
    assert exact_quantiles(four, ["v"], [0.75, 0.5])["v"] == [4.75, 2.5]


def test_grouped_quantiles_both_paths(spark):
    rng = np.random.default_rng(3)
    rows = [(str(i), int(g), float(v)) for i, (g, v) in enumerate(zip(rng.integers(0, 3, 300),
                                                                        rng.integers(0, 20, 300)))]
    df = spark.createDataFrame(rows, "id string, g int, v double")
    a = {r["g"]: (r["q0"], r["q1"]) for r in grouped_quantiles(df, ["g"], "v", [0.25, 0.9]).collect()}
    b = {r["g"]: (r["q0"], r["q1"]) for r in grouped_quantiles(df, ["g"], "v", [0.25, 0.9], tie_break=["id"],
                                                               in_memory_limit=0, rows_per_bucket=17).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"])
    for g, part in pdf.groupby("g"):
        want = np.percentile(part.v, [25, 90])
        assert a[g] == pytest.approx(want) and b[g] == pytest.approx(want)


def test_evaluation_of_the_fitted_learner(spark, sf0001):
    scores = plans.predict_uplift(spark, sf0001).select("client_id", F.col("uplift").alias("score")).toPandas()
    outcomes = spark.read.parquet(f"{sf0001}/campaign_train.parquet").selectExpr("client_id", "treatment_flg AS t", "target AS y").toPandas()
    rows = scores.merge(outcomes, on="client_id").sort_values(["score", "client_id"], ascending=[False, True])
    top = rows.iloc[: int(len(rows) * 0.3)]
    curve = _brute_curve(rows).qini.to_numpy()
    got = plans.uplift_evaluation(spark, sf0001).first()
    assert got.uplift_at_30 == pytest.approx(top[top.t == 1].y.mean() - top[top.t == 0].y.mean())
    assert got.auuc == pytest.approx(np.trapezoid(curve, dx=1 / len(rows)))
