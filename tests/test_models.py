"""The two-model learner: exact optimum, planted effect, unseen codes, persistence, errors."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from liftwright.operators import models as mo


def _numpy_optimum(X, y):
    """Newton's method in NumPy on sum(logloss) + 0.5 * ||w||^2, intercept free."""
    Z = np.column_stack([np.ones(len(X)), X])
    pen = np.r_[0.0, np.ones(X.shape[1])]
    th = np.zeros(Z.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-(Z @ th)))
        g = Z.T @ (p - y) + pen * th
        H = (Z * (p * (1 - p))[:, None]).T @ Z + np.diag(pen)
        th = th - np.linalg.solve(H, g)
    z = Z @ th
    return th, np.sum(np.logaddexp(0, z) - y * z) + 0.5 * np.sum(th[1:] ** 2)


@pytest.fixture(scope="module")
def experiment(spark):
    rng = np.random.default_rng(21)
    n = 1200
    # A made-up experiment: women respond to the offer, spend scales badly on purpose.
    gender = rng.choice(["F", "M", "U"], n)
    t = rng.integers(0, 2, n)
    spend = rng.gamma(2.0, 5000.0, n)
    visits = rng.poisson(5, n).astype(float)
    logit = -0.5 + 0.00002 * spend + 0.1 * visits + np.where((t == 1) & (gender == "F"), 1.5, 0.0)
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    pdf = pd.DataFrame({"client_id": [f"{i:06x}" for i in range(n)], "treatment_flg": t, "target": y,
                        "dataset_split": "train", "spend": spend, "visits": visits, "gender": gender})
    return spark.createDataFrame(pdf, "client_id string, treatment_flg int, target int, dataset_split string, "
                                      "spend double, visits double, gender string")


def test_fit_reaches_the_exact_optimum(spark, experiment):
    models = mo.fit_two_models(experiment)
    for arm, m in models.items():
        rows = experiment.where(F.col("treatment_flg") == arm).toPandas()
        labels = m.labels()["gender"]
        X = np.column_stack([rows.spend, rows.visits] + [(rows.gender == v).astype(float) for v in labels])
        th, f_opt = _numpy_optimum(X, rows.target.to_numpy(float))
        b, w = m.coefficients()
        z = b + X @ np.array(w)
        f = np.sum(np.logaddexp(0, z) - rows.target * z) + 0.5 * np.sum(np.array(w) ** 2)
        assert abs(f - f_opt) <= 1e-9 * abs(f_opt)
        np.testing.assert_allclose(np.r_[b, w], th, rtol=1e-5, atol=1e-8)


def test_thousands_of_categories(spark):
    rng = np.random.default_rng(4)
    n, codes = 6000, 3000
    # Made-up clients with free text in the gender field and a second text column.
    pdf = pd.DataFrame({"client_id": [f"{i:06x}" for i in range(n)], "treatment_flg": np.arange(n) % 2, "spend": rng.normal(size=n),
                        "gender": [f"it's code {i}" for i in rng.integers(0, codes, n)], "city": rng.choice(["x", "y", "z"], n)})
    pdf["target"] = (rng.random(n) < 1 / (1 + np.exp(-pdf.spend - (pdf.city == "x")))).astype(int)
    experiment = spark.createDataFrame(pdf)
    models = mo.fit_two_models(experiment)
    rows = pdf[pdf.treatment_flg == 1]
    labels = models[1].labels()
    X = np.column_stack([rows.spend, *[(rows[c] == v).astype(float) for c in ("gender", "city") for v in labels[c]]])
    th, _ = _numpy_optimum(X, rows.target.to_numpy(float))
    b, w = models[1].coefficients()
    assert len(labels["gender"]) > 1500 and models[1].terms()[1].startswith("gender=")
    np.testing.assert_allclose(np.r_[b, w], th, rtol=1e-5, atol=1e-7)
    scores = mo.score(models, experiment.where("treatment_flg = 1")).toPandas().set_index("client_id").p_treated
    np.testing.assert_allclose(scores[rows.client_id], 1 / (1 + np.exp(-(th[0] + X @ th[1:]))), atol=1e-6)


def test_planted_effect_is_recovered(spark, experiment):
    models = mo.fit_two_models(experiment)
    scored = mo.score(models, experiment, keep=("client_id", "gender")).toPandas()
    by_gender = scored.groupby("gender").uplift.mean()
    assert by_gender["F"] > 0.2 and abs(by_gender["M"]) < 0.1 and abs(by_gender["U"]) < 0.1
    assert ((scored.p_treated > 0) & (scored.p_treated < 1)).all()


def test_unseen_code_gives_zero_indicators(spark, experiment):
    models = mo.fit_two_models(experiment)
    # Made-up rows: one with a code never seen in training.
    probe = spark.createDataFrame([("x1", 1000.0, 3.0, "Z"), ("x2", 1000.0, 3.0, None)],
                                  "client_id string, spend double, visits double, gender string")
    mat = {(r["client_id"], r["arm"]): r["features"] for r in mo.design_matrix(models, probe).collect()}
    assert mat[("x1", 1)][2:] == [0.0, 0.0, 0.0]
    assert sum(mat[("x2", 1)][2:]) == 1.0
    b, w = models[1].coefficients()
    p = mo.score(models, probe).where("client_id = 'x1'").first()["p_treated"]
    assert p == pytest.approx(1 / (1 + np.exp(-(b + 1000 * w[0] + 3 * w[1]))))


def test_save_and_load_score_identically(spark, experiment, scratch):
    models = mo.fit_two_models(experiment)
    before = {r["client_id"]: r["uplift"] for r in mo.score(models, experiment).collect()}
    mo.save_models(models, f"{scratch}/models")
    loaded = mo.load_models(f"{scratch}/models")
    after = {r["client_id"]: r["uplift"] for r in mo.score(loaded, spark.newSession().createDataFrame(
        experiment.toPandas())).collect()}
    assert before == after


def test_arm_errors(spark, experiment):
    with pytest.raises(ValueError, match="no training rows"):
        mo.fit_two_models(experiment.where("treatment_flg = 0"))
    with pytest.raises(ValueError, match="single value"):
        mo.fit_two_models(experiment.withColumn("target", F.lit(1)))


def test_imputers(spark):
    df = spark.createDataFrame([("a", 1.0, "b"), ("b", 2.0, "a"), ("c", 3.0, "b"), ("d", 10.0, "a"), ("e", None, None)],
                               "client_id string, x double, g string")
    assert mo.ExactMedianImputer(["x"]).fit(df).transform(df).where("client_id = 'e'").first()["x"] == 2.5
    assert mo.mode_value(df, "g") == "a"
