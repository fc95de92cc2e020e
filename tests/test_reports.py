"""Profiles, experiment checks and distribution tables on small made-up inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftwright.operators import distributions as dist
from liftwright.operators import experiment as ex
from liftwright.operators import profiling as pr


def test_overview_counts_null_equal_duplicates(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 2)], "a int, b int")
    r = pr.table_overview(df, "t").first()
    assert (r["rows"], r["cols"], r["duplicates"], r["missing_total"]) == (3, 2, 1, 2)


def test_constant_features_count_null_as_value(spark):
    df = spark.createDataFrame([(1, None, 1, "x"), (1, None, None, "y")], "a int, b int, c int, s string")
    assert sorted(r[0] for r in pr.constant_features(df).collect()) == ["a", "b"]


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (None, 9.0, 5.0)],
                               "a double, b double, k double")
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in pr.correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert got[("a", "b")] == pytest.approx(0.5) and got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == 1.0 and got[("a", "k")] is None and got[("k", "k")] is None


def test_missing_report_orders_and_rounds(spark):
    df = spark.createDataFrame([(None, 1), (None, None), (1, 2)], "a int, b int")
    rows = pr.missing_report(df).collect()
    assert [r["feature"] for r in rows] == ["a", "b"]
    assert rows[0]["missing_pct"] == 66.67 and rows[1]["missing_pct"] == 33.33


def test_data_dictionary_exact_text(spark):
    df = spark.createDataFrame([("F",), ("f",), (" F",), (None,), ("F",)], "g string")
    r = pr.data_dictionary({"m": df}).first()
    assert (r["dtype"], r["missing"], r["n_unique"]) == ("string", 1, 3)


def test_describe_text_top_ties_to_smallest(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("b", 3.0), ("a", None)], "s string, x double")
    rows = {r["feature"]: r for r in pr.describe_all(df, tie_break=[]).collect()}
    assert (rows["s"]["top"], rows["s"]["freq"], rows["s"]["unique"]) == ("a", 2, 2)
    assert rows["x"]["count"] == 3 and rows["x"]["p50"] == 2.0


def test_smd_edge_cases(spark):
    one_arm = spark.createDataFrame([(1, 1.0), (1, 2.0)], "treatment_flg int, x double")
    assert ex.standardized_mean_diff(one_arm, "x").first()["smd"] is None
    single = spark.createDataFrame([(1, 1.0), (0, 2.0), (0, 4.0)], "treatment_flg int, x double")
    assert ex.standardized_mean_diff(single, "x").first()["smd"] == 0.0
    flat = spark.createDataFrame([(1, 1.0), (1, 1.0), (0, 2.0), (0, 2.0)], "treatment_flg int, x double")
    assert ex.standardized_mean_diff(flat, "x").first()["smd"] == 0.0
    six = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.6), (1, 0.5), (0, 0.4)],
                                "treatment_flg int, x double")
    assert ex.standardized_mean_diff(six, "x").first()["smd"] == pytest.approx(0.5)


def test_arm_tables(spark):
    df = spark.createDataFrame([(1, 1), (0, 0), (1, 1), (0, 1), (1, 0), (0, 0), (None, 1)],
                               "treatment_flg int, target int")
    assert ex.observed_uplift(df).first()[0] == pytest.approx(1 / 3)
    dist_rows = ex.treatment_distribution(df).collect()
    assert sum(r["share"] for r in dist_rows) == pytest.approx(1.0) and len(dist_rows) == 3
    conv = {r["treatment_flg"]: r for r in ex.conversion_by_group(df).collect()}
    assert set(conv) == {0, 1} and conv[1]["positives"] == 2 and conv[1]["count"] == 3


def _values(rng, n):
    v = rng.normal(40, 12, n).round()
    v[:5] = [-7500, 1900, 40, 40, 40]
    return v


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(11)
    # Ages with a few absurd values, made up for the test.
    v = _values(rng, 400)
    t = rng.integers(0, 2, 400)
    df = spark.createDataFrame([(str(i), int(a), float(b)) for i, (a, b) in enumerate(zip(t, v))],
                               "client_id string, treatment_flg int, age double")
    got = dist.histogram(df, ["age"], "treatment_flg").toPandas()
    # The rule: the finer of the Sturges and Freedman-Diaconis widths (no cap on the bin count).
    r = v.max() - v.min()
    q1, q3 = np.percentile(v, [25, 75])
    fd = 2 * (q3 - q1) * len(v) ** (-1 / 3)
    sturges = r / (np.log2(len(v)) + 1)
    bins = int(np.ceil(r / (min(fd, sturges) if fd > 0 else sturges)))
    edges = np.linspace(v.min(), v.max(), bins + 1)
    for arm in (0, 1):
        counts, _ = np.histogram(v[t == arm], bins=edges)
        part = got[got.treatment_flg == arm].sort_values("bin")
        assert list(part["count"]) == list(counts)
        np.testing.assert_allclose(part.bin_start.values, edges[:-1], rtol=1e-12)
    flat = spark.createDataFrame([("a", 1, 3.0), ("b", 1, 3.0)], "client_id string, treatment_flg int, age double")
    row = dist.histogram(flat, ["age"]).first()
    assert (row["bin_start"], row["bin_end"], row["count"]) == (2.5, 3.5, 2)


def test_density_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    v = rng.normal(0, 1, 60)
    t = rng.integers(0, 2, 60)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(t, v)], "treatment_flg int, x double")
    got = dist.kernel_density(df, ["x"], "treatment_flg", points=20).toPandas()
    grid = np.linspace(v.min(), v.max(), 20)
    for arm in (0, 1):
        xs = v[t == arm]
        h = xs.std(ddof=1) * len(xs) ** (-0.2)
        want = [np.exp(-0.5 * ((g - xs) / h) ** 2).sum() / (len(xs) * h * math.sqrt(2 * math.pi)) for g in grid]
        part = got[got.treatment_flg == arm].sort_values("point")
        np.testing.assert_allclose(part.density.values, want, rtol=1e-9)


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(9)
    v = _values(rng, 300)
    df = spark.createDataFrame([(str(i), 1, float(x)) for i, x in enumerate(v)],
                               "client_id string, treatment_flg int, age double")
    r = dist.box_stats(df, ["age"], "treatment_flg").first()
    q1, med, q3 = np.percentile(v, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
    assert r["lower_whisker"] == v[v >= lo].min() and r["upper_whisker"] == v[v <= hi].max()
    assert r["outlier_count"] == int(((v < v[v >= lo].min()) | (v > v[v <= hi].max())).sum())


def test_conversion_interval_and_segments(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 0, 0), (0, 1, 1), (0, 0, 1)],
                               "treatment_flg int, target int, high_value_user int")
    ci = {r["treatment_flg"]: r for r in dist.conversion_interval(df).collect()}
    assert ci[1]["lower"] == pytest.approx(0.5 - 1.96 * math.sqrt(0.5) / math.sqrt(2))
    seg = {(r["segment"], r["value"]): r for r in dist.segment_uplift(df, ["high_value_user"]).collect()}
    assert seg[("high_value_user", 1)]["uplift"] == 0.5 and seg[("high_value_user", 0)]["control_rate"] is None
    counts = {r["value"]: r["count"] for r in dist.segment_counts(df, ["high_value_user"]).collect()}
    assert counts == {0: 1, 1: 3}
    assert df.select(F.count("*")).first()[0] == 4
