"""Statistics that must hold for tables of any size, against plain computations, on made-up rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from liftwright.operators import profiling as pr
from liftwright.operators import ranking
from liftwright.operators.ranking import exact_quantiles, order_statistics


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(3)
    n = 5000
    table = pd.DataFrame({"flat": rng.random(n), "heavy": rng.pareto(0.3, n) * rng.choice([-1, 1], n), "tied": rng.integers(0, 4, n).astype(float),
                          "huge": rng.choice([-1.7e308, 1.7e308, 5e-324, 0.0, -0.0], n), "gaps": np.where(rng.random(n) < 0.4, np.nan, rng.normal(1e9, 1, n)),
                          "same": 0.1, "none": np.nan})
    return table, spark.createDataFrame(table).replace(float("nan"), None).repartition(7).checkpoint()


def test_quantiles_by_counting_equal_those_in_memory(skewed):
    _, table = skewed
    shares = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    assert exact_quantiles(table, table.columns, shares, in_memory_limit=0) == exact_quantiles(table, table.columns, shares)


def test_infinite_values_have_a_place_too(spark):
    values = [float("inf"), float("-inf"), 3.0, 1.0, 2.0, float("inf"), -5.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = order_statistics(df, {("x", i) for i in range(7)}, ranges=2)
    assert [got["x", i] for i in range(7)] == sorted(v for v in values if v is not None)


def test_counting_quantiles_sorts_nothing(skewed, monkeypatch):
    plans = []
    frame = type(skewed[1])
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda self: plans.append(self._jdf.queryExecution().executedPlan().toString()) or collect(self))
    exact_quantiles(skewed[1], ["flat", "heavy"], [0.5], in_memory_limit=0)
    assert plans and not any("Sort" in p.replace("SortAggregate", "") or "rangepartitioning" in p for p in plans)


def plain_correlation(a, b):
    """Over rows that hold both, in extended precision (pandas itself is off by 1e-8 here)."""
    both = ~(np.isnan(a) | np.isnan(b))
    a, b = a[both].astype(np.longdouble), b[both].astype(np.longdouble)
    if len(a) < 2 or np.ptp(a) == 0 or np.ptp(b) == 0:
        return np.nan
    a, b = a - a.mean(), b - b.mean()
    return float((a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum()))


def test_correlations_match_a_plain_computation(skewed):
    table, df = skewed
    table = table.assign(line=3 * table.flat + 1e6, late=np.where(table.flat > 0.5, 7.3, np.nan))
    df = df.withColumn("line", 3 * F.col("flat") + 1e6).withColumn("late", F.when(F.col("flat") > 0.5, 7.3)).drop("huge")
    columns = df.columns
    got = pr.correlation_matrix(df, columns).toPandas().pivot(index="feature_a", columns="feature_b", values="corr").astype(float).loc[columns, columns]
    expected = [[plain_correlation(table[a].to_numpy(), table[b].to_numpy()) for b in columns] for a in columns]
    np.testing.assert_allclose(got, expected, atol=1e-12)
    assert (got.to_numpy()[:3, :3] == got.to_numpy()[:3, :3].T).all()
    wide = df.select(*[F.col("flat").alias(f"c{i}") for i in range(47)])
    plan = pr.correlation_matrix(wide, wide.columns)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sum(") < 50  # not one for each of a thousand pairs


def test_duplicates_are_found_by_hashes(spark):
    rows = [("a", None, 1.0), (None, "a", 1.0), ("a", None, 1.0), ("", None, 0.0), (None, "", -0.0), ("", None, -0.0), ("ab", "c", None), ("a", "bc", None)]
    df = spark.createDataFrame(rows, "p string, q string, x double")
    overview = pr.table_overview(df, "t")
    assert tuple(overview.first()) == ("t", 8, 3, 2, 8)
    shuffled = [line for line in overview._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and all("hashpartitioning(_a" in line for line in shuffled)
    assert tuple(pr.table_overview(df.limit(0), "none").first()) == ("none", 0, 3, 0, 0)


def test_exact_quantiles_look_closely_at_few_values(spark, monkeypatch):
    df = spark.range(100_000).selectExpr("double(id * 7919 % 100003) as x")
    ((_, low, high), spots), = ranking._sketched_stretches(df, {("x", 49_999), ("x", 50_000)}, {"x": 100_000}).items()
    assert df.where(df.x.between(low, high)).count() < 3_000 and [at for at, _ in spots] == [49_999, 50_000]
    right = exact_quantiles(df, ["x"], [0.1, 0.5])
    monkeypatch.setattr(ranking, "SKETCH_ERROR", -0.1)  # stretches that miss the wanted positions
    assert exact_quantiles(df, ["x"], [0.1, 0.5], in_memory_limit=0) == right
