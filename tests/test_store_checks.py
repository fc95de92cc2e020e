"""Reports added to the store and the ranking, on rows made up for the test."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from liftwright.functions import whole_days
from liftwright.operators import distributions as dist
from liftwright.operators import experiment as ex
from liftwright.operators import metrics
from liftwright.operators.profiling import summary_stats
from liftwright.plans import features as fe
from liftwright.plans import store_reports as sr
from liftwright.plans import streaming as st


def test_summary_is_the_same_on_both_sides_of_the_memory_limit(spark):
    df = spark.range(1000).select((F.col("id") % 37).cast("double").alias("v"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("w"))
    few, many = (summary_stats(df, ["v", "w"], in_memory_limit=n).orderBy("feature").collect() for n in (10_000, 10))
    assert few == many


def test_whole_days_ignore_clock_changes(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_ntz'2023-03-13 02:45:00' a, timestamp_ntz'2023-03-12 02:30:00' b")
        assert row.select(whole_days("a", "b"), whole_days("b", "a")).first()[:] == (1, -2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_histogram_keeps_groups_without_values(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (1, None)], "g int, v double")
    rows = dist.histogram(df, ["v"], "g", bins=2, tie_break=()).collect()
    assert [(r.g, r.bin, r["count"]) for r in rows] == [(0, 1, 1), (0, 2, 1), (1, 1, 0), (1, 2, 0)]


def test_density_matches_numpy(spark):
    v = np.random.default_rng(3).normal(size=300)
    rows = dist.density_curve(spark.createDataFrame([(float(x), 1.0) for x in v], "v double, same double"), ["v", "same"]).orderBy("point").collect()
    x, h = np.linspace(v.min(), v.max(), 200), v.std(ddof=1) * len(v) ** -0.2
    expected = np.exp(-0.5 * ((x[:, None] - v) / h) ** 2).sum(1) / (len(v) * h * np.sqrt(2 * np.pi))
    assert np.allclose([r.density for r in rows], expected)


def test_tenths_of_a_ranking(spark):
    rows = [(f"{i:02d}", float(-i), i % 2, int(i < 6)) for i in range(23)]
    got = metrics.uplift_by_tenth(spark.createDataFrame(rows, "client_id string, score double, t int, y int")).orderBy("decile").collect()
    assert [r.clients for r in got] == [23 * d // 10 - 23 * (d - 1) // 10 for d in range(1, 11)]
    assert got[0].uplift == 0.0 and sum(r.treated_count for r in got) == 11


def test_drift_flips_with_the_splits(spark):
    df = spark.createDataFrame([("train", 1.0), ("train", 3.0), ("test", 4.0), ("test", 8.0)], "s string, v double")
    row = ex.split_drift(df, ["v"], "s").first()
    assert (row.train_mean, row.test_mean, row.drifted) == (2.0, 6.0, 1) and row.smd < 0


def test_backfill_replaces_and_agrees_with_the_store(spark, sf0001, scratch):
    T = fe.campaign_instant_of(spark, sf0001)
    for _ in range(2):
        got = fe.feature_store_backfill(spark, sf0001, [T, dt.datetime(2023, 5, 1)], f"{scratch}/stores")
    same = got.where(F.col("campaign_date") == F.lit(str(T)).cast("timestamp_ntz")).drop("campaign_date")
    store = fe.build_feature_store(spark, sf0001)
    assert same.count() == store.count() and same.exceptAll(store).isEmpty()


def test_store_profile_is_sound(spark, sf0001):
    rows = sr.store_profile_by_split(spark, sf0001).collect()
    assert len(rows) == 104 and {r.missing_total for r in rows} == {0}


def test_stream_reads_a_folder_table(spark, sf0001, scratch):
    for table in ("members", "purchase_lines"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    assert st.purchase_totals_stream(spark, scratch).count() == fe.purchase_totals(spark, sf0001).count()
