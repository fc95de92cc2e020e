"""The numbers behind distribution charts: histograms, densities, box plots, intervals.

Values are reshaped to long form ``(feature, group, value)`` once and every
statistic is an aggregation over it. Per-feature parameters (bin edges,
bandwidths, grids) form a small table of one row per feature and group,
which is broadcast into the per-value work.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwright.operators.ranking import EXACT_PERCENTILE_IN_MEMORY_LIMIT, grouped_quantiles

DENSITY_POINTS = 200
SQRT_2PI = math.sqrt(2 * math.pi)


def long_values(df: DataFrame, features: Sequence[str], group_col: str | None = None,
                keep: Sequence[str] = ()) -> DataFrame:
    """``(feature, [group], value, *keep)`` for every non-null, non-NaN value."""
    structs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    cols = [F.inline(F.array(*structs))]
    if group_col:
        cols.insert(0, F.col(group_col))
    out = df.select(*cols, *keep).where(F.col("value").isNotNull() & ~F.isnan("value"))
    if group_col:
        out = out.where(F.col(group_col).isNotNull())
    return out


def _auto_bins(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """The number of equal-width bins of the 'auto' rule: the finer of Sturges and Freedman-Diaconis."""
    r = hi - lo
    if r == 0:
        return 1
    sturges = r / (math.log2(n) + 1.0)
    fd = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    width = min(fd, sturges) if fd > 0 else sturges
    return max(1, int(math.ceil(r / width)))


def _edge(i):
    """Edge ``i`` of the bins: ``lo + i * (hi - lo) / bins``."""
    return F.col("lo") + i.cast("double") * (F.col("hi") - F.col("lo")) / F.col("bins")


def histogram(df: DataFrame, features: Sequence[str], group_col: str | None = None,
              bins: int | None = None, tie_break: Sequence[str] = ("client_id",),
              in_memory_limit: int = EXACT_PERCENTILE_IN_MEMORY_LIMIT) -> DataFrame:
    """Equal-width bin counts per feature (and group) on edges shared by all groups.

    With ``bins=None`` the count of bins follows the 'auto' rule from the
    value count, range and exact interquartile range. A value on an inner edge
    falls in the bin starting there; the maximum falls in the last bin. A
    constant feature gets one bin ``[v - 0.5, v + 0.5]``. Empty bins are
    included, numbered from 1.
    """
    spark = df.sparkSession
    keep = [t for t in tie_break if t in df.columns]
    long = long_values(df, features, group_col, keep)
    stats = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"),
                                        F.max("value").alias("hi"))
    quart = grouped_quantiles(long, ["feature"], "value", [0.25, 0.75], tie_break=keep,
                              in_memory_limit=in_memory_limit, names=["q1", "q3"])
    params = []
    for r in stats.join(quart, on="feature", how="left").collect():
        if r["hi"] == r["lo"]:
            params.append((r["feature"], r["lo"] - 0.5, r["lo"] + 0.5, 1))
        else:
            params.append((r["feature"], r["lo"], r["hi"],
                           bins or _auto_bins(r["n"], r["lo"], r["hi"], r["q1"], r["q3"])))
    if not params:
        return long.select("feature", *([group_col] if group_col else []), *[F.lit(None).cast(t).alias(n) for n, t in (
            ("bin", "int"), ("bin_start", "double"), ("bin_end", "double"), ("count", "bigint"))]).limit(0)
    ptab = F.broadcast(spark.createDataFrame(params, "feature string, lo double, hi double, bins int"))
    # The bin from the scaled position, then corrected against the exact edges.
    raw = F.floor((F.col("value") - F.col("lo")) * F.col("bins") / (F.col("hi") - F.col("lo"))).cast("int")
    i = F.col("_i")
    binned = (long.join(ptab, on="feature")
              .withColumn("_i", F.least(F.greatest(raw, F.lit(0)), F.col("bins") - 1))
              .withColumn("_i", F.when(F.col("value") < _edge(i), i - 1)
                          .when((F.col("value") >= _edge(i + 1)) & (i != F.col("bins") - 1), i + 1)
                          .otherwise(i)))
    keys = ["feature"] + ([group_col] if group_col else [])
    counts = binned.groupBy(*keys, (i + 1).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    # Every group gets every feature's bins, also where it has no value.
    present = ptab
    if group_col:
        bounds = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(p, ("feature", "lo", "hi", "bins"))]) for p in params])
        present = df.where(F.col(group_col).isNotNull()).select(group_col).distinct().select(group_col, F.inline(bounds))
    grid = present.select(
        *keys, "lo", "hi", "bins", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    full = grid.join(counts, on=[*keys, "bin"], how="left")
    b = F.col("bin")
    return full.select(
        *keys, b.cast("int").alias("bin"),
        _edge(b - 1).alias("bin_start"),
        F.when(b == F.col("bins"), F.col("hi")).otherwise(_edge(b)).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    ).orderBy(*keys, "bin")


def kernel_density(df: DataFrame, features: Sequence[str], group_col: str,
                   points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian density per feature and group on a shared grid of ``points`` points.

    The grid runs from the feature's minimum to maximum over all groups. The
    bandwidth of a group is Scott's rule ``s * n^(-1/5)`` with ``s`` the sample
    deviation; groups with fewer than two values or no spread are skipped.
    Values are first counted per distinct value, then each distinct value
    spreads its weight over the grid points by an ``explode`` and a sum.
    """
    long = long_values(df, features, group_col)
    per_group = long.groupBy("feature", group_col).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"))
    span = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    params = (per_group.join(span, on="feature")
              .where((F.col("n") >= 2) & (F.col("s") > 0))
              .select("feature", group_col, "n", "lo", "hi",
                      (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h")))
    distinct = long.groupBy("feature", group_col, "value").agg(F.count(F.lit(1)).alias("w"))
    step = (F.col("hi") - F.col("lo")) / F.lit(max(points - 1, 1))
    point = F.col("point")
    spread = (distinct.join(F.broadcast(params), on=["feature", group_col])
              .select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
              .withColumn("x", F.when(point == points, F.col("hi"))
                          .otherwise(F.col("lo") + (point - 1).cast("double") * step)))
    z = (F.col("x") - F.col("value")) / F.col("h")
    dens = spread.groupBy("feature", group_col, "point", "x", "n", "h").agg(
        F.sum(F.col("w") * F.exp(F.lit(-0.5) * z * z)).alias("_s"))
    return (dens.select("feature", group_col, point.cast("int").alias("point"), "x",
                        (F.col("_s") / (F.col("n") * F.col("h") * F.lit(SQRT_2PI))).alias("density"))
            .orderBy("feature", group_col, "point"))


def density_curve(df: DataFrame, features: Sequence[str], points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian density per feature over all rows, at ``points`` points from its smallest to its largest value.

    The bandwidth is ``s * n^(-1/5)``. Every task adds its values into one
    vector of points, so only those vectors are shuffled. Features with fewer
    than two values or no spread give no rows.
    """
    long = long_values(df, features)
    stats = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
                                        F.min("value").alias("lo"), F.max("value").alias("hi"))
    curves = {r.feature: (r.n, r.s * r.n ** -0.2, np.linspace(r.lo, r.hi, points))
              for r in stats.where("n >= 2 AND s > 0").collect()}

    def run(batches):
        sums = {f: np.zeros(points) for f in curves}
        for batch in batches:
            for feature, values in batch.groupby("feature")["value"]:
                if feature in curves:
                    n, h, x = curves[feature]
                    for part in np.array_split(values.to_numpy(), len(values) // 5000 + 1):
                        sums[feature] += np.exp(-0.5 * ((x - part[:, None]) / h) ** 2).sum(0) / (n * h * SQRT_2PI)
        for feature, density in sums.items():
            yield pd.DataFrame({"feature": feature, "point": np.arange(1, points + 1, dtype=np.int32),
                                "x": curves[feature][2], "density": density})

    parts = long.mapInPandas(run, "feature string, point int, x double, density double")
    return parts.groupBy("feature", "point").agg(F.max("x").alias("x"), F.sum("density").alias("density"))


def box_stats(df: DataFrame, features: Sequence[str], group_col: str,
              tie_break: Sequence[str] = ("client_id",),
              in_memory_limit: int = EXACT_PERCENTILE_IN_MEMORY_LIMIT) -> DataFrame:
    """Per feature and group: exact quartiles, whiskers within 1.5 IQR, outlier count."""
    keep = [t for t in tie_break if t in df.columns]
    long = long_values(df, features, group_col, keep)
    keys = ["feature", group_col]
    quart = grouped_quantiles(long, keys, "value", [0.25, 0.5, 0.75], tie_break=keep,
                              in_memory_limit=in_memory_limit, names=["q1", "median", "q3"])
    fences = quart.select(*keys, "q1", "median", "q3",
                          (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    v = F.col("value")
    stats = long.join(F.broadcast(fences), on=keys).groupBy(*keys).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"))
    outliers = long.join(F.broadcast(stats.select(*keys, "lower_whisker", "upper_whisker")), on=keys).groupBy(
        *keys).agg(F.count_if((v < F.col("lower_whisker")) | (v > F.col("upper_whisker"))).alias("outlier_count"))
    return (stats.join(outliers, on=keys)
            .select(*keys, "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    F.col("outlier_count").cast("bigint"))
            .orderBy(*keys))


def conversion_interval(df: DataFrame, treatment_col: str = "treatment_flg", target_col: str = "target",
                        z: float = 1.96) -> DataFrame:
    """Mean target per arm with the normal interval ``mean -/+ z * s / sqrt(n)``; null bounds when n < 2."""
    y = F.col(target_col).cast("double")
    agg = df.where(F.col(treatment_col).isNotNull()).groupBy(treatment_col).agg(
        F.count(y).alias("n"), F.avg(y).alias("mean"), F.stddev_samp(y).alias("_s"))
    half = F.when(F.col("n") >= 2, F.lit(z) * F.col("_s") / F.sqrt(F.col("n").cast("double")))
    return agg.select(treatment_col, "n", "mean", (F.col("mean") - half).alias("lower"),
                      (F.col("mean") + half).alias("upper")).orderBy(treatment_col)


def segment_counts(df: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Rows per segment flag and value."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).cast("int").alias("value"))
                                        for s in segments])))
    return long.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("count")).orderBy("segment", "value")


def segment_uplift(df: DataFrame, segments: Sequence[str], treatment_col: str = "treatment_flg",
                   target_col: str = "target") -> DataFrame:
    """Per segment flag and value: treated and control counts and rates, and their difference."""
    long = df.select(F.col(treatment_col).alias("_t"), F.col(target_col).alias("_y"),
                     F.inline(F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).cast("int").alias("value"))
                                        for s in segments])))
    t, y = F.col("_t"), F.col("_y")
    agg = long.groupBy("segment", "value").agg(
        F.count_if(t == 1).alias("treated_count"), F.count_if(t == 0).alias("control_count"),
        F.avg(F.when(t == 1, y)).alias("treated_rate"), F.avg(F.when(t == 0, y)).alias("control_rate"))
    return (agg.select("segment", "value", "treated_count", "control_count", "treated_rate", "control_rate",
                       (F.col("treated_rate") - F.col("control_rate")).alias("uplift"))
            .orderBy("segment", "value"))
