"""Table profiles and data-quality reports.

Every report is one wide aggregate over the table, reshaped into long form
with ``inline``; no job runs per column. Only nulls count as missing: empty or
junk text is a value. NaN in a floating column is missing too.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from liftwright.functions import round_half_even
from liftwright.operators.ranking import approx_quantiles, EXACT_PERCENTILE_IN_MEMORY_LIMIT, exact_quantiles


def is_missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN for a floating column."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _missing_cells(df: DataFrame) -> Column:
    total = F.lit(0)
    for c in df.columns:
        total = total + is_missing(df, c).cast("long")
    return total


def table_overview(df: DataFrame, name: str, duplicates_col: str = "duplicates") -> DataFrame:
    """One row: ``table, rows, cols, duplicates, missing_total``.

    Duplicates are rows minus distinct whole rows, a null equal to a null.
    Rows are told apart by two 64-bit hashes of all values and of where nulls are, so 32 bytes a row are
    shuffled, however wide the table; repeats are collapsed before that. Two different
    rows among a trillion share both hashes with a chance below 1 in 10^14.
    """
    cols = [F.col(c) for c in df.columns]
    gaps = [c.isNull() for c in cols]  # a null leaves a hash as it is, so its place is hashed too
    groups = df.select(F.xxhash64(*gaps, *cols).alias("_a"), F.xxhash64(F.lit(1), *reversed(cols), *gaps).alias("_b"), _missing_cells(df).alias("_missing"))
    groups = groups.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n"), F.max("_missing").alias("_missing"))
    return groups.agg(
        F.lit(name).alias("table"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(len(df.columns)).cast("bigint").alias("cols"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias(duplicates_col),
        F.coalesce(F.sum(F.col("_missing") * F.col("_n")), F.lit(0)).cast("bigint").alias("missing_total"),
    )


def table_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`table_overview` for each named table: ``table, rows, cols, missing_total, duplicate_rows``."""
    parts = [table_overview(df, name, "duplicate_rows").select("table", "rows", "cols", "missing_total",
                                                                 "duplicate_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column: ``table, column, dtype, missing, n_unique`` (exact, nulls excluded).

    Each column is grouped by its own values, so the scan reads that column
    only and no row is expanded once per column (several ``count(DISTINCT)``
    in one aggregation would do that); the null group gives the missing count.
    """
    parts = []
    for name, df in tables.items():
        for c in df.columns:
            values = df.groupBy(F.col(c).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
            gone = (F.col("_v").isNull() | F.isnan("_v")) if isinstance(
                df.schema[c].dataType, (DoubleType, FloatType)) else F.col("_v").isNull()
            parts.append(values.agg(
                F.lit(name).alias("table"), F.lit(c).alias("column"),
                F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
                F.coalesce(F.sum(F.when(gone, F.col("_n"))), F.lit(0)).cast("bigint").alias("missing"),
                F.count_if(~gone).cast("bigint").alias("n_unique")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_report(df: DataFrame) -> DataFrame:
    """``feature, missing_ratio, missing_pct`` per column, highest ratio first.

    ``missing_pct`` is the ratio times 100 rounded to 2 places, halves to even,
    on the double.
    """
    n = F.count(F.lit(1))
    stats = [F.struct(F.lit(c).alias("feature"),
                      F.try_divide(F.count_if(is_missing(df, c)).cast("double"), n.cast("double"))
                      .alias("missing_ratio"))
             for c in df.columns]
    long = df.agg(F.array(*stats).alias("_s")).select(F.inline("_s"))
    return (long.select("feature", "missing_ratio",
                        round_half_even(F.col("missing_ratio") * 100, 2).alias("missing_pct"))
            .orderBy(F.col("missing_ratio").desc_nulls_last(), "feature"))


def constant_features(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Numeric columns with at most one distinct value, a null counting as a value."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    if not cols:
        return df.sparkSession.createDataFrame([], "constant_features string")
    checks = []
    for c in cols:
        v = F.when(~is_missing(df, c), F.col(c))
        constant = (F.count(v) == 0) | ((F.count(v) == F.count(F.lit(1))) & (F.min(v) == F.max(v)))
        checks.append(F.struct(F.lit(c).alias("constant_features"), constant.alias("_is")))
    return (df.agg(F.array(*checks).alias("_s")).select(F.inline("_s"))
            .where("_is").select("constant_features"))


SUMMARY_COLUMNS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def summary_stats(df: DataFrame, columns: Sequence[str], feature_col: str = "feature",
                  tie_break: Sequence[str] = (), in_memory_limit: int = EXACT_PERCENTILE_IN_MEMORY_LIMIT,
                  approx_accuracy: int | None = None) -> DataFrame:
    """Per column over non-null values: count, mean, sample std, min, quartiles, max.

    Quartiles are exact (linear interpolation at ``q * (n - 1)``) unless
    ``approx_accuracy`` is given, in which case they come from bounded summaries of
    that accuracy.
    """
    spark = df.sparkSession
    moments = []
    for c in columns:
        v = F.when(~is_missing(df, c), F.col(c).cast("double"))
        moments.append(F.struct(
            F.lit(c).alias(feature_col), F.count(v).cast("bigint").alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")))
    stats = df.agg(F.array(*moments).alias("_s")).select(F.inline("_s"))
    quartiles = [0.25, 0.5, 0.75]
    qs = (approx_quantiles(df, columns, quartiles, approx_accuracy) if approx_accuracy
          else exact_quantiles(df, columns, quartiles, in_memory_limit=in_memory_limit))
    quart = spark.createDataFrame([(c, *qs[c]) for c in columns],
                                  f"{feature_col} string, p25 double, p50 double, p75 double")
    return stats.join(F.broadcast(quart), on=feature_col).select(feature_col, *SUMMARY_COLUMNS)


def describe_all(df: DataFrame, tie_break: Sequence[str] = (), feature_col: str = "feature") -> DataFrame:
    """Describe every column: moments and quartiles for numbers; unique, top, freq for text.

    Top is the most frequent value, ties to the smallest. Values are counted
    per (column, value) and the best count is joined back, so no single task
    ever holds every distinct value of a column.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    parts = []
    if numeric:
        parts.append(summary_stats(df, numeric, feature_col, tie_break=tie_break)
                     .select(feature_col, "count", F.lit(None).cast("bigint").alias("unique"),
                             F.lit(None).cast("string").alias("top"), F.lit(None).cast("bigint").alias("freq"),
                             "mean", "std", "min", "p25", "p50", "p75", "max"))
    if text:
        parts.append(_describe_text(df, text, feature_col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = {c: i for i, c in enumerate(df.columns)}
    ordering = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return out.orderBy(ordering[F.col(feature_col)])


def _describe_text(df: DataFrame, text: Sequence[str], feature_col: str) -> DataFrame:
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(feature_col), F.col(c).alias("_v")) for c in text]))).where(F.col("_v").isNotNull())
    counts = long.groupBy(feature_col, "_v").agg(F.count(F.lit(1)).alias("_n"))
    per_feature = counts.groupBy(feature_col).agg(
        F.sum("_n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.max("_n").cast("bigint").alias("freq"),
    )
    # The top value is the smallest among those with the highest count.
    top = (counts.join(F.broadcast(per_feature.select(feature_col, "freq")), on=feature_col)
           .where(F.col("_n") == F.col("freq"))
           .groupBy(feature_col).agg(F.min("_v").alias("top")))
    skeleton = df.sparkSession.createDataFrame([(c,) for c in text], f"{feature_col} string")
    out = (skeleton.join(per_feature, on=feature_col, how="left")
           .join(top, on=feature_col, how="left"))
    return out.select(
        feature_col, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"), "top", "freq",
        *[F.lit(None).cast("double").alias(c) for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]])


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows, long form.

    Null with fewer than two rows or a zero variance. The matrix is exactly
    symmetric, and a defined diagonal entry is exactly 1. Each task adds up its
    rows as matrix products, missing values masked, and sends one row for each pair, so
    the plan does not grow with the number of columns.
    """
    columns = list(columns)
    k = len(columns)
    clean = [F.when(~is_missing(df, c), F.col(c).cast("double")) for c in columns]
    # Sums are taken around each column's mean, which keeps their digits; a constant column is taken from its value, which leaves zeros.
    centre = df.agg(F.array(*[F.when(F.min(v) == F.max(v), F.min(v)).otherwise(F.avg(v)) for v in clean]).alias("c")).first()["c"]
    centre = np.array([c or 0.0 for c in centre])

    def run(batches):
        sums = np.zeros((6, k, k))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, k) - centre
            seen = ~np.isnan(x)
            x, seen = np.where(seen, x, 0.0), seen.astype(float)
            sums += [seen.T @ seen, x.T @ seen, seen.T @ x, (x * x).T @ seen, seen.T @ (x * x), x.T @ x]
        a, b = np.indices((k, k)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a, b, *sums.reshape(6, -1))], ["a", "b", *names])

    names = ["n", "x", "y", "xx", "yy", "xy"]
    parts = df.select(F.array(*clean).alias("v")).mapInArrow(run, "a bigint, b bigint, " + ", ".join(f"{c} double" for c in names))
    total = parts.where("a <= b").groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in names])
    spread = lambda c: F.col(c * 2) - F.try_divide(F.col(c) * F.col(c), "n")
    varies = lambda c: spread(c) > F.col(c * 2) * 1e-13  # less is rounding
    shared = F.col("xy") - F.try_divide(F.col("x") * F.col("y"), "n")
    r = F.least(F.greatest(F.try_divide(shared, F.sqrt(spread("x")) * F.sqrt(spread("y"))), F.lit(-1.0)), F.lit(1.0))
    r = F.when((F.col("n") >= 2) & varies("x") & varies("y"), F.when(F.col("a") == F.col("b"), 1.0).otherwise(r))
    label = F.array(*[F.lit(c) for c in columns])
    upper = total.select("a", "b", r.alias("corr"))
    both = upper.select(F.inline(F.array(F.struct("a", "b", "corr"), F.when(F.col("a") != F.col("b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "corr")))))
    return both.where("a is not null").select(label[F.col("a")].alias("feature_a"), label[F.col("b")].alias("feature_b"), "corr")


def feature_sample(df: DataFrame, wanted: Sequence[str], order: Sequence[Column], n: int = 50) -> DataFrame:
    """The first ``n`` rows in ``order`` of whichever ``wanted`` columns exist (a top-n report)."""
    keep = [c for c in wanted if c in df.columns]
    return df.orderBy(*order).limit(n).select(*keep)
