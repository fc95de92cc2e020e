"""Experiment checks: arm sizes, conversion, the observed effect and covariate balance.

All of these are single aggregations over the experiment population, grouped
by arm; the number of arms is tiny, so every result is a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwright.functions import midnight_after, ntz_literal, parse_iso_timestamp, whole_days
from liftwright.operators.ranking import EXACT_PERCENTILE_IN_MEMORY_LIMIT, grouped_quantiles

BALANCE_FEATURES = ["age", "days_since_first_issue", "days_since_first_redeem", "has_redeem_history"]
# |SMD| above this marks a feature as imbalanced between arms.
SMD_LIMIT = 0.1


def experiment_frame(labels: DataFrame, members: DataFrame, client_col: str = "client_id") -> DataFrame:
    """Training labels left-joined to card holders, with tenure days dated from these rows only.

    The as-of instant is midnight after the latest issue time among the
    joined rows; with none, the day columns are null.
    """
    joined = labels.join(members, on=client_col, how="left").select(
        F.col(client_col), "treatment_flg", "target",
        parse_iso_timestamp("first_issue_date").alias("first_issue_date"),
        parse_iso_timestamp("first_redeem_date").alias("first_redeem_date"),
        "age", "gender")
    t_e = joined.agg(midnight_after(F.max("first_issue_date")).alias("t")).first()["t"]
    t = ntz_literal(t_e)
    return joined.select(
        "*",
        whole_days(t, "first_issue_date").alias("days_since_first_issue"),
        whole_days(t, "first_redeem_date").alias("days_since_first_redeem"),
        F.col("first_redeem_date").isNotNull().cast("int").alias("has_redeem_history"),
    )


def treatment_distribution(df: DataFrame, treatment_col: str = "treatment_flg",
                           out_col: str = "treatment") -> DataFrame:
    """``treatment, count, share`` per arm, a null arm kept, largest first."""
    counts = df.groupBy(F.col(treatment_col).alias(out_col)).agg(F.count(F.lit(1)).alias("count"))
    total = df.count()
    return (counts.select(out_col, "count", (F.col("count") / F.lit(float(total))).alias("share"))
            .orderBy(F.col("count").desc(), F.col(out_col).asc_nulls_last()))


def conversion_by_group(df: DataFrame, treatment_col: str = "treatment_flg", target_col: str = "target") -> DataFrame:
    """Per non-null arm: ``conversion_rate`` (mean target), ``count`` (non-null targets), ``positives``."""
    y = F.col(target_col)
    return (df.where(F.col(treatment_col).isNotNull()).groupBy(treatment_col).agg(
        F.avg(y).alias("conversion_rate"), F.count(y).alias("count"),
        F.coalesce(F.sum(y), F.lit(0)).cast("bigint").alias("positives"))
        .orderBy(treatment_col))


def observed_uplift(df: DataFrame, treatment_col: str = "treatment_flg", target_col: str = "target") -> DataFrame:
    """One row: treated mean target minus control mean target; null if an arm has no target."""
    t, y = F.col(treatment_col), F.col(target_col)
    return df.agg((F.avg(F.when(t == 1, y)) - F.avg(F.when(t == 0, y))).alias("observed_uplift"))


def _smd_expr(feature: str, treatment_col: str) -> Column:
    t = F.col(treatment_col)
    x = F.col(feature).cast("double")
    x = F.when(~F.isnan(x), x)
    x1, x0 = F.when(t == 1, x), F.when(t == 0, x)
    n1, n0 = F.count(x1), F.count(x0)
    pooled = F.sqrt((F.var_samp(x1) + F.var_samp(x0)) / 2)
    diff = F.avg(x1) - F.avg(x0)
    return (F.when((n1 == 0) | (n0 == 0), F.lit(None).cast("double"))
            .when(pooled.isNull() | (pooled == 0) | F.isnan(pooled), F.lit(0.0))
            .otherwise(F.try_divide(diff, pooled)))


def standardized_mean_diff(df: DataFrame, feature: str, treatment_col: str = "treatment_flg") -> DataFrame:
    """One row ``feature, smd``: (m1 - m0) / sqrt((s1^2 + s0^2) / 2).

    Null for an empty arm; 0 when the pooled deviation is 0 or undefined.
    """
    return df.agg(F.lit(feature).alias("feature"), _smd_expr(feature, treatment_col).alias("smd"))


def smd_report(df: DataFrame, features: Sequence[str] = BALANCE_FEATURES, treatment_col: str = "treatment_flg",
               flag: bool = False, limit: float = SMD_LIMIT) -> DataFrame:
    """``feature, smd, abs_smd`` for every feature in one aggregation, largest ``abs_smd`` first.

    With ``flag``, an ``imbalanced`` column marks ``abs_smd > limit``.
    """
    rows = [F.struct(F.lit(f).alias("feature"), _smd_expr(f, treatment_col).alias("smd")) for f in features]
    long = df.agg(F.array(*rows).alias("_s")).select(F.inline("_s"))
    out = long.select("feature", "smd", F.abs("smd").alias("abs_smd"))
    if flag:
        out = out.withColumn("imbalanced", F.coalesce((F.col("abs_smd") > limit), F.lit(False)).cast("int"))
    return out.orderBy(F.col("abs_smd").desc_nulls_last(), "feature")


def split_drift(df: DataFrame, features: Sequence[str], split_col: str, limit: float = SMD_LIMIT) -> DataFrame:
    """Mean of every feature in the train and test splits and their standardised difference, flagged beyond ``limit``."""
    side = F.when(F.col(split_col) == "train", 1).when(F.col(split_col) == "test", 0)
    rows = df.withColumn("_side", side)
    mean = lambda f, s: F.avg(F.when(F.col("_side") == s, F.col(f).cast("double")))
    found = [F.struct(F.lit(f).alias("feature"), mean(f, 1).alias("train_mean"), mean(f, 0).alias("test_mean"),
                      _smd_expr(f, "_side").alias("smd")) for f in features]
    long = rows.agg(F.array(*found).alias("_s")).select(F.inline("_s")).withColumn("abs_smd", F.abs("smd"))
    return long.withColumn("drifted", F.coalesce((F.col("abs_smd") > limit).cast("int"), F.lit(0)))


def category_by_treatment(df: DataFrame, category_col: str, treatment_col: str = "treatment_flg") -> DataFrame:
    """Rows per (arm, category) with both non-null; text compares exactly."""
    return (df.where(F.col(treatment_col).isNotNull() & F.col(category_col).isNotNull())
            .groupBy(treatment_col, category_col).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(treatment_col, category_col))


def grouped_summary(df: DataFrame, value_col: str, group_col: str = "treatment_flg",
                    tie_break: Sequence[str] = ("client_id",),
                    in_memory_limit: int = EXACT_PERCENTILE_IN_MEMORY_LIMIT) -> DataFrame:
    """Per non-null group: count, mean, std, min, exact quartiles, max of ``value_col``.

    A group with no value has count 0 and null statistics.
    """
    v = F.col(value_col).cast("double")
    v = F.when(~F.isnan(v), v)
    base = df.where(F.col(group_col).isNotNull())
    moments = base.groupBy(group_col).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    quarts = grouped_quantiles(base, [group_col], value_col, [0.25, 0.5, 0.75], tie_break=list(tie_break),
                               in_memory_limit=in_memory_limit, names=["p25", "p50", "p75"])
    return (moments.join(quarts, on=group_col, how="left")
            .select(group_col, "count", "mean", "std", "min", "p25", "p50", "p75", "max")
            .orderBy(group_col))


def experiment_summary(df: DataFrame, treatment_col: str = "treatment_flg", target_col: str = "target") -> DataFrame:
    """Per non-null arm: ``clients, share, conversion_rate, positives``; share counts null-arm rows in the total."""
    total = df.count()
    y = F.col(target_col)
    return (df.where(F.col(treatment_col).isNotNull()).groupBy(treatment_col).agg(
        F.count(F.lit(1)).alias("clients"),
        (F.count(F.lit(1)) / F.lit(float(total))).alias("share"),
        F.avg(y).alias("conversion_rate"),
        F.coalesce(F.sum(y), F.lit(0)).cast("bigint").alias("positives"))
        .orderBy(treatment_col))
