"""Reports over the finished feature store: quality, distributions, segments and balance."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwright.operators import distributions as dist
from liftwright.operators import experiment as ex
from liftwright.operators import profiling as pr
from liftwright.operators.features import SEGMENT_COLUMNS
from liftwright.operators.store import SPLIT_COL, numeric_columns, split_filter
from liftwright.plans.features import build_feature_store, feature_store, client_features as client_features_job
from liftwright.session import ensure_checkpoint_dir
from liftwright.sources import write_csv_report

KEY_FEATURES = ["total_spent", "transaction_cnt", "unique_product_cnt", "days_since_last_purchase",
                "spent_last_30d", "spent_last_90d"]
SAMPLE_COLUMNS = ["client_id", "dataset_split", "treatment_flg", "target", "total_spent", "transaction_cnt",
                  "unique_product_cnt", "days_since_last_purchase", "spent_last_7d", "spent_last_30d",
                  "spent_last_90d", "high_value_user", "inactive_user", "frequent_user", "diverse_user"]
# Summary quantiles from percentile_approx with this accuracy (rank error about 1 / accuracy).
APPROX_ACCURACY = 10_000


def _sample(store: DataFrame) -> DataFrame:
    order = [F.when(F.col("dataset_split") == "train", 0).otherwise(1), F.col("client_id").asc(),
             *[F.col(c).asc() for c in ("treatment_flg", "target") if c in store.columns]]
    return pr.feature_sample(store, SAMPLE_COLUMNS, order, 50)


def _on(report: Callable[..., DataFrame], columns: Sequence[str], *more: str) -> Callable[[DataFrame], DataFrame]:
    """The report over those of the columns that a store has."""
    return lambda store: report(store, [c for c in columns if c in store.columns], *more)


# Reports on a finished store, by name. Listed columns that a store lacks are left out.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "feature_missing_report": pr.missing_report,
    "constant_features": pr.constant_features,
    "feature_sample": _sample,
    "summary_stats": _on(pr.summary_stats, KEY_FEATURES),
    "feature_histogram": _on(dist.histogram, KEY_FEATURES),
    "feature_density": _on(dist.density_curve, KEY_FEATURES),
    "feature_box_stats": lambda store: _on(dist.box_stats, KEY_FEATURES, "treatment_flg")(split_filter(store, "train")),
    "segment_counts": _on(dist.segment_counts, SEGMENT_COLUMNS),
    "feature_correlation": _on(pr.correlation_matrix, KEY_FEATURES + SEGMENT_COLUMNS),
}


def store_profile(store: DataFrame) -> DataFrame:
    """One row per column: share of missing values, whether it is constant, and summary figures of numbers."""
    constant = pr.constant_features(store).select(F.col("constant_features").alias("feature"), F.lit(1).alias("is_constant"))
    figures = pr.summary_stats(store, numeric_columns(store))
    profile = pr.missing_report(store).join(constant, "feature", "left").join(figures, "feature", "left")
    return profile.select("feature", "missing_ratio", "missing_pct", F.coalesce("is_constant", F.lit(0)).alias("is_constant"), *pr.SUMMARY_COLUMNS)


def feature_store_report(spark: SparkSession, store_path: str, report_dir: str) -> DataFrame:
    """Write all `REPORTS` on the store at ``store_path`` as CSV to ``report_dir/<name>`` and return its `store_profile`.

    Only the written store is read, not the raw tables. Reports of an earlier run are replaced.
    """
    store = spark.read.parquet(store_path)
    for name, report in REPORTS.items():
        write_csv_report(report(store), f"{report_dir.rstrip('/')}/{name}")
    return store_profile(store)


def _store(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named store columns (all, if none are named), built once for a report; no store is written."""
    ensure_checkpoint_dir(spark)
    store = build_feature_store(spark, data_dir)
    return (store.select(*columns) if columns else store).checkpoint()


def _train(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return split_filter(_store(spark, data_dir, *columns), "train")


def feature_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per column of the finished store."""
    return pr.missing_report(_store(spark, data_dir))


def constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric store columns holding at most one value, null counted as a value."""
    return pr.constant_features(_store(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments, extremes and exact quartiles of the key purchase features."""
    return pr.summary_stats(_store(spark, data_dir, *KEY_FEATURES), KEY_FEATURES)


def approx_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """As summary_stats, with quartiles from bounded summaries."""
    return pr.summary_stats(_store(spark, data_dir, *KEY_FEATURES), KEY_FEATURES, approx_accuracy=APPROX_ACCURACY)


def describe_client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description of every client attribute: moments for numbers, top value for text."""
    return pr.describe_all(client_features_job(spark, data_dir), tie_break=["client_id"])


def feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50 store rows: train before test, each by client id."""
    return _sample(_store(spark, data_dir, *SAMPLE_COLUMNS))


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram counts of the key purchase features on automatic bins."""
    return dist.histogram(_store(spark, data_dir, *KEY_FEATURES), KEY_FEATURES)


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures per arm of the key purchase features of the train split."""
    return dist.box_stats(_train(spark, data_dir), KEY_FEATURES, "treatment_flg")


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations of key purchase features and segment flags."""
    return pr.correlation_matrix(_store(spark, data_dir, *KEY_FEATURES, *SEGMENT_COLUMNS), KEY_FEATURES + SEGMENT_COLUMNS)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clients in and out of each purchase segment."""
    return dist.segment_counts(_store(spark, data_dir, *SEGMENT_COLUMNS), SEGMENT_COLUMNS)


def segment_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated and control conversion and their difference inside each segment."""
    return dist.segment_uplift(_train(spark, data_dir), SEGMENT_COLUMNS)


def store_smd_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMD of every numeric store column between the arms of the train split, flagged beyond 0.1."""
    train = _train(spark, data_dir)
    features = numeric_columns(train, exclude=("treatment_flg", "target"))
    return ex.smd_report(train, features, flag=True)


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed density curve of each key purchase feature over both splits."""
    return dist.density_curve(_store(spark, data_dir, *KEY_FEATURES), KEY_FEATURES)


def feature_drift_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised difference of every numeric store feature between the train and test splits."""
    store = _store(spark, data_dir)
    return ex.split_drift(store, numeric_columns(store, exclude=("treatment_flg", "target")), SPLIT_COL)


def store_profile_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, repeats, missing and filled shares of every column of the written store, per split.

    A split that lost a join shows as columns that hold nothing but fill values.
    """
    store = feature_store(spark, data_dir)
    parts = []
    for split in ("train", "test"):
        rows = split_filter(store, split)
        size = pr.table_overview(rows, split).where("rows > 0").select(F.col("table").alias(SPLIT_COL), "rows", "cols", "duplicates", "missing_total")
        shares = []
        for c in rows.columns:
            missing = pr.is_missing(rows, c)
            filled = missing | (F.col(c) == ("missing" if rows.schema[c].dataType.simpleString() == "string" else 0))
            shares.append(F.struct(F.lit(c).alias("feature"), F.avg(missing.cast("int")).alias("missing_ratio"),
                                   F.avg(filled.cast("int")).alias("filled_ratio")))
        columns = rows.agg(F.array(*shares).alias("_s")).select(F.lit(split).alias(SPLIT_COL), F.inline("_s"))
        parts.append(size.join(columns, SPLIT_COL).select(SPLIT_COL, "feature", "rows", "cols", "duplicates", "missing_total", "missing_ratio", "filled_ratio"))
    return parts[0].union(parts[1])
