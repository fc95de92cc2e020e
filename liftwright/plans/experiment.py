"""Experiment analysis jobs: the training population joined to card holders, arm checks, balance."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwright.operators import distributions as dist
from liftwright.operators import experiment as ex
from liftwright.operators.profiling import correlation_matrix
from liftwright.session import new_run_dir
from liftwright.sources import read_table, write_csv_report

CORRELATION_FEATURES = ["age", "days_since_first_issue", "days_since_first_redeem", "has_redeem_history",
                        "target", "treatment_flg"]


def experiment_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels with card-holder attributes and tenure dated from the training clients."""
    return ex.experiment_frame(read_table(spark, data_dir, "campaign_train"), read_table(spark, data_dir, "members"))


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_train")


def treatment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and share of each arm of the training labels, a missing arm included."""
    return ex.treatment_distribution(_train(spark, data_dir))


def conversion_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate, labelled count and positives per arm."""
    return ex.conversion_by_group(_train(spark, data_dir))


def observed_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated conversion minus control conversion: the campaign's average effect."""
    return ex.observed_uplift(_train(spark, data_dir))


def standardized_mean_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised mean difference of age between the arms."""
    return ex.standardized_mean_diff(experiment_frame(spark, data_dir), "age")


def smd_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance check of the client features, largest absolute difference first."""
    return ex.smd_report(experiment_frame(spark, data_dir))


def gender_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training clients per arm and exact gender code."""
    return ex.category_by_treatment(experiment_frame(spark, data_dir), "gender")


def age_summary_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of stated age per arm, absurd ages included."""
    return ex.grouped_summary(experiment_frame(spark, data_dir), "age")


def experiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations of client features, arm and outcome."""
    return correlation_matrix(experiment_frame(spark, data_dir), CORRELATION_FEATURES)


def experiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram counts per arm of each balance feature on shared automatic bins."""
    return dist.histogram(experiment_frame(spark, data_dir), ex.BALANCE_FEATURES, "treatment_flg")


def experiment_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed density per arm of each balance feature on a shared grid."""
    return dist.kernel_density(experiment_frame(spark, data_dir), ex.BALANCE_FEATURES, "treatment_flg")


def experiment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures per arm of each balance feature."""
    return dist.box_stats(experiment_frame(spark, data_dir), ex.BALANCE_FEATURES, "treatment_flg")


def conversion_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per arm with a 95% normal interval."""
    return dist.conversion_interval(_train(spark, data_dir))


def experiment_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The experiment's balance reports, by report name."""
    frame = experiment_frame(spark, data_dir).checkpoint(eager=True)
    train = _train(spark, data_dir)
    return {
        "treatment_distribution": ex.treatment_distribution(train),
        "conversion_by_group": ex.conversion_by_group(train),
        "smd_report": ex.smd_report(frame),
        "age_summary_by_treatment": ex.grouped_summary(frame, "age"),
    }


def write_reports(reports: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each report as CSV with a header under ``out_dir/<name>``."""
    return {name: write_csv_report(df, os.path.join(out_dir, name) if "://" not in out_dir
                                   else f"{out_dir.rstrip('/')}/{name}")
            for name, df in reports.items()}


def experiment_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Size, share, conversion and positives per arm; the balance reports are written as CSV.

    Each goes to ``output/<report name>``, replacing what is there; without ``output`` a new run folder is used.
    """
    write_reports(experiment_reports(spark, data_dir), output or new_run_dir(spark, "experiment-reports"))
    return ex.experiment_summary(_train(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null ages and tenure days filled with medians learned from the training population."""
    from liftwright.operators.models import ExactMedianImputer
    frame = experiment_frame(spark, data_dir)
    cols = ["age", "days_since_first_issue", "days_since_first_redeem"]
    model = ExactMedianImputer(cols).fit(frame)
    return model.transform(frame).select("client_id", *[F.col(c).cast("double").alias(c) for c in cols])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null gender codes filled with the most frequent code of the training population."""
    from liftwright.operators.models import mode_value
    frame = experiment_frame(spark, data_dir)
    mode = mode_value(frame, "gender")
    return frame.select("client_id", F.coalesce(F.col("gender"), F.lit(mode)).alias("gender"))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test clients' gender as indicators over the codes seen in the training population."""
    from liftwright.operators.models import category_indicators, mode_value
    frame = experiment_frame(spark, data_dir)
    mode = mode_value(frame, "gender")
    train_codes = frame.select(F.coalesce(F.col("gender"), F.lit(mode)).alias("gender"))
    test = read_table(spark, data_dir, "campaign_test").join(
        read_table(spark, data_dir, "members").select("client_id", "gender"), on="client_id", how="left")
    test = test.select("client_id", F.coalesce(F.col("gender"), F.lit(mode)).alias("gender"))
    return category_indicators(train_codes, test, "gender", id_col="client_id")
