"""Profiling jobs over the raw tables: overviews, the data dictionary, missing-value reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftwright.operators import profiling as pr
from liftwright.session import new_run_dir
from liftwright.sources import SMALL_TABLES, read_table, write_csv_report


def _small(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in SMALL_TABLES}


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per small raw table."""
    parts = [pr.table_overview(df, name) for name, df in _small(spark, data_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing count and exact distinct count of every column of the small tables."""
    return pr.data_dictionary(_small(spark, data_dir))


def raw_table_profiles(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Profiles of the four small tables; they and the data dictionary are written as CSV.

    They go to ``output/table_profiles`` and ``output/data_dictionary``, replacing what is there; without ``output`` a new run folder is used.
    """
    tables = _small(spark, data_dir)
    run = output or new_run_dir(spark, "table-profiles")
    profiles = pr.table_profiles(tables)
    write_csv_report(profiles, f"{run}/table_profiles")
    write_csv_report(pr.data_dictionary(tables), f"{run}/data_dictionary")
    return spark.read.schema("table string, rows bigint, cols bigint, missing_total bigint, duplicate_rows bigint") \
        .option("header", True).csv(f"{run}/table_profiles")


def members_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per card-holder column, highest first."""
    return pr.missing_report(read_table(spark, data_dir, "members"))


def product_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per catalog column, highest first."""
    return pr.missing_report(read_table(spark, data_dir, "product_catalog"))


def train_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per training-label column, highest first."""
    return pr.missing_report(read_table(spark, data_dir, "campaign_train"))


def purchase_log_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, duplicate lines and missing cells of the whole purchase log."""
    return pr.table_overview(read_table(spark, data_dir, "purchase_lines"), "purchase_lines")


def csv_report_sink(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the overview and the data dictionary of the small tables as CSV; return the overview as read back.

    They go to ``output/table_overview`` and ``output/data_dictionary``, replacing what is there; without ``output`` a new run folder is used.
    """
    run = output or new_run_dir(spark, "csv-reports")
    tables = _small(spark, data_dir)
    write_csv_report(table_overview(spark, data_dir), f"{run}/table_overview")
    write_csv_report(pr.data_dictionary(tables), f"{run}/data_dictionary")
    return spark.read.schema("table string, rows bigint, cols bigint, duplicates bigint, missing_total bigint") \
        .option("header", True).csv(f"{run}/table_overview")
