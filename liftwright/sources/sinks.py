"""Writers for reports, scores and the feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv_report(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write a table as CSV with a header, replacing what is there.

    Reports are small by nature and become one file; pass ``single_file=False``
    for tables that grow with the data, such as scores for every client.
    """
    (df.coalesce(1) if single_file else df).write.mode("overwrite").option("header", True).csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a CSV report back, with a schema when given."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by=None) -> str:
    """Write Parquet, replacing what is there; optionally partitioned by columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Read Parquet back; ``columns`` restores a column order (partition columns come last)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
