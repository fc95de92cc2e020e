"""Readers for the raw tables, from Parquet or CSV, with declared schemas.

A table is read by column *name*: the file's columns are matched to the
declared schema, anything missing is a clear error, and extra columns are
dropped so later scans read only what is needed.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType, TimestampNTZType

from liftwright.functions import parse_iso_timestamp
from liftwright.sources.schemas import MEMBERS, PURCHASE_LINES, SCHEMAS

# A CSV field that is exactly one of these is missing: the texts that pandas reads as missing by default.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)


class MissingColumnError(KeyError):
    """A table lacks a column an operator needs."""


def require_columns(df: DataFrame, columns, table: str = "input") -> None:
    """Raise :class:`MissingColumnError` naming every absent column."""
    present = set(df.columns)
    absent = [c for c in columns if c not in present]
    if absent:
        raise MissingColumnError(f"{table} lacks column(s) {absent}; it has {sorted(present)}")


def conform(df: DataFrame, schema: StructType, table: str = "input") -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types."""
    require_columns(df, schema.fieldNames(), table)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table ``{data_dir}/{name}.parquet`` with its declared schema.

    The Parquet footer supplies the physical schema; the declared schema is
    then enforced by name, which fails clearly on a missing column.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, SCHEMAS[name], name)


def read_csv_table(spark: SparkSession, path: str, name: str, names: Mapping[str, str] | None = None, multiline: bool = True) -> DataFrame:
    """Read raw table ``name`` from CSV with a header, in its declared types and under its standard column names.

    ``names`` maps standard names to those in the file, for columns that go by
    another; the order of columns does not matter and other columns are ignored. Quoted fields are read whole, with commas,
    doubled quotes, line breaks and outer spaces (where lines end in CR LF, breaks inside fields become LF). Text that does not fit a number or timestamp column becomes null.
    With ``multiline`` off a file can be split between tasks, which a large log in few
    files needs; its fields must then hold no line breaks.
    """
    names = names or {}
    options = {"header": True, "quote": '"', "escape": '"', "multiLine": multiline, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    raw = spark.read.options(**options).csv(path)
    schema = SCHEMAS[name]
    require_columns(raw, [names.get(c, c) for c in schema.fieldNames()], f"{name} ({path})")
    cols = []
    for f in schema.fields:
        text = F.col("`" + names.get(f.name, f.name).replace("`", "``") + "`")
        text = F.when(~text.isin(*CSV_NULL_TOKENS), text)
        if isinstance(f.dataType, TimestampNTZType):
            text = parse_iso_timestamp(text)
        elif isinstance(f.dataType, IntegralType):  # whole numbers may be written as 1.0
            text = F.coalesce(text.try_cast(f.dataType), text.try_cast("double").try_cast(f.dataType))
        elif not isinstance(f.dataType, StringType):
            text = text.try_cast(f.dataType)
        cols.append(text.alias(f.name))
    return raw.select(*cols)


def members_scan(members: DataFrame) -> DataFrame:
    """Card holders with their two date texts parsed to ``TIMESTAMP_NTZ``.

    Bad date text becomes null, never an error; age and gender are unchanged.
    """
    df = conform(members, MEMBERS, "members")
    return df.select(
        "client_id",
        parse_iso_timestamp("first_issue_date").alias("first_issue_date"),
        parse_iso_timestamp("first_redeem_date").alias("first_redeem_date"),
        "age",
        "gender",
    )


def purchase_scan(purchases: DataFrame) -> DataFrame:
    """The purchase log by its thirteen named columns, in declared types."""
    return conform(purchases, PURCHASE_LINES, "purchase_lines")

