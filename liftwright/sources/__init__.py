"""Sources and sinks: declared-schema readers for the raw tables, CSV and Parquet writers."""

from liftwright.sources.readers import (
    MissingColumnError,
    conform,
    members_scan,
    purchase_scan,
    read_csv_table,
    read_table,
    require_columns,
)
from liftwright.sources.schemas import SCHEMAS, SMALL_TABLES
from liftwright.sources.sinks import read_csv_report, read_parquet, write_csv_report, write_parquet

__all__ = [
    "MissingColumnError",
    "SCHEMAS",
    "SMALL_TABLES",
    "conform",
    "members_scan",
    "purchase_scan",
    "read_csv_report",
    "read_csv_table",
    "read_parquet",
    "read_table",
    "require_columns",
    "write_csv_report",
    "write_parquet",
]
