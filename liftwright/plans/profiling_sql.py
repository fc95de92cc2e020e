"""Reference SQL (DuckDB dialect) stating what the profiling jobs return."""

# Columns and SQL type names of the small raw tables, in table order.
MEMBERS_COLUMNS = {"client_id": "string", "first_issue_date": "string", "first_redeem_date": "string",
                   "age": "double", "gender": "string"}
PRODUCT_COLUMNS = {"product_id": "string", "level_1": "string", "level_2": "string", "level_3": "string",
                   "level_4": "string", "segment_id": "bigint", "brand_id": "string", "vendor_id": "string",
                   "netto": "double", "is_own_trademark": "int", "is_alcohol": "int"}
TRAIN_COLUMNS = {"client_id": "string", "treatment_flg": "int", "target": "int"}
TEST_COLUMNS = {"client_id": "string"}
PURCHASE_COLUMNS = ["client_id", "transaction_id", "transaction_datetime", "regular_points_received",
                    "express_points_received", "regular_points_spent", "express_points_spent", "purchase_sum",
                    "store_id", "product_id", "product_quantity", "trn_sum_from_iss", "trn_sum_from_red"]
SMALL = {"members": MEMBERS_COLUMNS, "product_catalog": PRODUCT_COLUMNS, "campaign_train": TRAIN_COLUMNS,
         "campaign_test": TEST_COLUMNS}


def _overview(table: str, columns, dup_name: str = "duplicates") -> str:
    missing = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in columns)
    return (f"SELECT '{table}' AS \"table\", count(*) AS rows, CAST({len(columns)} AS BIGINT) AS cols, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS {dup_name}, "
            f"CAST({missing} AS BIGINT) AS missing_total FROM {table}")


TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(_overview(t, list(c)) for t, c in SMALL.items())

TABLE_PROFILES_SQL = ("SELECT \"table\", rows, cols, missing_total, duplicate_rows FROM (\n"
                      + "\nUNION ALL\n".join(_overview(t, list(c), "duplicate_rows") for t, c in SMALL.items())
                      + "\n)")

PURCHASE_LOG_OVERVIEW_SQL = _overview("purchase_lines", PURCHASE_COLUMNS)

DATA_DICTIONARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", '{d}' AS dtype, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS missing, count(DISTINCT {c}) AS n_unique FROM {t}"
    for t, cols in SMALL.items() for c, d in cols.items())


def missing_report_sql(table: str, columns) -> str:
    """SQL for the missing-value report of one table."""
    parts = [f"SELECT '{c}' AS feature, CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) AS missing_ratio "
             f"FROM {table}" for c in columns]
    return ("SELECT feature, missing_ratio, round_even(missing_ratio * 100, 2) AS missing_pct FROM (\n"
            + "\nUNION ALL\n".join(parts) + "\n) ORDER BY missing_ratio DESC")
