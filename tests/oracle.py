"""Run reference SQL in DuckDB over the raw tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("members", "product_catalog", "purchase_lines", "campaign_train", "campaign_test")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (dt.date, dt.datetime)) and isinstance(b, (dt.date, dt.datetime)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def compare(spark_df, expected: pd.DataFrame, keys=None, rel: float = 1e-9, abs_tol: float = 1e-9,
            ordered: bool = False) -> None:
    """Assert equal columns and equal rows (as multisets, or in order), with numeric tolerance."""
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(expected.columns)
    got = got[cols]
    assert len(got) == len(expected), (len(got), len(expected))
    g_rows = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False)]
    e_rows = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)]
    if not ordered:
        key_idx = [cols.index(k) for k in (keys or cols)]

        def sort_key(r):
            return tuple((x is None, str(x)) for x in (r[i] for i in key_idx))
        g_rows.sort(key=sort_key)
        e_rows.sort(key=sort_key)
    for gr, er in zip(g_rows, e_rows):
        for c, a, b in zip(cols, gr, er):
            assert _close(a, b, rel, abs_tol), f"column {c}: spark={a!r} sql={b!r}\nrow spark={gr}\nrow sql={er}"


def rows_of(spark_df) -> list[tuple]:
    """All rows of a Spark result in a fixed order."""
    return sorted((tuple(r) for r in spark_df.collect()), key=repr)
