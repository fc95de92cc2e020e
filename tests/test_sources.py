"""Readers and writers: declared schemas, missing-column errors, CSV null tokens, Parquet round trip."""

import csv
import datetime as dt

import pytest

from liftwright.sources import (
    MissingColumnError,
    members_scan,
    purchase_scan,
    read_csv_report,
    read_csv_table,
    write_csv_report,
    write_parquet,
    read_parquet,
)
from liftwright.sources.readers import CSV_NULL_TOKENS


def test_csv_table_with_null_tokens(spark, scratch):
    path = f"{scratch}/members.csv"
    # Made-up card holders; the dirty values imitate a raw export.
    with open(path, "w") as f:
        f.write("gender,client_id,age,first_issue_date,first_redeem_date\n")
        f.write("F,a1,30,2019-01-01 12:00:00,NA\n")
        f.write(",a2,null,unknown,2019-02-01\n")
        f.write("U,a3,abc,2019-13-01 00:00:00,\n")
    raw = read_csv_table(spark, path, "members")
    assert raw.columns == ["client_id", "first_issue_date", "first_redeem_date", "age", "gender"]
    texts = {r["client_id"]: r for r in raw.collect()}
    assert texts["a1"]["first_issue_date"] == "2019-01-01 12:00:00" and texts["a1"]["first_redeem_date"] is None
    assert texts["a2"]["first_issue_date"] == "unknown"
    rows = {r["client_id"]: r for r in members_scan(raw).collect()}
    assert rows["a1"]["first_issue_date"] == dt.datetime(2019, 1, 1, 12) and rows["a1"]["first_redeem_date"] is None
    assert rows["a2"]["gender"] is None and rows["a2"]["age"] is None and rows["a2"]["first_issue_date"] is None
    assert rows["a2"]["first_redeem_date"] == dt.datetime(2019, 2, 1)
    assert rows["a3"]["age"] is None and rows["a3"]["first_issue_date"] is None


def test_csv_fields_survive_whole(spark, scratch):
    # Made-up catalog rows whose texts hold everything that CSV treats specially.
    texts = ['a,b', 'say "hi"', "two\nlines", "two\r\nlines", "old\rbreak", " outer spaces ", "back\\slash", '"', "NA ", "nul", "#comment", "'", "é\t中"]
    path = f"{scratch}/catalog.csv"
    with open(path, "w", newline="") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(["ignored", "is_alcohol", "code", *[f"level_{i}" for i in (4, 3, 2, 1)], "segment_id", "brand_id", "vendor_id", "netto", "is_own_trademark"])
        for i, t in enumerate([*texts, *CSV_NULL_TOKENS]):
            out.writerow([t, "1.0", i, t, t, t, t, "12", t, t, "0.5", ""])
    rows = read_csv_table(spark, path, "product_catalog", {"product_id": "code"}).collect()
    got = {int(r.product_id): r for r in rows}
    assert len(got) == len(texts) + len(CSV_NULL_TOKENS)
    assert [got[i].level_1 for i in range(len(texts))] == texts == [got[i].brand_id for i in range(len(texts))]
    assert all(got[i].level_4 is None for i in range(len(texts), len(got)))
    assert {(r.segment_id, r.netto, r.is_alcohol, r.is_own_trademark) for r in rows} == {(12, 0.5, 1, None)}
    with pytest.raises(MissingColumnError, match="product_code"):
        read_csv_table(spark, path, "product_catalog", {"product_id": "product_code"})


def test_missing_columns_fail_clearly(spark):
    df = spark.createDataFrame([("a", "2019-01-01")], "client_id string, first_issue_date string")
    with pytest.raises(MissingColumnError, match="first_redeem_date"):
        members_scan(df)
    with pytest.raises(MissingColumnError, match="transaction_id"):
        purchase_scan(spark.createDataFrame([("a",)], "client_id string"))


def test_reports_and_parquet_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", 1, 0.1), ("b", None, None)], "k string, n int, x double")
    write_csv_report(df, f"{scratch}/report")
    back = read_csv_report(spark, f"{scratch}/report", "k string, n int, x double")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    write_parquet(df, f"{scratch}/pq", partition_by="k")
    write_parquet(df, f"{scratch}/pq", partition_by="k")
    again = read_parquet(spark, f"{scratch}/pq", ["k", "n", "x"])
    assert again.count() == 2 and again.columns == ["k", "n", "x"]
