"""Stores built from CSV files and as of several dates, on the odd tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from liftwright.operators import features as fe
from liftwright.operators import ledger
from liftwright.plans import features as pf
from liftwright.plans import streaming as st
from liftwright.sources import SCHEMAS, MissingColumnError, read_table
from oracle import rows_of

DATES = [dt.datetime(2023, 6, 1), dt.datetime(2023, 5, 1), dt.datetime(2023, 6, 15, 7, 30)]


@pytest.fixture(scope="module")
def tables(spark, odd):
    return {n: read_table(spark, odd, n) for n in SCHEMAS}


def test_each_date_matches_a_store_of_its_own(spark, odd, tables):
    stores = pf.stores_as_of(tables, DATES)
    for T, store in zip(sorted(DATES), stores, strict=True):
        assert "purchase_lines" not in store._jdf.queryExecution().executedPlan().toString()  # the log was read before, once
        assert rows_of(store.drop("campaign_date")) == rows_of(pf.build_feature_store(spark, odd, T))


def test_clients_spread_over_tasks_have_the_same_features(spark, odd, tables, scratch, monkeypatch):
    members, T = tables["members"], fe.campaign_instant(tables["members"])

    def results(run):
        st.stream_purchase_features(spark, f"{odd}/{st.PURCHASE_FILES}", members, f"{run}/o", f"{run}/c").awaitTermination()
        streamed = st.purchase_features_snapshot(spark, f"{run}/o", members, tables["product_catalog"])
        return [rows_of(df) for df in (fe.purchase_features(tables["purchase_lines"], tables["product_catalog"], T), streamed, *pf.stores_as_of(tables, DATES))]

    together = results(f"{scratch}/together")
    monkeypatch.setattr(ledger, "CLIENT_LINES", 30)
    monkeypatch.setattr(ledger, "TASK_LINES", 50)
    largest = tables["purchase_lines"].where("client_id is not null").groupBy("client_id").count().agg(F.max("count")).first()[0]
    assert largest > 30 and results(f"{scratch}/spread") == together


def test_a_date_without_history_is_an_error(tables):
    with pytest.raises(ValueError, match="2001-01-01"):
        pf.stores_as_of(tables, [DATES[0], dt.datetime(2001, 1, 1)])


def test_backfill_replaces_what_is_there(spark, odd, scratch):
    for dates in (DATES, DATES[:1]):
        store = pf.feature_store_backfill(spark, odd, dates, f"{scratch}/stores")
        assert {r[0] for r in store.select("campaign_date").distinct().collect()} == set(dates)
        assert store.count() == len(dates) * pf.population_union_job(spark, odd).count()


def test_store_from_csv_keeps_the_callers_names(spark, odd, tables, scratch):
    names = {"client_id": "card", "purchase_sum": "receipt total", "age": "rows", "transaction_datetime": "when"}
    for n, table in tables.items():
        text = table.select(*[F.col(c).cast("string").alias(names.get(c, c)) for c in reversed(table.columns)])
        text.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch}/{n}")
    paths = {n: f"{scratch}/{n}" for n in tables}
    for _ in range(2):  # a rerun replaces the store
        store = pf.feature_store_from_csv(spark, paths, f"{scratch}/store", names)
    assert store.columns == [names.get(c, c) for c in pf.FEATURE_STORE_COLUMNS]
    # Empty text reads as missing from CSV, so it is made missing before the same job runs on the tables.
    blank = {n: t.select(*[F.nullif(c, F.lit("")).alias(c) if k == "string" else c for c, k in t.dtypes]) for n, t in tables.items()}
    assert rows_of(store) == rows_of(pf.assemble_store(blank))
    with pytest.raises(ValueError, match="twice"):
        pf.feature_store_from_csv(spark, paths, f"{scratch}/store", {**names, "age": "gender"})
    with pytest.raises(MissingColumnError, match="shop"):
        pf.feature_store_from_csv(spark, paths, f"{scratch}/store", {**names, "store_id": "shop"})
