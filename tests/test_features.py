"""Hand-worked point-in-time features on three made-up card holders."""

import datetime as dt

import pytest

from liftwright.operators import features as fe
from liftwright.operators.store import assemble_feature_store, population_union
from liftwright.sources.schemas import CAMPAIGN_TEST, CAMPAIGN_TRAIN, MEMBERS, PRODUCT_CATALOG, PURCHASE_LINES

T = dt.datetime(2019, 3, 16)


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up card holders, catalog and receipts, built to hit each boundary.
    members = spark.createDataFrame([
        ("a", "2019-01-01 12:00:00", "2019-01-11 06:00:00", 30.0, "F"),
        ("b", "2019-03-15 21:00:00", "2019-03-16 01:00:00", None, None),
        ("c", "2019-03-01 00:00:00", None, 41.0, "M"),
    ], MEMBERS)
    products = spark.createDataFrame([
        ("p1", "A", None, None, None, None, None, None, None, 1, 0),
        ("p2", "B", None, None, None, None, None, None, None, 0, 1),
    ], PRODUCT_CATALOG)

    def line(client, trx, ts, store, product, qty, total):
        return (client, trx, ts, 1.0, None, -1.0, None, total, store, product, qty, total, None)

    purchases = spark.createDataFrame([
        line("a", "t1", dt.datetime(2019, 3, 8, 0, 0, 1), "s1", "p1", 2.0, 100.0),
        line("a", "t1", dt.datetime(2019, 3, 8, 0, 0, 1), "s1", "p2", 1.0, 100.0),
        line("a", "t2", dt.datetime(2019, 3, 8), "s2", "p1", 1.0, 50.0),
        line("a", "t3", dt.datetime(2019, 1, 15), "s1", "p9", None, 150.0),
        line("a", "t4", dt.datetime(2019, 3, 16), "s1", "p1", 1.0, 999.0),
        line("b", "t5", dt.datetime(2019, 3, 15, 22), "s1", "p9", 1.0, None),
        line(None, "t6", dt.datetime(2019, 3, 1), "s1", "p1", 1.0, 10.0),
        line("c", "t7", None, "s1", "p1", 1.0, 10.0),
    ], PURCHASE_LINES)
    train = spark.createDataFrame([("a", 1, 1), ("b", 0, 0)], CAMPAIGN_TRAIN)
    test = spark.createDataFrame([("c",), ("zz",)], CAMPAIGN_TEST)
    return members, products, purchases, train, test


def test_campaign_date(tables):
    assert fe.campaign_instant(tables[0]) == T


def test_campaign_date_fallback(spark):
    bad = spark.createDataFrame([("x", "unknown", None, None, None), ("y", "", None, None, None)], MEMBERS)
    assert fe.campaign_instant(bad) == dt.datetime(2019, 3, 15)


def test_client_features(tables):
    rows = {r["client_id"]: r.asDict() for r in fe.client_features(tables[0], T).collect()}
    a, b, c = rows["a"], rows["b"], rows["c"]
    assert (a["days_since_first_issue"], a["days_since_first_redeem"], a["issue_to_redeem_days"]) == (73, 63, 9)
    assert (b["days_since_first_issue"], b["days_since_first_redeem"], b["issue_to_redeem_days"]) == (0, -1, 0)
    assert (c["days_since_first_issue"], c["days_since_first_redeem"], c["issue_to_redeem_days"]) == (15, None, None)
    assert b["age"] == 35.5 and b["age_missing"] == 1 and b["gender"] == "U" and b["gender_is_unknown"] == 1
    assert a["gender_is_female"] == 1 and c["gender_is_male"] == 1 and c["has_redeem_history"] == 0


def test_client_features_need_an_id(spark, tables):
    with pytest.raises(KeyError):
        fe.client_features(tables[0].drop("client_id"), T)


def test_purchase_features(tables):
    _, products, purchases, _, _ = tables
    rows = {r["client_id"]: r.asDict() for r in fe.purchase_features(purchases, products, T).collect()}
    assert set(rows) == {"a", "b"}
    a, b = rows["a"], rows["b"]
    assert [a[k] for k in ("rows_cnt", "transaction_cnt", "unique_product_cnt", "unique_store_cnt",
                           "active_days")] == [4, 3, 3, 2, 2]
    assert [b[k] for k in ("rows_cnt", "transaction_cnt", "unique_product_cnt", "unique_store_cnt",
                           "active_days")] == [1, 1, 1, 1, 1]
    assert (a["period_days"], a["days_since_last_purchase"], b["period_days"], b["days_since_last_purchase"]) == (
        52, 7, 0, 0)
    assert (a["total_spent"], a["total_quantity"], b["total_spent"], b["total_quantity"]) == (400, 4, 0, 1)
    assert (a["category_top1_share"], a["own_trademark_share"], a["alcohol_share"]) == (0.5, 0.5, 0.25)
    assert (b["category_top1_share"], b["own_trademark_share"], b["alcohol_share"]) == (None, 0, 0)
    assert [a[f"spent_last_{w}d"] for w in (7, 30, 90)] == [200, 250, 400]
    assert [a[f"trx_last_{w}d"] for w in (7, 30, 90)] == [1, 2, 3]
    assert [a[f"unique_products_last_{w}d"] for w in (7, 30, 90)] == [2, 2, 3]
    assert [b[f"spent_last_{w}d"] for w in (7, 30, 90)] == [0, 0, 0]
    assert [b[f"trx_last_{w}d"] for w in (7, 30, 90)] == [1, 1, 1]
    assert a["spend_trend_30_to_90"] == 0.625 and b["spend_trend_30_to_90"] is None
    assert [a[f] for f in fe.SEGMENT_COLUMNS] == [1, 1, 1, 1]
    assert [b[f] for f in fe.SEGMENT_COLUMNS] == [0, 0, 0, 0]
    assert a["total_points_received"] == 4 and a["total_points_spent"] == -4
    assert a["avg_lines_per_transaction"] == 4 / 3 and a["category_diversity_proxy"] == 0.75


def test_lines_at_or_after_t_change_nothing(spark, tables):
    _, products, purchases, _, _ = tables
    later = purchases.where("transaction_datetime >= '2019-03-16'")
    base = sorted(map(tuple, fe.purchase_features(purchases, products, T).collect()))
    more = sorted(map(tuple, fe.purchase_features(purchases.unionByName(later).unionByName(later), products,
                                                  T).collect()))
    assert base == more


def test_no_history_is_an_error(tables):
    _, products, purchases, _, _ = tables
    with pytest.raises(ValueError):
        fe.purchase_features(purchases, products, dt.datetime(2000, 1, 1))


def test_custom_windows(tables):
    _, products, purchases, _, _ = tables
    df = fe.purchase_features(purchases, products, T, windows=(14, 60))
    assert "spent_last_14d" in df.columns and "spent_last_7d" not in df.columns
    assert "spend_trend_30_to_90" not in df.columns


def test_feature_store_fills(spark, tables):
    members, products, purchases, train, test = tables
    store = assemble_feature_store(population_union(train, test), fe.client_features(members, T),
                                   fe.purchase_features(purchases, products, T))
    rows = {r["client_id"]: r.asDict() for r in store.collect()}
    assert len(rows) == 4 and all(v is not None for r in rows.values() for v in r.values())
    c, zz = rows["c"], rows["zz"]
    purchase_cols = fe.purchase_feature_columns()[1:]
    assert all(c[k] == 0 for k in purchase_cols)
    assert c["treatment_flg"] == 0 and c["target"] == 0 and c["dataset_split"] == "test"
    assert zz["gender"] == "missing" and zz["age"] == 0


def test_exact_percentile_paths_agree(tables, spark):
    _, products, purchases, _, _ = tables
    small = fe.purchase_features(purchases, products, T)
    ranked = fe.purchase_features(purchases, products, T, in_memory_limit=0)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, ranked.collect()))


def test_results_ignore_the_session_time_zone(spark, tables):
    members, products, purchases, _, _ = tables
    base = sorted(map(tuple, fe.purchase_features(purchases, products, T).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert fe.campaign_instant(members) == T
        shifted = sorted(map(tuple, fe.purchase_features(purchases, products, T).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert shifted == base
