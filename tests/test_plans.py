"""The physical plans are the ones wanted at scale."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from liftwright.operators import features as fe
from liftwright.operators import ledger, metrics
from liftwright.plans import features as pf
from liftwright.sources import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def purchase_plan(spark, sf0001):
    T = fe.campaign_instant(read_table(spark, sf0001, "members"))
    lines = read_table(spark, sf0001, "purchase_lines")
    return _plan(fe.profile_columns(fe.client_base(lines, T, products=read_table(spark, sf0001, "product_catalog")), T))


def test_time_filter_reaches_the_scan(purchase_plan):
    assert "PushedFilters: [IsNotNull(transaction_datetime), LessThan(transaction_datetime" in purchase_plan \
        or "LessThan(transaction_datetime" in purchase_plan


def test_catalog_is_broadcast_and_no_expand_or_python(purchase_plan):
    assert "BroadcastHashJoin" in purchase_plan
    assert "Expand" not in purchase_plan
    assert "BatchEvalPython" not in purchase_plan and "ArrowEvalPython" not in purchase_plan


def test_purchase_log_is_read_once(spark, sf0001, purchase_plan):
    assert purchase_plan.count("purchase_lines.parquet") == 1 and purchase_plan.count("product_catalog.parquet") == 1
    plans = {f: _plan(f(spark, sf0001)) for f in (pf.purchase_distincts, pf.recent_windows, pf.basket_ratios, pf.log_features, pf.spend_trend, pf.top_category_share)}
    assert all(p.count("purchase_lines.parquet") == 1 for p in plans.values())
    assert [f for f, p in plans.items() if "product_catalog" in p] == [pf.top_category_share]


def test_lines_of_a_receipt_meet_before_they_become_items(purchase_plan):
    assert "REPARTITION_BY_COL" in purchase_plan[purchase_plan.index("Generate"):]


def test_lines_are_shuffled_once_by_client(purchase_plan):
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", purchase_plan)
    assert [re.sub(r"#\d+", "", s) for s in shuffles] == ["client_id"]


def test_only_receipts_carry_sums_and_exact_times(spark, sf0001):
    T = dt.datetime(2023, 7, 1)
    items = ledger.line_items(read_table(spark, sf0001, "purchase_lines").where("transaction_datetime < '2023-07-01'"), [T], [30])
    others = items.where(F.col("kind") != ledger.RECEIPT)
    assert others.where("spent is not null or first_ts is not null").isEmpty() and others.select("last_ts").distinct().count() == 2


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(pf.purchase_recency(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "purchase_lines" in line][0]
    assert "ReadSchema: struct<client_id:string,transaction_datetime:timestamp_ntz>" in scan


def test_ranking_window_is_partitioned(spark):
    df = spark.createDataFrame([(str(i), float(i % 3), i % 2, 1) for i in range(50)],
                               "client_id string, score double, t int, y int")
    plan = _plan(metrics.ranked_totals(df, rows_per_bucket=10)).splitlines()
    row_windows = [line for line in plan if "Window [row_number()" in line]
    assert row_windows and all(re.search(r"\], \[_bucket#\d+\], \[score", line) for line in row_windows)
    # Only the broadcast per-bucket offsets (one row per bucket) may pass through a single partition.
    broadcast = [i for i, line in enumerate(plan) if "BroadcastExchange" in line]
    single = [i for i, line in enumerate(plan) if "Exchange SinglePartition" in line]
    assert broadcast and all(i > broadcast[0] for i in single)


def test_instant_is_a_literal(spark, sf0001):
    assert isinstance(fe.campaign_instant(read_table(spark, sf0001, "members")), dt.datetime)
