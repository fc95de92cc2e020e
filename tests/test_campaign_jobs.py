"""Repair of the purchase log, reports on a written store, and the jobs that choose clients and learners."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftwright.operators import models as mo
from liftwright.plans import data_checks as dc
from liftwright.plans import features as pf
from liftwright.plans import models as pm
from liftwright.plans import store_reports as sr
from liftwright.sources import read_table
from liftwright.sources.schemas import PURCHASE_LINES
from oracle import rows_of


def plain_repair(lines):
    """The repair rules as a loop over receipts; returns all kept lines and the open gaps in cents."""
    cents = lambda *v: round(round(sum(x or 0 for x in v), 6) * 100)
    receipts, kept, unresolved = defaultdict(Counter), Counter(), {}
    for line in lines:
        receipts[line.transaction_id][tuple(line)] += 1
    amount = lambda line: cents(line[-2], line[-1])
    for receipt, rows in receipts.items():
        total = max(cents(line[7]) for line in rows)
        gap = sum(amount(line) * c for line, c in rows.items()) - total
        fits = {line: gap // amount(line) for line, c in rows.items() if amount(line) and gap % amount(line) == 0 and 1 <= gap // amount(line) < c}
        if gap and sum(map(amount, rows)) == total:
            rows = Counter(dict.fromkeys(rows, 1))
        elif gap and len(fits) == 1:
            rows = rows - Counter(fits)
        elif gap:
            unresolved[receipt] = gap
        kept += rows
    return kept, unresolved


def test_repair_rules(spark):
    def line(receipt, total, product, paid, points=None):
        return ("a", receipt, dt.datetime(2023, 5, 1), 0.0, None, 0.0, 0.0, total, "s", product, 1.0, paid, points)

    # Made-up receipts, one for each rule.
    rows = [line("scanned twice", 20.0, "p", 10.0)] * 2 + [line("sent twice", 15.1, "p", 10.0), line("sent twice", 15.1, "q", 5.0, 0.1)] * 2
    rows += [line("one too many", 20.0, "p", 10.0)] * 3 + [line("either", 25.0, "p", 5.0)] * 2 + [line("either", 25.0, "q", 5.0)] * 2 + [line("either", 25.0, "r", 10.0)] * 2
    rows += [line("short", 99.0, "p", 1.0), line("free", 5.0, "p", 0.0), line("free", 5.0, "p", 0.0)]
    lines = spark.createDataFrame(rows, PURCHASE_LINES)
    repaired, unresolved = dc.repair_lines(lines)
    assert {r[0]: r[1] for r in repaired.groupBy("transaction_id").count().collect()} == {
        "scanned twice": 2, "sent twice": 2, "one too many": 2, "either": 6, "short": 1, "free": 2}
    assert {r.transaction_id: r.gap for r in unresolved.collect()} == {"either": 15.0, "short": -98.0, "free": -5.0}


def test_repair_of_the_odd_log(spark, odd, scratch):
    lines = read_table(spark, odd, "purchase_lines")
    kept, unresolved = plain_repair(lines.collect())
    repaired = dc.purchase_log_repair(spark, odd, f"{scratch}/repaired")
    assert Counter(map(tuple, repaired.collect())) == kept and sum(kept.values()) < lines.count()
    gaps = spark.read.parquet(f"{scratch}/repaired/unresolved").collect()
    assert {r.transaction_id: round(r.gap * 100) for r in gaps} == unresolved
    assert rows_of(dc.repair_lines(repaired)[0]) == rows_of(repaired)


def test_repair_deals_the_log_out_once(spark, odd):
    repaired, _ = dc.repair_lines(read_table(spark, odd, "purchase_lines"))
    plan = repaired._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


@pytest.fixture(scope="module")
def store(spark, odd):
    return pf.write_new_feature_store(spark, odd)


def test_reports_read_the_written_store_alone(spark, odd, store, scratch):
    profile = sr.feature_store_report(spark, store, f"{scratch}/reports")
    rows = {r.feature: r for r in profile.collect()}
    assert set(rows) == set(pf.FEATURE_STORE_COLUMNS)
    table = pf.read_feature_store(spark, store).toPandas()
    np.testing.assert_allclose([rows["total_spent"][c] for c in ("count", "mean", "std", "min", "p25", "p50", "p75", "max")], table.total_spent.describe())
    assert rows["gender"]["count"] is None and rows["gender"].is_constant == 0
    assert {f for f, r in rows.items() if r.is_constant} == {c for c in table if table[c].dtype != object and table[c].nunique() == 1}
    for name in sr.REPORTS:
        assert spark.read.option("header", True).csv(f"{scratch}/reports/{name}").columns
    assert spark.read.option("header", True).csv(f"{scratch}/reports/feature_sample").count() == 50


def test_reports_leave_out_columns_a_store_lacks(spark, store):
    small = pf.read_feature_store(spark, store).drop("total_spent", "inactive_user", "target")
    for name, report in sr.REPORTS.items():
        found = report(small)
        assert found.count() > 0 or name == "constant_features"
        assert "total_spent" not in found.columns and not {"total_spent", "inactive_user"} & {str(v) for r in found.collect() for v in r}


def test_target_list(spark, sf001, scratch):
    targets = pm.campaign_target_list(spark, sf001, 0.1, scratch).collect()
    scores = spark.read.option("header", True).schema("client_id string, uplift_score double").csv(f"{scratch}/submission").collect()
    best = sorted(scores, key=lambda r: (-r.uplift_score, r.client_id))[: int(len(scores) * 0.1)]
    assert [(r.position, r.client_id) for r in targets] == [(i, r.client_id) for i, r in enumerate(best, 1)]
    assert spark.read.option("header", True).csv(f"{scratch}/target_list").count() == len(best)
    assert len(scores) == read_table(spark, sf001, "campaign_test").count() and set(mo.load_models(f"{scratch}/models", spark)) == {0, 1}


def test_class_transformation_finds_a_planted_effect(spark):
    rng = np.random.default_rng(2)
    n = 4000
    x, t = rng.normal(size=n), rng.integers(0, 2, n)
    y = (rng.random(n) < np.where((t == 1) & (x > 0), 0.8, 0.3)).astype(int)  # made-up clients: the offer works where x > 0
    rows = spark.createDataFrame([(f"{i:05d}", int(a), int(b), float(c)) for i, (a, b, c) in enumerate(zip(t, y, x))], "client_id string, treatment_flg int, target int, x double")
    for learner in pm.LEARNERS.values():
        scores = learner(rows.where("client_id < '02000'"), rows.where("client_id >= '02000'")).join(rows.select("client_id", "x"), "client_id")
        high, low = scores.agg(F.avg(F.when(F.col("x") > 1, F.col("score"))), F.avg(F.when(F.col("x") < -1, F.col("score")))).first()
        assert high > 0.3 and low < 0.2
    for lacking in ("treatment_flg = 1", "target = 0"):
        with pytest.raises(ValueError):
            mo.fit_class_transformation(rows.where(lacking))
