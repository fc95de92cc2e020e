"""Approximate purchase features stay within their stated error of the exact ones."""

import numpy as np
import pytest

from liftwright.operators import features as fe
from liftwright.plans import approx
from liftwright.plans import features as pf
from liftwright.plans import store_reports as sr


def test_approx_distincts_error(spark, sf001):
    exact = pf.purchase_distincts(spark, sf001).toPandas().set_index("client_id").sort_index()
    est = approx.approx_purchase_distincts(spark, sf001).toPandas().set_index("client_id").sort_index()
    assert list(exact.index) == list(est.index)
    for c in fe.DISTINCT_COLUMNS:
        rel = np.abs(est[c] - exact[c]) / exact[c]
        assert rel.max() <= 0.15 and rel.mean() <= 0.05 and (est[c] >= 1).all()


def test_approx_segment_thresholds_bracket(spark, sf001):
    exact = pf.purchase_features(spark, sf001).toPandas().set_index("client_id").sort_index()
    est = approx.approx_quantile_segments(spark, sf001).toPandas().set_index("client_id").sort_index()
    for flag, src in fe.SEGMENT_SOURCES.items():
        v = exact[src].astype(float)
        lo, hi = np.percentile(v, [74, 76])
        assert (est.loc[v >= hi, flag] == 1).all() and (est.loc[v < lo, flag] == 0).all()
        order = np.argsort(v.values, kind="stable")
        assert (np.diff(est[flag].values[order]) >= 0).all()


def test_approx_summary_quartiles_bracket(spark, sf001):
    store = pf.feature_store(spark, sf001).toPandas()
    est = {r["feature"]: r for r in sr.approx_summary_stats(spark, sf001).collect()}
    for f in sr.KEY_FEATURES:
        v = store[f].astype(float).values
        for q, col in ((25, "p25"), (50, "p50"), (75, "p75")):
            lo, hi = np.percentile(v, [q - 1, q + 1])
            assert lo - 1e-9 <= est[f][col] <= hi + 1e-9
        assert est[f]["count"] == len(v) and est[f]["mean"] == pytest.approx(v.mean())
