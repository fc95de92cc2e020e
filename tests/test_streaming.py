"""Streaming purchase features: files arrive in parts, the stream stops and restarts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftwright.operators import features as fe
from liftwright.plans import streaming as st
from liftwright.sources import read_table
from liftwright.streaming import purchases as sp


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def arrivals(spark, odd):
    """The odd purchase log split into six files, in shuffled order, as a landing folder would see them."""
    lines = read_table(spark, odd, "purchase_lines")
    parts = lines.withColumn("_part", F.abs(F.xxhash64("transaction_id", "product_id")) % 6)
    staging = f"/tmp/run-stream-{os.getpid()}"
    parts.write.mode("overwrite").partitionBy("_part").parquet(staging)
    return staging


def _land(spark, staging, landing, parts):
    for p in parts:
        spark.read.parquet(f"{staging}/_part={p}").write.mode("overwrite").parquet(f"{landing}/part{p}")


def test_totals_and_features_survive_a_restart(spark, odd, arrivals, scratch):
    members = read_table(spark, odd, "members")
    products = read_table(spark, odd, "product_catalog")
    landing, out_t, ck_t, out_f, ck_f = (f"{scratch}/{n}" for n in ("landing", "ot", "ct", "of", "cf"))
    os.makedirs(landing)
    _land(spark, arrivals, landing, [3, 0, 5])

    def run():
        st.stream_purchase_totals(spark, f"{landing}/*", members, out_t, ck_t, max_files_per_trigger=1) \
            .awaitTermination()
        st.stream_purchase_features(spark, f"{landing}/*", members, out_f, ck_f,
                                    max_files_per_trigger=2).awaitTermination()
    run()
    first = st.purchase_totals_snapshot(spark, out_t, members).count()
    _land(spark, arrivals, landing, [1, 4, 2])
    run()
    run()

    T = fe.campaign_instant(members)
    lines = read_table(spark, odd, "purchase_lines")
    batch = fe.purchase_features(lines, products, T)
    got_f = st.purchase_features_snapshot(spark, out_f, members, products)
    cols = fe.purchase_feature_columns()
    assert _rows(got_f, cols) == _rows(batch, cols)
    got_t = st.purchase_totals_snapshot(spark, out_t, members)
    assert _rows(got_t, ["client_id", *fe.TOTAL_COLUMNS]) == _rows(batch, ["client_id", *fe.TOTAL_COLUMNS])
    assert first <= got_t.count()


def test_windows_stream_counts_distinct_across_batches(spark, odd, arrivals, scratch):
    members = read_table(spark, odd, "members")
    products = read_table(spark, odd, "product_catalog")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(spark, arrivals, landing, range(6))
    st.stream_recent_windows(spark, f"{landing}/*", members, f"{scratch}/o", f"{scratch}/c",
                             max_files_per_trigger=1).awaitTermination()
    T = fe.campaign_instant(members)
    batch = fe.purchase_features(read_table(spark, odd, "purchase_lines"), products, T)
    cols = ["client_id", *fe.window_columns(fe.DEFAULT_WINDOWS)]
    got = st.recent_windows_snapshot(spark, f"{scratch}/o", members)
    assert _rows(got, cols) == _rows(batch, cols)
    assert np.isfinite(got.agg(F.sum("spent_last_90d")).first()[0])


def test_running_stream_picks_up_new_files(spark, odd, arrivals, scratch):
    members = read_table(spark, odd, "members")
    products = read_table(spark, odd, "product_catalog")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(spark, arrivals, landing, [0, 1, 2])
    query = st.stream_purchase_features(spark, f"{landing}/*", members, f"{scratch}/o", f"{scratch}/c",
                                        available_now=False, processing_time="1 second")
    try:
        query.processAllAvailable()
        _land(spark, arrivals, landing, [3, 4, 5])
        query.processAllAvailable()
    finally:
        query.stop()
    T = fe.campaign_instant(members)
    batch = fe.purchase_features(read_table(spark, odd, "purchase_lines"), products, T)
    cols = fe.purchase_feature_columns()
    assert _rows(st.purchase_features_snapshot(spark, f"{scratch}/o", members, products), cols) == _rows(batch, cols)


def test_a_small_batch_writes_only_what_it_touched(spark, odd, scratch):
    members = read_table(spark, odd, "members")
    landing, out = f"{scratch}/landing", f"{scratch}/o"
    lines = read_table(spark, odd, "purchase_lines")
    seen = lines.where("client_id is not null and transaction_datetime < '2023-06-01' and product_id is not null").limit(3)

    def land(rows, name):
        rows.write.parquet(f"{landing}/{name}")
        st.stream_purchase_features(spark, f"{landing}/*", members, out, f"{scratch}/c").awaitTermination()

    land(lines.coalesce(1), "a")
    whole = sp.read_ledger(spark, out).count()
    seen = spark.createDataFrame(seen.collect(), lines.schema)
    land(seen.coalesce(1), "b")
    written = spark.read.parquet(f"{out}/part-000000000001-000000000001")
    keys = {(r.client_id, i) for r in seen.collect() for i in (r.product_id, r.transaction_id, r.store_id, str(r.transaction_datetime.date()))}
    assert {(r.client_id, r["item"]) for r in written.collect()} == keys and written.count() < whole / 10
    # Both batches are one part now; it holds no key twice and the old parts are known to be outdated.
    assert sp.current_parts(spark, out) == [(0, 1)] and len(sp.outdated_parts(spark, out)) == 2
    merged = sp.read_ledger(spark, out)
    assert merged.count() == whole and merged.agg(F.sum("n")).first()[0] == fe.history_lines(lines, fe.campaign_instant(members)).count() + 3


def test_readers_see_whole_batches_only(spark, scratch):
    empty = spark.createDataFrame([], sp.LEDGER_SCHEMA)
    for first, last in ((0, 0), (1, 1), (0, 1), (2, 2), (3, 3), (2, 3), (4, 4)):
        empty.write.parquet(f"{scratch}/part-{first:012d}-{last:012d}")
    os.remove(f"{scratch}/part-{2:012d}-{3:012d}/_SUCCESS")  # a merge that was cut short
    assert sp.current_parts(spark, scratch) == [(0, 1), (2, 2), (3, 3), (4, 4)]
    with pytest.raises(FileNotFoundError):
        sp.read_ledger(spark, f"{scratch}/none")
