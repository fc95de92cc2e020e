"""Approximate purchase features for logs too large for exact distincts and percentiles.

A sketch per client replaces the exact per-item rows, and a bounded quantile
summary replaces every value. Both run as one partially aggregated pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwright.operators import features as fe
from liftwright.operators.ledger import PRODUCT, RECEIPT
from liftwright.operators.ranking import approx_quantiles
from liftwright.plans.features import campaign_instant_of, history
from liftwright.sources import read_table

# Base-2 logarithm of the cells of a distinct-count sketch; 12 gives errors of about 2%.
SKETCH_BITS = 12
# Quantile summary accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distincts(history: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct receipts, products, stores and days per client, in one aggregation."""
    counted = {"transaction_cnt": F.col("transaction_id"), "unique_product_cnt": F.col("product_id"),
               "unique_store_cnt": F.col("store_id"), "active_days": F.to_date("transaction_datetime").cast("string")}
    return history.groupBy("client_id").agg(
        *[F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, bits)), F.lit(0)).alias(n) for n, c in counted.items()])


def approx_purchase_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct receipts, products, stores and days per client with history."""
    return approx_distincts(history(spark, data_dir, campaign_instant_of(spark, data_dir)))


def approx_segment_thresholds(profile: DataFrame, q: float = 0.75,
                              accuracy: int = QUANTILE_ACCURACY) -> dict[str, float | None]:
    """Approximate ``q`` quantile of each segment's source column over the profile."""
    found = approx_quantiles(profile, list(fe.SEGMENT_SOURCES.values()), [q], accuracy)
    return {flag: found[source][0] for flag, source in fe.SEGMENT_SOURCES.items()}


def approx_quantile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four segment flags with thresholds from ``percentile_approx``."""
    T = campaign_instant_of(spark, data_dir)
    base = fe.client_base(read_table(spark, data_dir, "purchase_lines"), T, kinds=(PRODUCT, RECEIPT))
    prof = fe.profile_columns(base, T).select("client_id", *fe.SEGMENT_SOURCES.values()).checkpoint(eager=True)
    return prof.select("client_id", *fe.segment_flags(prof, approx_segment_thresholds(prof)))
