"""Point-in-time client features for the uplift models.

The campaign instant ``T`` is midnight of the day after the latest card issue.
Every purchase feature sees only lines strictly before ``T``.

The purchase log is the one large table. It is read once: its lines are
filtered at the scan (``T`` is a literal, so the predicate reaches Parquet),
summed by client and item, and only these sums meet the product catalog
(see :mod:`liftwright.operators.ledger`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwright.functions import (
    DEFAULT_CAMPAIGN_DATE,
    midnight_after,
    ntz_literal,
    parse_iso_timestamp,
    safe_divide,
    safe_log1p,
    whole_days,
)
from liftwright.operators import ledger
from liftwright.operators.ranking import EXACT_PERCENTILE_IN_MEMORY_LIMIT, exact_quantiles
from liftwright.sources.readers import require_columns

DEFAULT_WINDOWS = (7, 30, 90)
# Catalog rows up to which the product join is broadcast; above it, a shuffle join.
CATALOG_BROADCAST_ROWS = 2_000_000

TOTAL_COLUMNS = [
    "rows_cnt", "total_spent", "total_quantity", "total_points_received", "total_points_spent",
    "total_trn_sum_from_iss", "total_trn_sum_from_red",
]
DISTINCT_COLUMNS = ["transaction_cnt", "unique_product_cnt", "unique_store_cnt", "active_days"]
RECENCY_COLUMNS = ["days_since_last_purchase", "period_days"]
SHARE_COLUMNS = ["category_top1_share", "own_trademark_share", "alcohol_share"]
RATIO_COLUMNS = [
    "avg_spent_per_line", "avg_spent_per_transaction", "avg_qty_per_line", "avg_lines_per_transaction",
    "purchase_frequency_per_active_day", "category_diversity_proxy",
]
LOG_COLUMNS = ["log_total_spent", "log_transaction_cnt"]
SEGMENT_COLUMNS = ["high_value_user", "inactive_user", "frequent_user", "diverse_user"]
# Segment flag -> the per-client value whose 75th percentile sets it.
SEGMENT_SOURCES = {
    "high_value_user": "total_spent",
    "inactive_user": "days_since_last_purchase",
    "frequent_user": "transaction_cnt",
    "diverse_user": "unique_product_cnt",
}
CLIENT_FEATURE_COLUMNS = [
    "client_id", "age", "gender", "days_since_first_issue", "days_since_first_redeem", "has_redeem_history",
    "issue_to_redeem_days", "age_missing", "gender_is_female", "gender_is_male", "gender_is_unknown",
]


def window_columns(windows: Sequence[int]) -> list[str]:
    """The three feature names of each look-back window, in output order."""
    cols = []
    for w in windows:
        cols += [f"spent_last_{w}d", f"trx_last_{w}d", f"unique_products_last_{w}d"]
    return cols


def purchase_feature_columns(windows: Sequence[int] = DEFAULT_WINDOWS) -> list[str]:
    """The purchase profile's columns, in output order, for the given windows."""
    cols = ["client_id", *TOTAL_COLUMNS, *DISTINCT_COLUMNS, *RECENCY_COLUMNS, *SHARE_COLUMNS,
            *window_columns(windows), *RATIO_COLUMNS, *LOG_COLUMNS]
    if 30 in windows and 90 in windows:
        cols.append("spend_trend_30_to_90")
    return cols + SEGMENT_COLUMNS


# ---------------------------------------------------------------- campaign date

def campaign_date(members: DataFrame, issue_col: str = "first_issue_date",
                  fallback: dt.datetime = DEFAULT_CAMPAIGN_DATE) -> DataFrame:
    """One row: midnight after the latest parseable issue time, else ``fallback``."""
    return members.agg(
        F.coalesce(midnight_after(F.max(parse_iso_timestamp(issue_col))),
                   ntz_literal(fallback)).alias("campaign_date"))


def campaign_instant(members: DataFrame, issue_col: str = "first_issue_date",
                     fallback: dt.datetime = DEFAULT_CAMPAIGN_DATE) -> dt.datetime:
    """The campaign instant as a Python value, to use as a literal ``T``.

    Using a literal lets ``ts < T`` reach the Parquet scan as a pushed filter.
    """
    return campaign_date(members, issue_col, fallback).first()["campaign_date"]


def _lit_ts(T: dt.datetime | Column) -> Column:
    return T if isinstance(T, Column) else ntz_literal(T)


# ---------------------------------------------------------------- client features

def _tenure_columns(T: dt.datetime | Column, issue_col: str = "first_issue_date",
                    redeem_col: str = "first_redeem_date") -> dict[str, Column]:
    t = _lit_ts(T)
    issue = parse_iso_timestamp(issue_col)
    redeem = parse_iso_timestamp(redeem_col)
    return {
        "days_since_first_issue": whole_days(t, issue),
        "days_since_first_redeem": whole_days(t, redeem),
        "issue_to_redeem_days": whole_days(redeem, issue),
        "has_redeem_history": redeem.isNotNull().cast("int"),
    }


def _demographic_columns(age_median: float | None, age_col: str = "age",
                         gender_col: str = "gender") -> dict[str, Column]:
    gender = F.coalesce(F.col(gender_col), F.lit("U"))
    return {
        age_col: F.coalesce(F.col(age_col), F.lit(age_median).cast("double")),
        "age_missing": F.col(age_col).isNull().cast("int"),
        gender_col: gender,
        "gender_is_female": (gender == "F").cast("int"),
        "gender_is_male": (gender == "M").cast("int"),
        "gender_is_unknown": (gender == "U").cast("int"),
    }


def median_age(members: DataFrame, age_col: str = "age", client_col: str = "client_id") -> float | None:
    """Exact median of the non-null ages (mean of the two middle values)."""
    return exact_quantiles(members, [age_col], [0.5], tie_break=[client_col])[age_col][0]


def client_tenure(members: DataFrame, T: dt.datetime | Column, client_col: str = "client_id",
                  issue_col: str = "first_issue_date", redeem_col: str = "first_redeem_date") -> DataFrame:
    """Whole days since card issue and first redemption as of ``T``.

    A redemption after ``T`` is kept and gives negative days, as does one
    before the issue date for ``issue_to_redeem_days``.
    """
    cols = _tenure_columns(T, issue_col, redeem_col)
    return members.select(F.col(client_col), *[c.alias(n) for n, c in cols.items()])


def client_demographics(members: DataFrame, client_col: str = "client_id", age_col: str = "age",
                        gender_col: str = "gender", age_median: float | None = None) -> DataFrame:
    """Age with nulls filled by the exact median, a missing-age flag and gender flags.

    Absurd ages are kept. A null gender becomes ``U``; other codes stay as they
    are, so ``f`` or `` F`` set none of the three flags.
    """
    if age_median is None:
        age_median = median_age(members, age_col, client_col)
    cols = _demographic_columns(age_median, age_col, gender_col)
    return members.select(F.col(client_col), *[c.alias(n) for n, c in cols.items()])


def client_features(members: DataFrame, T: dt.datetime | Column, client_col: str = "client_id",
                    age_median: float | None = None) -> DataFrame:
    """Ten model-ready attributes per card holder; the raw dates are dropped.

    Tenure and demographics come from the same row in one projection, so no
    join is needed.
    """
    require_columns(members, [client_col], "members")
    if age_median is None:
        age_median = median_age(members, "age", client_col)
    cols = {**_tenure_columns(T), **_demographic_columns(age_median)}
    return members.select(F.col(client_col).alias("client_id"),
                          *[cols[n].alias(n) for n in CLIENT_FEATURE_COLUMNS[1:]])


# ---------------------------------------------------------------- purchase lines

def point_in_time_filter(purchases: DataFrame, T: dt.datetime | Column,
                         ts_col: str = "transaction_datetime") -> DataFrame:
    """Lines strictly before ``T``; null times drop out; repeats stay."""
    return purchases.where(F.col(ts_col) < _lit_ts(T))


def history_lines(purchases: DataFrame, T: dt.datetime | Column, client_col: str = "client_id",
                  ts_col: str = "transaction_datetime") -> DataFrame:
    """The lines a client feature may see: a card, and a time strictly before ``T``."""
    return point_in_time_filter(purchases, T, ts_col).where(F.col(client_col).isNotNull())


def catalog_side(products: DataFrame, product_col: str = "product_id",
                 attributes: Sequence[str] = ("level_1", "is_own_trademark", "is_alcohol"),
                 broadcast_rows: int = CATALOG_BROADCAST_ROWS) -> DataFrame:
    """The catalog's join side: the id and the attributes, null where the catalog lacks one.

    It is broadcast only after its row count is checked against
    ``broadcast_rows``; a larger catalog is joined by shuffle instead.
    """
    absent = {a: F.lit(None).cast("string" if a == "level_1" else "int").alias(a) for a in attributes if a not in products.columns}
    side = products.select(product_col, *[absent.get(a, a) for a in attributes])
    if products.count() <= broadcast_rows:
        side = F.broadcast(side)
    return side


def purchase_enrichment(lines: DataFrame, products: DataFrame, T: dt.datetime | Column,
                        product_col: str = "product_id", ts_col: str = "transaction_datetime",
                        broadcast_rows: int = CATALOG_BROADCAST_ROWS) -> DataFrame:
    """Catalog attributes, day, age in days and net points for each line.

    A product missing from the catalog, or a null id, gets null attributes.
    """
    side = catalog_side(products, product_col, broadcast_rows=broadcast_rows)
    t = _lit_ts(T)
    enriched = lines.join(side, on=product_col, how="left")
    return enriched.select(
        *lines.columns,
        "level_1", "is_own_trademark", "is_alcohol",
        F.to_date(ts_col).alias("date_only"),
        whole_days(t, ts_col).alias("days_before_campaign"),
        (F.coalesce("regular_points_received", F.lit(0.0))
         + F.coalesce("express_points_received", F.lit(0.0))).alias("points_received"),
        (F.coalesce("regular_points_spent", F.lit(0.0))
         + F.coalesce("express_points_spent", F.lit(0.0))).alias("points_spent"),
    )


ENRICHMENT_COLUMNS = [
    "client_id", "transaction_id", "transaction_datetime", "store_id", "product_id", "purchase_sum",
    "product_quantity", "level_1", "is_own_trademark", "is_alcohol", "date_only", "days_before_campaign",
    "points_received", "points_spent",
]


def client_base(lines: DataFrame, T: dt.datetime, windows: Sequence[int] = DEFAULT_WINDOWS, products: DataFrame | None = None,
                kinds: Sequence[int] = ledger.ALL_KINDS, broadcast_rows: int = CATALOG_BROADCAST_ROWS) -> DataFrame:
    """Sums and distinct counts per client with a line before ``T``, from one scan of the lines.

    Only the ``kinds`` of items that are asked for are counted, others come out as 0; the catalog is read only if ``products`` is given.
    """
    catalog = None if products is None else catalog_side(products, broadcast_rows=broadcast_rows)

    def totals(lines: DataFrame, deal: Sequence) -> DataFrame:
        items = ledger.line_items(lines, [T], windows, kinds, deal=deal)
        return ledger.client_totals(ledger.item_totals(items, T, windows), T, windows, catalog)

    return ledger.per_client(history_lines(lines, T), kinds, totals)


def profile_columns(base: DataFrame, T: dt.datetime | Column, windows: Sequence[int] = DEFAULT_WINDOWS) -> DataFrame:
    """Derived purchase features from :func:`client_base` output, without segment flags."""
    t = _lit_ts(T)
    rows = F.col("rows_cnt")
    cols = [
        F.col("client_id"), *[F.col(c) for c in TOTAL_COLUMNS], *[F.col(c) for c in DISTINCT_COLUMNS],
        whole_days(t, "last_ts").alias("days_since_last_purchase"),
        whole_days("last_ts", "first_ts").alias("period_days"),
        safe_divide("top_category_lines", rows).alias("category_top1_share"),
        safe_divide("own_lines", rows).alias("own_trademark_share"),
        safe_divide("alcohol_lines", rows).alias("alcohol_share"),
        *[F.col(c) for c in window_columns(windows)],
        safe_divide("total_spent", rows).alias("avg_spent_per_line"),
        safe_divide("total_spent", "transaction_cnt").alias("avg_spent_per_transaction"),
        safe_divide("total_quantity", rows).alias("avg_qty_per_line"),
        safe_divide(rows, "transaction_cnt").alias("avg_lines_per_transaction"),
        safe_divide("transaction_cnt", "active_days").alias("purchase_frequency_per_active_day"),
        safe_divide("unique_product_cnt", rows).alias("category_diversity_proxy"),
        safe_log1p("total_spent").alias("log_total_spent"),
        safe_log1p("transaction_cnt").alias("log_transaction_cnt"),
    ]
    if 30 in windows and 90 in windows:
        cols.append(safe_divide("spent_last_30d", "spent_last_90d").alias("spend_trend_30_to_90"))
    return base.select(*cols)


def segment_thresholds(profile: DataFrame, q: float = 0.75,
                       in_memory_limit: int = EXACT_PERCENTILE_IN_MEMORY_LIMIT) -> dict[str, float | None]:
    """Exact ``q`` quantile of each segment's source column over the profile's clients."""
    sources = list(SEGMENT_SOURCES.values())
    qs = exact_quantiles(profile, sources, [q], tie_break=["client_id"], in_memory_limit=in_memory_limit)
    return {flag: qs[src][0] for flag, src in SEGMENT_SOURCES.items()}


def segment_flags(profile: DataFrame, thresholds: dict[str, float | None]) -> list[Column]:
    """1 where the source value is at or above its threshold, else 0."""
    out = []
    for flag, src in SEGMENT_SOURCES.items():
        th = thresholds[flag]
        cond = F.col(src) >= F.lit(th) if th is not None else F.lit(False)
        out.append(F.coalesce(cond, F.lit(False)).cast("int").alias(flag))
    return out


def purchase_features(purchases: DataFrame, products: DataFrame, T: dt.datetime,
                      windows: Sequence[int] = DEFAULT_WINDOWS, require_history: bool = True,
                      in_memory_limit: int = EXACT_PERCENTILE_IN_MEMORY_LIMIT,
                      broadcast_rows: int = CATALOG_BROADCAST_ROWS) -> DataFrame:
    """The full purchase profile per client with a line before ``T``.

    The per-client table feeds both the segment thresholds and the output, so
    it is checkpointed once to the shared checkpoint folder; the thresholds
    then enter the final projection as literals.
    """
    windows = list(windows)
    base = client_base(purchases, T, windows, products, broadcast_rows=broadcast_rows)
    return finish_profile(base, T, windows, require_history, in_memory_limit)


def finish_profile(base: DataFrame, T: dt.datetime, windows: Sequence[int] = DEFAULT_WINDOWS,
                   require_history: bool = True,
                   in_memory_limit: int = EXACT_PERCENTILE_IN_MEMORY_LIMIT) -> DataFrame:
    """Derived features and segment flags from per-client base aggregates."""
    profile = profile_columns(base, T, windows).checkpoint(eager=True)
    if require_history and profile.isEmpty():
        raise ValueError(f"no purchase line with a card precedes the campaign date {T}; "
                         "check the date or the purchase log")
    thresholds = segment_thresholds(profile, in_memory_limit=in_memory_limit)
    return profile.select("*", *segment_flags(profile, thresholds)).select(*purchase_feature_columns(windows))
