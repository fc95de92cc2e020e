"""Feature jobs over a folder of raw tables: client features, purchase features, the store.

Each job takes the session and the folder holding ``members``,
``product_catalog``, ``purchase_lines``, ``campaign_train`` and
``campaign_test`` as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwright.functions import exact_sum, ntz_literal, whole_days
from liftwright.operators import features as fe
from liftwright.operators.ledger import ALL_KINDS, DAY, LINE, PRODUCT, RECEIPT, before_each, client_totals, item_totals, ledger, per_client
from liftwright.operators.store import (
    SPLIT_COL,
    assemble_feature_store,
    population_union,
    split_filter,
    typed_fill,
)
from liftwright.session import ensure_checkpoint_dir, new_run_dir
from liftwright.sources import (
    members_scan,
    purchase_scan,
    read_csv_table,
    read_parquet,
    read_table,
    require_columns,
    write_parquet,
)
from liftwright.sources.schemas import SCHEMAS

FEATURE_STORE_COLUMNS = (["client_id", "treatment_flg", "target", SPLIT_COL]
                         + fe.CLIENT_FEATURE_COLUMNS[1:] + fe.purchase_feature_columns()[1:])


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def campaign_instant_of(spark: SparkSession, data_dir: str):
    """The campaign instant of the members in ``data_dir``, as a Python value."""
    return fe.campaign_instant(_members(spark, data_dir))


def history(spark: SparkSession, data_dir: str, T) -> DataFrame:
    """Purchase lines with a card and a time strictly before ``T``."""
    return fe.history_lines(read_table(spark, data_dir, "purchase_lines"), T)


def enriched_history(spark: SparkSession, data_dir: str, T) -> DataFrame:
    """History lines with catalog attributes, day, age in days and net points."""
    return fe.purchase_enrichment(history(spark, data_dir, T), read_table(spark, data_dir, "product_catalog"), T)


def campaign_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign's as-of instant from the card issue dates of all members."""
    return fe.campaign_date(_members(spark, data_dir))


def members_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card holders with declared types and parsed date text."""
    return members_scan(spark.read.parquet(f"{data_dir}/members.parquet"))


def purchase_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase log by its thirteen named columns, in declared types."""
    return purchase_scan(spark.read.parquet(f"{data_dir}/purchase_lines.parquet"))


def client_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days since card issue and first redemption as of the campaign date."""
    members = _members(spark, data_dir)
    return fe.client_tenure(members, fe.campaign_instant(members))


def client_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled age, missing-age flag and gender indicators per card holder."""
    return fe.client_demographics(_members(spark, data_dir))


def client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten model-ready card-holder attributes as of the campaign date."""
    members = _members(spark, data_dir)
    return fe.client_features(members, fe.campaign_instant(members))


def point_in_time_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines strictly before the campaign date, unchanged."""
    T = campaign_instant_of(spark, data_dir)
    return fe.point_in_time_filter(read_table(spark, data_dir, "purchase_lines"), T)


def purchase_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-campaign lines with category, flags, day, age in days and net points."""
    T = campaign_instant_of(spark, data_dir)
    lines = fe.point_in_time_filter(read_table(spark, data_dir, "purchase_lines"), T)
    enriched = fe.purchase_enrichment(lines, read_table(spark, data_dir, "product_catalog"), T)
    return enriched.select(*fe.ENRICHMENT_COLUMNS)


def purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and exact sums per client; one aggregation, no item expansion."""
    hist = history(spark, data_dir, campaign_instant_of(spark, data_dir))
    return hist.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows_cnt"),
        exact_sum("purchase_sum").cast("double").alias("total_spent"),
        exact_sum("product_quantity").cast("double").alias("total_quantity"),
        (exact_sum("regular_points_received") + exact_sum("express_points_received")).cast("double")
        .alias("total_points_received"),
        (exact_sum("regular_points_spent") + exact_sum("express_points_spent")).cast("double")
        .alias("total_points_spent"),
        exact_sum("trn_sum_from_iss").cast("double").alias("total_trn_sum_from_iss"),
        exact_sum("trn_sum_from_red").cast("double").alias("total_trn_sum_from_red"),
    )


def _profile(spark: SparkSession, data_dir: str, *kinds: int, windows=fe.DEFAULT_WINDOWS, products: DataFrame | None = None) -> DataFrame:
    """Purchase features that follow from these kinds of items; the others are not to be used."""
    T = campaign_instant_of(spark, data_dir)
    return fe.profile_columns(fe.client_base(read_table(spark, data_dir, "purchase_lines"), T, windows, products, kinds), T, windows)


def purchase_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct receipts, products, stores and days per client."""
    return _profile(spark, data_dir, *ALL_KINDS).select("client_id", *fe.DISTINCT_COLUMNS)


def purchase_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the last line and between first and last; one aggregation."""
    T = campaign_instant_of(spark, data_dir)
    hist = history(spark, data_dir, T)
    agg = hist.groupBy("client_id").agg(F.min("transaction_datetime").alias("first_ts"),
                                        F.max("transaction_datetime").alias("last_ts"))
    return agg.select("client_id",
                      whole_days(ntz_literal(T), "last_ts").alias("days_since_last_purchase"),
                      whole_days("last_ts", "first_ts").alias("period_days"))


def top_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each client's lines in their most bought top-level category."""
    products = read_table(spark, data_dir, "product_catalog")
    return _profile(spark, data_dir, PRODUCT, products=products).select("client_id", "category_top1_share")


def product_flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own-brand and alcohol shares of the lines; one aggregation."""
    T = campaign_instant_of(spark, data_dir)
    enriched = enriched_history(spark, data_dir, T)
    agg = enriched.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce("is_own_trademark", F.lit(0))).alias("own"),
        F.sum(F.coalesce("is_alcohol", F.lit(0))).alias("alc"))
    return agg.select("client_id", (F.col("own") / F.col("n")).alias("own_trademark_share"),
                      (F.col("alc") / F.col("n")).alias("alcohol_share"))


def recent_windows(spark: SparkSession, data_dir: str, windows=fe.DEFAULT_WINDOWS) -> DataFrame:
    """Spend, receipts and distinct products per client in each look-back window."""
    prof = _profile(spark, data_dir, PRODUCT, RECEIPT, windows=windows)
    return prof.select("client_id", *fe.window_columns(windows))


def recent_windows_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window features for caller-chosen look-backs, here 14 and 60 days."""
    return recent_windows(spark, data_dir, windows=(14, 60))


def basket_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line, per-receipt and per-day averages and product variety per client."""
    return _profile(spark, data_dir, PRODUCT, RECEIPT, DAY).select("client_id", *fe.RATIO_COLUMNS)


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scaled total spend and receipt count per client."""
    return _profile(spark, data_dir, RECEIPT).select("client_id", *fe.LOG_COLUMNS)


def spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio of 30-day to 90-day spend per client."""
    return _profile(spark, data_dir, LINE).select("client_id", "spend_trend_30_to_90")


def quantile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for clients at or above the exact 75th percentile of four purchase measures."""
    measures = _profile(spark, data_dir, PRODUCT, RECEIPT).select("client_id", *fe.SEGMENT_SOURCES.values())
    prof = measures.checkpoint(eager=True)
    thresholds = fe.segment_thresholds(prof)
    return prof.select("client_id", *fe.segment_flags(prof, thresholds))


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 38-column purchase profile per client as of the campaign date."""
    T = campaign_instant_of(spark, data_dir)
    return fe.purchase_features(read_table(spark, data_dir, "purchase_lines"),
                                read_table(spark, data_dir, "product_catalog"), T)


def population_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test populations stacked and tagged by split."""
    return population_union(read_table(spark, data_dir, "campaign_train"),
                            read_table(spark, data_dir, "campaign_test"))


def assemble_store(tables: Mapping[str, DataFrame], T: dt.datetime | None = None, purchases: DataFrame | None = None,
                   age_median: float | None = None) -> DataFrame:
    """The 52-column store for both splits from the five raw tables, as a lazy DataFrame.

    Features are as of ``T``, by default the campaign date. Purchase features and the median age are computed unless given.
    """
    for name, df in tables.items():
        if name != "product_catalog":
            require_columns(df, ["client_id"], name)
    T = T or fe.campaign_instant(tables["members"])
    clients = fe.client_features(tables["members"], T, age_median=age_median)
    if purchases is None:
        purchases = fe.purchase_features(tables["purchase_lines"], tables["product_catalog"], T)
    population = population_union(tables["campaign_train"], tables["campaign_test"])
    return assemble_feature_store(population, clients, purchases).select(*FEATURE_STORE_COLUMNS)


def build_feature_store(spark: SparkSession, data_dir: str, T: dt.datetime | None = None) -> DataFrame:
    """`assemble_store` over the tables of a folder."""
    return assemble_store({n: read_table(spark, data_dir, n) for n in SCHEMAS}, T)


def write_feature_store(store: DataFrame, path: str) -> str:
    """Write the store as Parquet partitioned by split, replacing what is there."""
    return write_parquet(store, path, partition_by=SPLIT_COL)


def read_feature_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a written store back with its columns in store order."""
    return read_parquet(spark, path, FEATURE_STORE_COLUMNS)


def write_new_feature_store(spark: SparkSession, data_dir: str, output: str | None = None) -> str:
    """Build the store and write it, partitioned by split, to ``output``, replacing what is there; return the folder.

    Without ``output`` a new run folder is used.
    """
    path = output or new_run_dir(spark, "feature-store")
    write_feature_store(build_feature_store(spark, data_dir), path)
    return path


def feature_store(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build the 52-column store, write it partitioned by split and return the written copy."""
    return read_feature_store(spark, write_new_feature_store(spark, data_dir, output))


BACKFILL_DATES = (dt.datetime(2023, 5, 1), dt.datetime(2023, 6, 1), dt.datetime(2023, 7, 1))


def stores_as_of(tables: Mapping[str, DataFrame], dates: Sequence[dt.datetime], windows: Sequence[int] = fe.DEFAULT_WINDOWS) -> list[DataFrame]:
    """The feature store as of each date, in order of dates, with the date as campaign_date.

    The purchase log is shuffled once for all dates: a task sums its clients' lines between the
    dates, and each date adds up the sums before it. A date without purchase history raises an error.
    """
    ensure_checkpoint_dir(tables["purchase_lines"].sparkSession)
    dates = sorted(set(dates))
    catalog = fe.catalog_side(tables["product_catalog"])

    def totals(lines: DataFrame, deal: Sequence) -> DataFrame:
        sums = before_each(ledger(lines, dates, windows, deal=deal), dates, "campaign_date")
        return client_totals(item_totals(sums, "campaign_date", windows), "campaign_date", windows, catalog)

    bases = per_client(fe.history_lines(tables["purchase_lines"], dates[-1]), ALL_KINDS, totals).checkpoint()
    median = fe.median_age(tables["members"])
    stores = []
    for T in dates:
        base = bases.where(F.col("campaign_date") == ntz_literal(T))
        store = assemble_store(tables, T, fe.finish_profile(base, T, windows), median)
        stores.append(store.withColumn("campaign_date", ntz_literal(T)))
    return stores


def feature_store_backfill(spark: SparkSession, data_dir: str, dates=BACKFILL_DATES, output: str | None = None) -> DataFrame:
    """The feature store as of each of several dates, written partitioned by date and read back.

    A rerun replaces what ``output`` holds; without it a new run folder is used.
    """
    stores = stores_as_of({n: read_table(spark, data_dir, n) for n in SCHEMAS}, dates)
    path = output or new_run_dir(spark, "backfill")
    write_parquet(reduce(DataFrame.unionByName, stores), path, partition_by="campaign_date")
    date = F.col("campaign_date").cast("string").cast("timestamp_ntz").alias("campaign_date")
    return spark.read.parquet(path).select(date, *FEATURE_STORE_COLUMNS)


def feature_store_from_csv(spark: SparkSession, paths: Mapping[str, str], output: str, names: Mapping[str, str] | None = None) -> DataFrame:
    """Build the feature store from CSV files and write it to ``output``, partitioned by split; return the written copy.

    ``paths`` gives a file or folder for each raw table. ``names`` maps standard
    column names, such as client_id or purchase_sum, to those in the files; store columns
    that come from such a column keep the caller's name. A rerun replaces what ``output`` holds. See
    :func:`liftwright.sources.read_csv_table` for how fields are read. The purchase log is parsed once and kept as Parquet in a new run folder.
    """
    names = names or {}
    columns = [names.get(c, c) for c in FEATURE_STORE_COLUMNS]
    if repeated := {c for c in columns if columns.count(c) > 1}:
        raise ValueError(f"store columns need names of their own, but {sorted(repeated)} would occur twice")
    tables = {n: read_csv_table(spark, paths[n], n, names) for n in SCHEMAS}
    lines = write_parquet(tables["purchase_lines"], new_run_dir(spark, "csv-lines"))
    store = assemble_store(tables | {"purchase_lines": read_parquet(spark, lines)})
    write_parquet(store.toDF(*columns), output, partition_by=names.get(SPLIT_COL, SPLIT_COL))
    return read_parquet(spark, output, [f"`{c}`" for c in columns])


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store twice to one place (the second write replaces the first) and read it back."""
    store = build_feature_store(spark, data_dir).checkpoint(eager=True)
    path = new_run_dir(spark, "roundtrip")
    write_feature_store(store, path)
    write_feature_store(store, path)
    return read_feature_store(spark, path)


def train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training split of the feature store, the table the models fit on."""
    return split_filter(feature_store(spark, data_dir), "train")


def experiment_frame_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment frame with text nulls as 'missing' and number nulls as 0."""
    from liftwright.plans.experiment import experiment_frame
    return typed_fill(experiment_frame(spark, data_dir))
