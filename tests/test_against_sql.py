"""Every job that has reference SQL agrees with it, on the odd tables and the smallest scale."""

import pytest

from liftwright.plans import data_checks as dc
from liftwright.plans import experiment as ex
from liftwright.plans import experiment_sql as exsql
from liftwright.plans import features as fe
from liftwright.plans import features_sql as fsql
from liftwright.plans import profiling as pr
from liftwright.plans import profiling_sql as prsql
from oracle import compare, run_sql

CASES = {
    "join_key_check": (dc.join_key_check, dc.JOIN_KEY_SQL),
    "receipt_reconciliation": (dc.receipt_reconciliation, dc.RECEIPT_SQL),
    "campaign_revenue_effect": (dc.campaign_revenue_effect, dc.REVENUE_SQL),
    "campaign_date": (fe.campaign_date, fsql.CAMPAIGN_DATE_SQL),
    "members_scan": (fe.members_scan_job, fsql.MEMBERS_SCAN_SQL),
    "client_features": (fe.client_features, fsql.CLIENT_FEATURES_SQL),
    "client_tenure": (fe.client_tenure, fsql.CLIENT_TENURE_SQL),
    "client_demographics": (fe.client_demographics, fsql.CLIENT_DEMOGRAPHICS_SQL),
    "point_in_time_filter": (fe.point_in_time_filter, fsql.POINT_IN_TIME_SQL),
    "purchase_totals": (fe.purchase_totals, fsql.PURCHASE_TOTALS_SQL),
    "purchase_distincts": (fe.purchase_distincts, fsql.PURCHASE_DISTINCTS_SQL),
    "purchase_recency": (fe.purchase_recency, fsql.PURCHASE_RECENCY_SQL),
    "top_category_share": (fe.top_category_share, fsql.TOP_CATEGORY_SHARE_SQL),
    "product_flag_shares": (fe.product_flag_shares, fsql.PRODUCT_FLAG_SHARES_SQL),
    "recent_windows": (fe.recent_windows, fsql.RECENT_WINDOWS_SQL),
    "recent_windows_custom": (fe.recent_windows_custom, fsql.RECENT_WINDOWS_CUSTOM_SQL),
    "basket_ratios": (fe.basket_ratios, fsql.BASKET_RATIOS_SQL),
    "log_features": (fe.log_features, fsql.LOG_FEATURES_SQL),
    "spend_trend": (fe.spend_trend, fsql.SPEND_TREND_SQL),
    "quantile_segments": (fe.quantile_segments, fsql.QUANTILE_SEGMENTS_SQL),
    "purchase_features": (fe.purchase_features, fsql.PURCHASE_FEATURES_SQL),
    "population_union": (fe.population_union_job, fsql.POPULATION_UNION_SQL),
    "feature_store": (fe.feature_store, fsql.FEATURE_STORE_SQL),
    "parquet_roundtrip": (fe.parquet_roundtrip, fsql.FEATURE_STORE_SQL),
    "table_overview": (pr.table_overview, prsql.TABLE_OVERVIEW_SQL),
    "raw_table_profiles": (pr.raw_table_profiles, prsql.TABLE_PROFILES_SQL),
    "data_dictionary": (pr.data_dictionary, prsql.DATA_DICTIONARY_SQL),
    "members_missing_report": (pr.members_missing_report,
                               prsql.missing_report_sql("members", prsql.MEMBERS_COLUMNS)),
    "product_missing_report": (pr.product_missing_report,
                               prsql.missing_report_sql("product_catalog", prsql.PRODUCT_COLUMNS)),
    "purchase_log_overview": (pr.purchase_log_overview, prsql.PURCHASE_LOG_OVERVIEW_SQL),
    "experiment_frame": (ex.experiment_frame, exsql.EXPERIMENT_FRAME_SQL),
    "typed_fill": (fe.experiment_frame_fill, exsql.TYPED_FILL_SQL),
    "treatment_distribution": (ex.treatment_distribution, exsql.TREATMENT_DISTRIBUTION_SQL),
    "conversion_by_group": (ex.conversion_by_group, exsql.CONVERSION_BY_GROUP_SQL),
    "observed_uplift": (ex.observed_uplift, exsql.OBSERVED_UPLIFT_SQL),
    "smd_report": (ex.smd_report, exsql.SMD_REPORT_SQL),
    "gender_by_treatment": (ex.gender_by_treatment, exsql.GENDER_BY_TREATMENT_SQL),
    "age_summary_by_treatment": (ex.age_summary_by_treatment, exsql.AGE_SUMMARY_SQL),
    "conversion_interval": (ex.conversion_interval, exsql.CONVERSION_INTERVAL_SQL),
    "experiment_summary": (ex.experiment_summary, exsql.EXPERIMENT_SUMMARY_SQL),
    "impute_median": (ex.impute_median, exsql.IMPUTE_MEDIAN_SQL),
    "impute_mode": (ex.impute_mode, exsql.IMPUTE_MODE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    fn, sql = CASES[name]
    compare(fn(spark, odd), run_sql(odd, sql))


@pytest.mark.parametrize("name", ["purchase_features", "feature_store", "client_features", "table_overview"])
def test_smallest_scale(spark, sf0001, name):
    fn, sql = CASES[name]
    compare(fn(spark, sf0001), run_sql(sf0001, sql))
