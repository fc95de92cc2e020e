"""Reference SQL (DuckDB dialect) stating what the feature jobs return.

Each constant is a query over the raw tables registered as views under their
own names (``members``, ``product_catalog``, ``purchase_lines``,
``campaign_train``, ``campaign_test``). The test suite runs them in DuckDB and
compares the Spark results with them.
"""

# Text to timestamp under the ISO-only rule; `{c}` is the text column.
_PARSE = (r"CASE WHEN regexp_full_match(regexp_replace({c}, '^\s+|\s+$', '', 'g'), "
          r"'\d{{4}}-\d{{2}}-\d{{2}}([ T]\d{{2}}:\d{{2}}:\d{{2}})?') "
          r"THEN try_cast(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END")


def _parse(c: str) -> str:
    return _PARSE.format(c=c)


def _days(later: str, earlier: str) -> str:
    return f"CAST(floor((epoch_us({later}) - epoch_us({earlier})) / 86400000000.0) AS BIGINT)"


def _dec(c: str) -> str:
    return f"CAST(coalesce({c}, 0) AS DECIMAL(22,6))"


CAMPAIGN_CTE = f"""
campaign AS (
  SELECT coalesce(CAST(CAST(max({_parse('first_issue_date')}) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP),
                  TIMESTAMP '2019-03-15 00:00:00') AS t
  FROM members
)"""

CAMPAIGN_DATE_SQL = f"WITH {CAMPAIGN_CTE}\nSELECT t AS campaign_date FROM campaign"

CLIENT_FEATURES_CTE = f"""
parsed_members AS (
  SELECT client_id, {_parse('first_issue_date')} AS issue, {_parse('first_redeem_date')} AS redeem,
         age, gender
  FROM members
),
age_median AS (SELECT quantile_cont(age, 0.5) AS m FROM members),
client_features AS (
  SELECT client_id,
         coalesce(age, (SELECT m FROM age_median)) AS age,
         coalesce(gender, 'U') AS gender,
         {_days('c.t', 'issue')} AS days_since_first_issue,
         {_days('c.t', 'redeem')} AS days_since_first_redeem,
         CAST(redeem IS NOT NULL AS INTEGER) AS has_redeem_history,
         {_days('redeem', 'issue')} AS issue_to_redeem_days,
         CAST(age IS NULL AS INTEGER) AS age_missing,
         CAST(coalesce(gender, 'U') = 'F' AS INTEGER) AS gender_is_female,
         CAST(coalesce(gender, 'U') = 'M' AS INTEGER) AS gender_is_male,
         CAST(coalesce(gender, 'U') = 'U' AS INTEGER) AS gender_is_unknown
  FROM parsed_members CROSS JOIN campaign c
)"""

CLIENT_FEATURES_SQL = f"WITH {CAMPAIGN_CTE},{CLIENT_FEATURES_CTE}\nSELECT * FROM client_features"

CLIENT_TENURE_SQL = (f"WITH {CAMPAIGN_CTE},{CLIENT_FEATURES_CTE}\n"
                     "SELECT client_id, days_since_first_issue, days_since_first_redeem, issue_to_redeem_days, "
                     "has_redeem_history FROM client_features")

CLIENT_DEMOGRAPHICS_SQL = (f"WITH {CAMPAIGN_CTE},{CLIENT_FEATURES_CTE}\n"
                           "SELECT client_id, age, age_missing, gender, gender_is_female, gender_is_male, "
                           "gender_is_unknown FROM client_features")

MEMBERS_SCAN_SQL = (f"SELECT client_id, {_parse('first_issue_date')} AS first_issue_date, "
                    f"{_parse('first_redeem_date')} AS first_redeem_date, age, gender FROM members")

POINT_IN_TIME_SQL = (f"WITH {CAMPAIGN_CTE}\nSELECT p.* FROM purchase_lines p, campaign c "
                     "WHERE p.transaction_datetime < c.t")

PURCHASE_ENRICHMENT_SQL = f"""WITH {CAMPAIGN_CTE}
SELECT p.client_id, p.transaction_id, p.transaction_datetime, p.store_id, p.product_id, p.purchase_sum,
       p.product_quantity, k.level_1, k.is_own_trademark, k.is_alcohol,
       CAST(p.transaction_datetime AS DATE) AS date_only,
       {_days('c.t', 'p.transaction_datetime')} AS days_before_campaign,
       coalesce(p.regular_points_received, 0) + coalesce(p.express_points_received, 0) AS points_received,
       coalesce(p.regular_points_spent, 0) + coalesce(p.express_points_spent, 0) AS points_spent
FROM purchase_lines p CROSS JOIN campaign c LEFT JOIN product_catalog k ON p.product_id = k.product_id
WHERE p.transaction_datetime < c.t"""


def _window_aggs(windows) -> str:
    parts = []
    for w in windows:
        parts.append(f"CAST(sum(CASE WHEN d <= {w} THEN {_dec('purchase_sum')} ELSE 0 END) AS DOUBLE) "
                     f"AS spent_last_{w}d")
        parts.append(f"count(DISTINCT CASE WHEN d <= {w} THEN transaction_id END) AS trx_last_{w}d")
        parts.append(f"count(DISTINCT CASE WHEN d <= {w} THEN product_id END) AS unique_products_last_{w}d")
    return ",\n         ".join(parts)


def _window_cols(windows) -> str:
    return ", ".join(f"spent_last_{w}d, trx_last_{w}d, unique_products_last_{w}d" for w in windows)


def purchase_profile_cte(windows=(7, 30, 90)) -> str:
    """CTEs from history lines to the finished purchase features, for the given windows."""
    trend = ("CASE WHEN spent_last_90d <> 0 AND isfinite(spent_last_30d / spent_last_90d) "
             "THEN spent_last_30d / spent_last_90d END AS spend_trend_30_to_90,"
             if 30 in windows and 90 in windows else "")
    return f"""
history AS (
  SELECT p.*, k.level_1, k.is_own_trademark, k.is_alcohol, {_days('c.t', 'p.transaction_datetime')} AS d
  FROM purchase_lines p CROSS JOIN campaign c LEFT JOIN product_catalog k ON p.product_id = k.product_id
  WHERE p.client_id IS NOT NULL AND p.transaction_datetime < c.t
),
category_top AS (
  SELECT client_id, max(n) AS top_n
  FROM (SELECT client_id, level_1, count(*) AS n FROM history WHERE level_1 IS NOT NULL GROUP BY 1, 2)
  GROUP BY 1
),
base AS (
  SELECT client_id,
         count(*) AS rows_cnt,
         CAST(sum({_dec('purchase_sum')}) AS DOUBLE) AS total_spent,
         CAST(sum({_dec('product_quantity')}) AS DOUBLE) AS total_quantity,
         CAST(sum({_dec('regular_points_received')} + {_dec('express_points_received')}) AS DOUBLE)
           AS total_points_received,
         CAST(sum({_dec('regular_points_spent')} + {_dec('express_points_spent')}) AS DOUBLE) AS total_points_spent,
         CAST(sum({_dec('trn_sum_from_iss')}) AS DOUBLE) AS total_trn_sum_from_iss,
         CAST(sum({_dec('trn_sum_from_red')}) AS DOUBLE) AS total_trn_sum_from_red,
         count(DISTINCT transaction_id) AS transaction_cnt,
         count(DISTINCT product_id) AS unique_product_cnt,
         count(DISTINCT store_id) AS unique_store_cnt,
         count(DISTINCT CAST(transaction_datetime AS DATE)) AS active_days,
         min(transaction_datetime) AS first_ts,
         max(transaction_datetime) AS last_ts,
         sum(coalesce(is_own_trademark, 0)) AS own_lines,
         sum(coalesce(is_alcohol, 0)) AS alcohol_lines,
         {_window_aggs(windows)}
  FROM history GROUP BY client_id
),
profile AS (
  SELECT b.client_id, rows_cnt, total_spent, total_quantity, total_points_received, total_points_spent,
         total_trn_sum_from_iss, total_trn_sum_from_red, transaction_cnt, unique_product_cnt, unique_store_cnt,
         active_days,
         {_days('c.t', 'last_ts')} AS days_since_last_purchase,
         {_days('last_ts', 'first_ts')} AS period_days,
         CAST(ct.top_n AS DOUBLE) / rows_cnt AS category_top1_share,
         CAST(own_lines AS DOUBLE) / rows_cnt AS own_trademark_share,
         CAST(alcohol_lines AS DOUBLE) / rows_cnt AS alcohol_share,
         {_window_cols(windows)},
         total_spent / rows_cnt AS avg_spent_per_line,
         CASE WHEN transaction_cnt > 0 THEN total_spent / transaction_cnt END AS avg_spent_per_transaction,
         total_quantity / rows_cnt AS avg_qty_per_line,
         CASE WHEN transaction_cnt > 0 THEN CAST(rows_cnt AS DOUBLE) / transaction_cnt END
           AS avg_lines_per_transaction,
         CASE WHEN active_days > 0 THEN CAST(transaction_cnt AS DOUBLE) / active_days END
           AS purchase_frequency_per_active_day,
         CAST(unique_product_cnt AS DOUBLE) / rows_cnt AS category_diversity_proxy,
         CASE WHEN total_spent > -1 THEN ln(1 + total_spent) END AS log_total_spent,
         ln(1 + transaction_cnt) AS log_transaction_cnt,
         {trend}
         1 AS _end
  FROM base b CROSS JOIN campaign c LEFT JOIN category_top ct ON b.client_id = ct.client_id
),
thresholds AS (
  SELECT quantile_cont(total_spent, 0.75) AS p_spent,
         quantile_cont(days_since_last_purchase, 0.75) AS p_recency,
         quantile_cont(transaction_cnt, 0.75) AS p_trx,
         quantile_cont(unique_product_cnt, 0.75) AS p_products
  FROM profile
),
purchase_features AS (
  SELECT p.* EXCLUDE (_end),
         CAST(total_spent >= p_spent AS INTEGER) AS high_value_user,
         CAST(days_since_last_purchase >= p_recency AS INTEGER) AS inactive_user,
         CAST(transaction_cnt >= p_trx AS INTEGER) AS frequent_user,
         CAST(unique_product_cnt >= p_products AS INTEGER) AS diverse_user
  FROM profile p CROSS JOIN thresholds
)"""


def _from_profile(select: str, windows=(7, 30, 90)) -> str:
    return f"WITH {CAMPAIGN_CTE},{purchase_profile_cte(windows)}\n{select}"


PURCHASE_FEATURES_SQL = _from_profile("SELECT * FROM purchase_features")
PURCHASE_TOTALS_SQL = _from_profile(
    "SELECT client_id, rows_cnt, total_spent, total_quantity, total_points_received, total_points_spent, "
    "total_trn_sum_from_iss, total_trn_sum_from_red FROM purchase_features")
PURCHASE_DISTINCTS_SQL = _from_profile(
    "SELECT client_id, transaction_cnt, unique_product_cnt, unique_store_cnt, active_days FROM purchase_features")
PURCHASE_RECENCY_SQL = _from_profile("SELECT client_id, days_since_last_purchase, period_days FROM purchase_features")
TOP_CATEGORY_SHARE_SQL = _from_profile("SELECT client_id, category_top1_share FROM purchase_features")
PRODUCT_FLAG_SHARES_SQL = _from_profile("SELECT client_id, own_trademark_share, alcohol_share FROM purchase_features")
RECENT_WINDOWS_SQL = _from_profile(f"SELECT client_id, {_window_cols((7, 30, 90))} FROM purchase_features")
RECENT_WINDOWS_CUSTOM_SQL = _from_profile(f"SELECT client_id, {_window_cols((14, 60))} FROM profile", (14, 60))
BASKET_RATIOS_SQL = _from_profile(
    "SELECT client_id, avg_spent_per_line, avg_spent_per_transaction, avg_qty_per_line, avg_lines_per_transaction, "
    "purchase_frequency_per_active_day, category_diversity_proxy FROM purchase_features")
LOG_FEATURES_SQL = _from_profile("SELECT client_id, log_total_spent, log_transaction_cnt FROM purchase_features")
SPEND_TREND_SQL = _from_profile("SELECT client_id, spend_trend_30_to_90 FROM purchase_features")
QUANTILE_SEGMENTS_SQL = _from_profile(
    "SELECT client_id, high_value_user, inactive_user, frequent_user, diverse_user FROM purchase_features")

POPULATION_UNION_SQL = """
SELECT client_id, treatment_flg, target, 'train' AS dataset_split FROM campaign_train
UNION ALL
SELECT client_id, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), 'test' FROM campaign_test"""

_STORE_CTE = f"""WITH {CAMPAIGN_CTE},{CLIENT_FEATURES_CTE},{purchase_profile_cte()},
population AS ({POPULATION_UNION_SQL}
),
joined AS (
  SELECT pop.client_id, pop.treatment_flg, pop.target, pop.dataset_split,
         cf.* EXCLUDE (client_id), pf.* EXCLUDE (client_id)
  FROM population pop
  LEFT JOIN client_features cf ON pop.client_id = cf.client_id
  LEFT JOIN purchase_features pf ON pop.client_id = pf.client_id
)"""

# Columns of the store in order; text columns are filled with 'missing', the rest with 0.
STORE_TEXT_COLUMNS = ("client_id", "dataset_split", "gender")
STORE_COLUMNS = (
    "client_id", "treatment_flg", "target", "dataset_split", "age", "gender", "days_since_first_issue",
    "days_since_first_redeem", "has_redeem_history", "issue_to_redeem_days", "age_missing", "gender_is_female",
    "gender_is_male", "gender_is_unknown", "rows_cnt", "total_spent", "total_quantity", "total_points_received",
    "total_points_spent", "total_trn_sum_from_iss", "total_trn_sum_from_red", "transaction_cnt",
    "unique_product_cnt", "unique_store_cnt", "active_days", "days_since_last_purchase", "period_days",
    "category_top1_share", "own_trademark_share", "alcohol_share", "spent_last_7d", "trx_last_7d",
    "unique_products_last_7d", "spent_last_30d", "trx_last_30d", "unique_products_last_30d", "spent_last_90d",
    "trx_last_90d", "unique_products_last_90d", "avg_spent_per_line", "avg_spent_per_transaction",
    "avg_qty_per_line", "avg_lines_per_transaction", "purchase_frequency_per_active_day",
    "category_diversity_proxy", "log_total_spent", "log_transaction_cnt", "spend_trend_30_to_90",
    "high_value_user", "inactive_user", "frequent_user", "diverse_user",
)


def _fill_value(c: str) -> str:
    return "'missing'" if c in STORE_TEXT_COLUMNS else "0"


def _filled(c: str) -> str:
    return f"coalesce({c}, {_fill_value(c)}) AS {c}"


FEATURE_STORE_SQL = _STORE_CTE + "\nSELECT " + ", ".join(_filled(c) for c in STORE_COLUMNS) + " FROM joined"

TRAIN_SPLIT_SQL = f"SELECT * FROM ({FEATURE_STORE_SQL}) WHERE dataset_split = 'train'"
