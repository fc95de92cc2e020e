"""Reference SQL (DuckDB dialect) stating what the experiment jobs return."""

from liftwright.plans.features_sql import _days, _parse

EXPERIMENT_FRAME_CTE = f"""
joined AS (
  SELECT t.client_id, t.treatment_flg, t.target,
         {_parse('m.first_issue_date')} AS first_issue_date,
         {_parse('m.first_redeem_date')} AS first_redeem_date,
         m.age, m.gender
  FROM campaign_train t LEFT JOIN members m ON t.client_id = m.client_id
),
frame_date AS (SELECT CAST(CAST(max(first_issue_date) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS t FROM joined),
frame AS (
  SELECT j.*, {_days('d.t', 'j.first_issue_date')} AS days_since_first_issue,
         {_days('d.t', 'j.first_redeem_date')} AS days_since_first_redeem,
         CAST(j.first_redeem_date IS NOT NULL AS INTEGER) AS has_redeem_history
  FROM joined j CROSS JOIN frame_date d
)"""

EXPERIMENT_FRAME_SQL = f"WITH {EXPERIMENT_FRAME_CTE}\nSELECT * FROM frame"

TYPED_FILL_SQL = f"""WITH {EXPERIMENT_FRAME_CTE}
SELECT client_id, coalesce(treatment_flg, 0) AS treatment_flg, coalesce(target, 0) AS target,
       first_issue_date, first_redeem_date, coalesce(age, 0) AS age, coalesce(gender, 'missing') AS gender,
       coalesce(days_since_first_issue, 0) AS days_since_first_issue,
       coalesce(days_since_first_redeem, 0) AS days_since_first_redeem,
       coalesce(has_redeem_history, 0) AS has_redeem_history
FROM frame"""

TREATMENT_DISTRIBUTION_SQL = """
SELECT treatment_flg AS treatment, count(*) AS count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM campaign_train) AS share
FROM campaign_train GROUP BY treatment_flg ORDER BY count DESC"""

CONVERSION_BY_GROUP_SQL = """
SELECT treatment_flg, avg(target) AS conversion_rate, count(target) AS count,
       CAST(coalesce(sum(target), 0) AS BIGINT) AS positives
FROM campaign_train WHERE treatment_flg IS NOT NULL GROUP BY treatment_flg"""

OBSERVED_UPLIFT_SQL = """
SELECT avg(CASE WHEN treatment_flg = 1 THEN target END) - avg(CASE WHEN treatment_flg = 0 THEN target END)
       AS observed_uplift
FROM campaign_train"""


def _smd(feature: str) -> str:
    x1 = f"CASE WHEN treatment_flg = 1 THEN CAST({feature} AS DOUBLE) END"
    x0 = f"CASE WHEN treatment_flg = 0 THEN CAST({feature} AS DOUBLE) END"
    pooled = f"sqrt((coalesce(var_samp({x1}), 'NaN'::DOUBLE) + coalesce(var_samp({x0}), 'NaN'::DOUBLE)) / 2)"
    return (f"SELECT '{feature}' AS feature, CASE WHEN count({x1}) = 0 OR count({x0}) = 0 THEN NULL "
            f"WHEN isnan({pooled}) OR {pooled} = 0 THEN 0.0 "
            f"ELSE (avg({x1}) - avg({x0})) / {pooled} END AS smd FROM frame")


BALANCE = ["age", "days_since_first_issue", "days_since_first_redeem", "has_redeem_history"]

STANDARDIZED_MEAN_DIFF_SQL = f"WITH {EXPERIMENT_FRAME_CTE}\n{_smd('age')}"

SMD_REPORT_SQL = (f"WITH {EXPERIMENT_FRAME_CTE}\nSELECT feature, smd, abs(smd) AS abs_smd FROM (\n"
                  + "\nUNION ALL\n".join(_smd(f) for f in BALANCE) + "\n) ORDER BY abs_smd DESC NULLS LAST")

GENDER_BY_TREATMENT_SQL = f"""WITH {EXPERIMENT_FRAME_CTE}
SELECT treatment_flg, gender, count(*) AS count FROM frame
WHERE treatment_flg IS NOT NULL AND gender IS NOT NULL GROUP BY 1, 2"""

AGE_SUMMARY_SQL = f"""WITH {EXPERIMENT_FRAME_CTE}
SELECT treatment_flg, count(age) AS count, avg(age) AS mean, stddev_samp(age) AS std, min(age) AS min,
       quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50, quantile_cont(age, 0.75) AS p75,
       max(age) AS max
FROM frame WHERE treatment_flg IS NOT NULL GROUP BY treatment_flg"""

CONVERSION_INTERVAL_SQL = """
SELECT treatment_flg, count(target) AS n, avg(target) AS mean,
       CASE WHEN count(target) >= 2 THEN avg(target) - 1.96 * stddev_samp(target) / sqrt(count(target)) END AS lower,
       CASE WHEN count(target) >= 2 THEN avg(target) + 1.96 * stddev_samp(target) / sqrt(count(target)) END AS upper
FROM campaign_train WHERE treatment_flg IS NOT NULL GROUP BY treatment_flg"""

EXPERIMENT_SUMMARY_SQL = """
SELECT treatment_flg, count(*) AS clients, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM campaign_train) AS share,
       avg(target) AS conversion_rate, CAST(coalesce(sum(target), 0) AS BIGINT) AS positives
FROM campaign_train WHERE treatment_flg IS NOT NULL GROUP BY treatment_flg"""

IMPUTE_MEDIAN_SQL = f"""WITH {EXPERIMENT_FRAME_CTE}
SELECT client_id,
       coalesce(CAST(age AS DOUBLE), (SELECT quantile_cont(age, 0.5) FROM frame)) AS age,
       coalesce(CAST(days_since_first_issue AS DOUBLE),
                (SELECT quantile_cont(days_since_first_issue, 0.5) FROM frame)) AS days_since_first_issue,
       coalesce(CAST(days_since_first_redeem AS DOUBLE),
                (SELECT quantile_cont(days_since_first_redeem, 0.5) FROM frame)) AS days_since_first_redeem
FROM frame"""

IMPUTE_MODE_SQL = f"""WITH {EXPERIMENT_FRAME_CTE},
mode_gender AS (
  SELECT gender FROM frame WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender ASC LIMIT 1
)
SELECT client_id, coalesce(gender, (SELECT gender FROM mode_gender)) AS gender FROM frame"""
