WITH verdicts AS (
    SELECT user_id, opportunity_code, cohort_code,
           NOT {{well_formed_uuid(user_id)}} AS bad_uuid,
           user_id || opportunity_code || cohort_code IS NULL AS null_key,
           count(*) OVER (PARTITION BY user_id, opportunity_code, cohort_code) > 1 AS duplicate_key,
           start_date > end_date AS date_order,
           greatest(birth_date, apply_date) > TIMESTAMP '2025-07-01' AS future_date,
           gender IS NULL AS missing_gender,
           city IS NULL AS missing_city,
           country IS NULL AS missing_country,
           coalesce(size, 0) <= 0 AS bad_size
    FROM {{master_extract}}
)
SELECT rule, user_id, opportunity_code, cohort_code, count(*) AS row_count
FROM verdicts
UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (user_id, opportunity_code, cohort_code))))
WHERE broken
GROUP BY ALL
