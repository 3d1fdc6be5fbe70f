-- The different joined rows whose key is filled and has no other row.
SELECT *
FROM (SELECT DISTINCT * FROM {{joined_rows}})
WHERE user_id IS NOT NULL AND opportunity_code IS NOT NULL AND cohort_code IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY user_id, opportunity_code, cohort_code) = 1
