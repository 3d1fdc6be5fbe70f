SELECT count(*) AS total_rows,
       count(*) - count(user_id || opportunity_code || cohort_code) AS nulls_in_critical,
       count(*) FILTER (place_in_key = 2) AS duplicate_rows,
       count(*) FILTER (start_date > end_date) AS invalid_dates,
       count(*) FILTER (greatest(birth_date, apply_date) > TIMESTAMP '2025-07-01') AS future_dates
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY user_id, opportunity_code, cohort_code) AS place_in_key
    FROM {{master_extract}}
)
