-- One row per master row and day of its cohort.
SELECT user_id, cohort_code,
       start_date + unnest(range(end_date - start_date + 1))::INT AS calendar_day
FROM {{etl_master_refresh}}
WHERE start_date <= end_date
