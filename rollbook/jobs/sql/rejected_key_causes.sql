SELECT user_id, opportunity_code, cohort_code,
       if(opportunity_code IS NULL, 'null_key', 'conflicting_key') AS reason,
       count(*) AS rejected_rows,
       count(DISTINCT (apply_date, status)) > 1 AS enrollments_differ,
       count(DISTINCT (country, degree, institution, major)) > 1 AS profiles_differ,
       count(DISTINCT (opportunity_name, category, tracking_questions)) > 1 AS listings_differ,
       count(DISTINCT (start_date, end_date, size)) > 1 AS schedules_differ
FROM ({{master_extract}} EXCEPT {{etl_master_refresh}})
GROUP BY user_id, opportunity_code, cohort_code
