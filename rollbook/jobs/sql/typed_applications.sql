-- Cleaned enrollments with the user key and the application time as an instant.
SELECT replace(enrollment_id, 'Learner#', '') AS user_id, learner_id AS opportunity_id,
       assigned_cohort AS cohort_code, {{instant(apply_date)}} AS applied_at, status
FROM {{clean_enrollments}}
