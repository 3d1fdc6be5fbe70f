SELECT *, row_number() OVER identical AS row_num, count(*) OVER identical AS copies
FROM enrollments
WINDOW identical AS (PARTITION BY enrollment_id, learner_id, assigned_cohort, apply_date, status)
QUALIFY row_num > 1
