SELECT *, count(*) OVER application AS group_rows
FROM {{clean_enrollments}}
WINDOW application AS (PARTITION BY enrollment_id, learner_id, assigned_cohort)
QUALIFY row_number() OVER (
    application ORDER BY {{instant(apply_date)}} DESC NULLS LAST,
                         status DESC NULLS LAST, apply_date DESC NULLS LAST) = 1
