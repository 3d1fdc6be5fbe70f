WITH winners AS (
    SELECT * FROM {{cleaned_enrollments_of(enrollment_updates)}}
    WHERE enrollment_id <> '' AND learner_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY enrollment_id, learner_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT enrollment_id, learner_id, assigned_cohort, apply_date, status, update_id
FROM winners WHERE change_type <> 'delete'
UNION ALL BY NAME
SELECT * FROM {{clean_enrollments}} ANTI JOIN winners USING (enrollment_id, learner_id)
