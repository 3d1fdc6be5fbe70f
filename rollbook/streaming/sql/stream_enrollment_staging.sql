WITH changes AS {{enrollment_changes}}
SELECT update_id, change_type, user_id, learner_id AS opportunity_id,
       assigned_cohort AS cohort_code, {{instant(cleaned.apply_date)}} AS apply_date, status,
       CASE WHEN (user_id IN (SELECT user_id FROM accounts)) IS NOT TRUE THEN 'unknown_user'
            WHEN (learner_id IN (SELECT opportunity_id FROM opportunities)) IS NOT TRUE
                THEN 'unknown_opportunity'
            WHEN assigned_cohort IS NOT NULL
             AND (assigned_cohort IN (SELECT cohort_code FROM cohorts)) IS NOT TRUE
                THEN 'unknown_cohort'
            WHEN cleaned.apply_date IS NOT NULL AND {{instant(cleaned.apply_date)}} IS NULL
                THEN 'bad_date'
            ELSE 'accepted' END AS verdict
FROM {{cleaned_enrollments_of(changes)}} AS cleaned
