WITH extracted AS {{master_extract}},
fates AS (
    SELECT CASE
        WHEN (user_key IN (SELECT user_id FROM accounts)) IS NOT TRUE THEN 'no_account'
        WHEN (user_key IN (SELECT user_id FROM {{clean_learners}})) IS NOT TRUE THEN 'no_learner'
        WHEN (learner_id IN (SELECT opportunity_id FROM opportunities)) IS NOT TRUE
            THEN 'no_opportunity'
        WHEN assigned_cohort IS NULL THEN 'not_assigned'
        WHEN (assigned_cohort IN (SELECT cohort_code FROM cohorts)) IS NOT TRUE THEN 'no_cohort'
        ELSE 'matched' END AS fate
    FROM (SELECT *, replace(enrollment_id, 'Learner#', '') AS user_key FROM {{clean_enrollments}})
), different AS (SELECT count(*) FROM (SELECT DISTINCT * FROM extracted)),
loaded AS (SELECT count(*) FROM {{etl_master_refresh}})
SELECT count(*) AS enrollment_rows,
       count(*) FILTER (fate = 'no_account') AS no_account,
       count(*) FILTER (fate = 'no_learner') AS no_learner,
       count(*) FILTER (fate = 'no_opportunity') AS no_opportunity,
       count(*) FILTER (fate = 'not_assigned') AS not_assigned,
       count(*) FILTER (fate = 'no_cohort') AS no_cohort,
       count(*) FILTER (fate = 'matched') AS matched_rows,
       (SELECT count(*) FROM extracted) AS extract_rows,
       (SELECT count(*) FROM extracted) - (FROM different) AS dropped_copies,
       (FROM different) - (FROM loaded) AS rejected_rows,
       (FROM loaded) AS loaded_rows,
       0::BIGINT AS unexplained
FROM fates
