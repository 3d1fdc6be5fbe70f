WITH master AS {{etl_master_refresh}},
batch AS (
    WITH staged_accounts AS {{clean_accounts}},
    staged_enrollments AS (
        SELECT * FROM {{cleaned_enrollments_of(enrollment_updates)}}
        WHERE status = 'Allocated' AND change_type <> 'delete'
    )
    SELECT user_id, opportunity_code, cohort_code, count(*) AS batch_rows
    FROM (SELECT DISTINCT * FROM {{joined_rows}})
    GROUP BY ALL
), outcomes AS (
    SELECT batch.*, CASE
        WHEN batch.user_id || batch.opportunity_code || batch.cohort_code IS NULL THEN 'null_key'
        WHEN master.user_id IS NOT NULL THEN 'already_loaded'
        WHEN batch_rows > 1 THEN 'conflict'
        ELSE 'appended' END AS outcome
    FROM batch LEFT JOIN master USING (user_id, opportunity_code, cohort_code)
)
SELECT *, (SELECT count(*) FROM master) + count(*) FILTER (outcome = 'appended') OVER ()
          AS master_rows
FROM outcomes
