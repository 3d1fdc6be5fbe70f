WITH staged_enrollments AS {{clean_enrollments}},
children AS (
    SELECT 'raw' AS stage, true AS is_row, * FROM {{child_rows_of(enrollments)}}
    UNION ALL
    SELECT 'cleaned', true, * FROM {{child_rows_of(staged_enrollments)}}
), relationships AS (
    SELECT unnest(['raw', 'cleaned']) AS stage, *
    FROM (
        SELECT 'enrollments' AS child_table, 'enrollment_id' AS child_column,
               count(*) - count(user_id) AS parent_null_keys
        FROM accounts
        UNION ALL
        SELECT 'enrollments', 'learner_id', count(*) - count(opportunity_id) FROM opportunities
        UNION ALL
        SELECT 'enrollments', 'assigned_cohort', count(*) - count(cohort_code) FROM cohorts
        UNION ALL
        SELECT 'learners', 'learner_id', count(*) - count(user_id) FROM accounts
    )
)
SELECT stage, child_table, child_column,
       count(is_row) AS child_rows,
       count(is_row) - count(child_value) AS null_keys,
       count(*) FILTER (is_orphan) AS orphan_rows,
       count(DISTINCT child_value) FILTER (is_orphan) AS orphan_values,
       parent_null_keys
FROM relationships LEFT JOIN children USING (stage, child_table, child_column)
GROUP BY ALL
