WITH children AS (
    SELECT 'enrollments' AS child_table, 'enrollment_id' AS child_column,
           enrollment_id AS child_value, 'user' AS kind,
           replace(enrollment_id, 'Learner#', '') AS key
    FROM enrollments
    UNION ALL
    SELECT 'enrollments', 'learner_id', learner_id, 'opportunity', learner_id FROM enrollments
    UNION ALL
    SELECT 'enrollments', 'assigned_cohort', assigned_cohort, 'cohort', assigned_cohort
    FROM enrollments
    UNION ALL
    SELECT 'learners', 'learner_id', learner_id, 'user', replace(learner_id, 'Learner#', '')
    FROM learners
), parents AS (
    SELECT 'user' AS kind, user_id AS key FROM accounts
    UNION SELECT 'opportunity', opportunity_id FROM opportunities
    UNION SELECT 'cohort', cohort_code FROM cohorts
), orphans AS (
    SELECT child_table, child_column, child_value, kind, count(*) AS child_rows
    FROM children ANTI JOIN parents USING (kind, key)
    WHERE child_value NOT IN ('', 'NULL')
    GROUP BY ALL
)
SELECT child_table, child_column, child_value, child_rows, count(key) AS candidates,
       CASE candidates WHEN 0 THEN 'unknown' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END AS outcome,
       CASE candidates WHEN 1 THEN min(key) END AS parent_key
FROM orphans LEFT JOIN parents
    ON orphans.kind = parents.kind AND {{loose_form(child_value)}} = {{loose_form(key)}}
GROUP BY child_table, child_column, child_value, child_rows
