-- Every child row of the four relationships, given raw or cleaned enrollments.
SELECT 'enrollments' AS child_table, 'enrollment_id' AS child_column, enrollment_id AS child_value,
       replace(enrollment_id, 'Learner#', '') NOT IN (SELECT user_id FROM accounts) AS is_orphan
FROM $arg
UNION ALL
SELECT 'enrollments', 'learner_id', learner_id,
       learner_id NOT IN (SELECT opportunity_id FROM opportunities)
FROM $arg
UNION ALL
SELECT 'enrollments', 'assigned_cohort', assigned_cohort,
       assigned_cohort NOT IN (SELECT cohort_code FROM cohorts)
FROM $arg
UNION ALL
SELECT 'learners', 'learner_id', learner_id,
       replace(learner_id, 'Learner#', '') NOT IN (SELECT user_id FROM accounts)
FROM learners
