-- Every raw column, also of a table without rows.
SELECT 'accounts' AS table_name, column_name FROM (DESCRIBE accounts)
UNION ALL SELECT 'learners', column_name FROM (DESCRIBE learners)
UNION ALL SELECT 'enrollments', column_name FROM (DESCRIBE enrollments)
UNION ALL SELECT 'opportunities', column_name FROM (DESCRIBE opportunities)
UNION ALL SELECT 'cohorts', column_name FROM (DESCRIBE cohorts)
UNION ALL SELECT 'campaigns', column_name FROM (DESCRIBE campaigns)
