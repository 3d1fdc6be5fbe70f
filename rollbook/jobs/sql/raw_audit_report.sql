WITH findings AS (
    SELECT 'accounts' AS table_name, * FROM {{audit_accounts}}
    UNION ALL SELECT 'learners', * FROM {{audit_learners}}
    UNION ALL SELECT 'enrollments', * FROM {{audit_enrollments}}
    UNION ALL SELECT 'opportunities', * FROM {{audit_opportunities}}
    UNION ALL SELECT 'cohorts', * FROM {{audit_cohorts}}
    UNION ALL SELECT 'campaigns', * FROM {{audit_campaigns}}
), gaps AS {{missing_value_profile}},
counts AS (
    SELECT table_name, rule, column_name, row_count AS violations FROM findings
    UNION ALL
    SELECT table_name, rule, column_name, 0 FROM {{audited_columns}}
    UNION ALL
    SELECT table_name, 'missing', column_name, null_rows + sentinel_rows + empty_rows FROM gaps
    UNION ALL
    SELECT child_table, 'orphan', child_column, orphan_rows
    FROM {{orphan_recheck}} WHERE stage = 'raw'
    UNION ALL
    SELECT table_name, 'surplus_row', '*', copies - 1 FROM {{raw_row_copies}}
    UNION ALL
    SELECT table_name, 'surplus_row', '*', 0 FROM gaps
)
SELECT table_name, rule, column_name, total_rows AS rows_checked,
       sum(violations)::BIGINT AS violations, sum(violations) = 0 AS passed
FROM counts JOIN (SELECT DISTINCT table_name, total_rows FROM gaps) USING (table_name)
GROUP BY ALL
