WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS column_values
    FROM (SELECT DISTINCT table_name, column_name, replace(column_value, 'Learner#', '') AS bare
          FROM {{raw_cells}}
          WHERE table_name <> 'campaigns' AND column_name <> 'size' AND bare NOT IN ('', 'NULL'))
)
SELECT child.table_name AS child_table, child.column_name AS child_column,
       parent.table_name AS parent_table, parent.column_name AS parent_column,
       child.column_values AS child_values, parent.column_values AS parent_values,
       count(*) AS shared_values, count(*) / child.column_values AS containment
FROM held AS child JOIN held AS parent USING (bare)
WHERE child.table_name <> parent.table_name
  AND parent.table_name || '.' || parent.column_name IN (
      'accounts.user_id', 'learners.learner_id', 'opportunities.opportunity_id',
      'opportunities.opportunity_code', 'cohorts.cohort_code')
GROUP BY 1, 2, 3, 4, 5, 6
