SELECT table_name, column_name,
       count(is_row) AS total_rows,
       count(is_row) - count(column_value) AS null_rows,
       count(*) FILTER (column_value = 'NULL') AS sentinel_rows,
       count(*) FILTER (column_value = '') AS empty_rows,
       empty_rows + CASE
           WHEN column_name IN ('tracking_questions', 'country', 'degree', 'institution', 'major')
               THEN sentinel_rows
           WHEN table_name IN ('opportunities', 'learners', 'campaigns') THEN null_rows
           ELSE null_rows + sentinel_rows END AS missing_rows
FROM (SELECT *, true AS is_row FROM {{raw_cells}} UNION ALL BY NAME {{raw_columns}})
GROUP BY table_name, column_name
