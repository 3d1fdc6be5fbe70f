SELECT table_name, column_name, column_value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM {{raw_cells}}
WHERE column_name IN ('gender', 'city', 'state', 'country', 'degree', 'institution', 'status',
                      'category', 'ad_account_name', 'reporting_starts')
GROUP BY table_name, column_name, column_value
