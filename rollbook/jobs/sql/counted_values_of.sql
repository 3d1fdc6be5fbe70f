-- Each non-null value of each column of a table, with its number of rows.
SELECT column_name, column_value AS bad_value, count(*) AS row_count
FROM {{cells($arg)}}
WHERE column_value IS NOT NULL
GROUP BY ALL
