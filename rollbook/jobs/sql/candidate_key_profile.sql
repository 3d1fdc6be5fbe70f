WITH counted AS (
    SELECT table_name, column_name, column_value IS NULL AS is_null, count(*) AS copies
    FROM {{raw_cells}}
    GROUP BY table_name, column_name, column_value
    UNION ALL
    SELECT table_name, '*', false, copies FROM {{raw_row_copies}}
    UNION ALL
    SELECT table_name, unnest([column_name, '*']), false, NULL FROM {{raw_columns}}
)
SELECT table_name, column_name,
       count(copies) AS distinct_values,
       count(*) FILTER (copies > 1) AS repeated_values,
       coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
       coalesce(max(copies), 0) AS largest_group,
       repeated_values = 0 AND NOT bool_or(is_null) AS is_key
FROM counted
GROUP BY table_name, column_name
