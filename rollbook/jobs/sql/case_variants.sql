SELECT column_name, lower(column_value) AS folded, count(*) AS spellings,
       sum(frequency.row_count)::BIGINT AS row_count,
       first(column_value ORDER BY frequency.row_count DESC, column_value) AS commonest,
       max(frequency.row_count) AS commonest_rows
FROM {{value_frequencies}} AS frequency
WHERE table_name IN ('accounts', 'learners') AND column_value NOT IN ('', 'NULL')
GROUP BY column_name, folded
HAVING count(*) > 1
