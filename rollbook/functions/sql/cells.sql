-- Every cell of a table as text.
SELECT '$arg' AS table_name, column_name, column_value
FROM (SELECT COLUMNS(*)::VARCHAR FROM $arg)
UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (COLUMNS(*)))
