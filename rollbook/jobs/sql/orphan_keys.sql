SELECT child_table, child_column, child_value FROM {{child_rows_of(enrollments)}} WHERE is_orphan
