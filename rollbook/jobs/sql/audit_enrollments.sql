SELECT * FROM {{offending_values_of(enrollments)}}
