SELECT * FROM {{offending_values_of(cohorts)}}
