SELECT * FROM {{offending_values_of(opportunities)}}
