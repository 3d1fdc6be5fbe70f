SELECT * FROM {{offending_values_of(campaigns)}}
