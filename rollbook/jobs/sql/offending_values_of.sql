SELECT rule, column_name, bad_value, row_count
FROM {{counted_values_of($arg)}}
JOIN {{audited_columns}} USING (column_name)
WHERE table_name = '$arg' AND CASE rule
    WHEN 'outer_space' THEN bad_value <> trim(bad_value, ' ')
    WHEN 'email_shape' THEN bad_value NOT LIKE '%@%.%'
    WHEN 'date_shape' THEN NOT regexp_full_match(bad_value, 'NULL|\d{2}/\d{2}/\d{4}')
    WHEN 'letters' THEN regexp_matches(bad_value, '[A-Za-z]')
    WHEN 'repeated' THEN row_count > 1
    WHEN 'prefix' THEN NOT starts_with(bad_value,
        if(table_name = 'learners' OR column_name = 'enrollment_id', 'Learner#', 'Opportunity#'))
    WHEN 'length' THEN length(bad_value) <> 7
        AND NOT (column_name = 'assigned_cohort' AND bad_value = 'NULL')
    WHEN 'suffix' THEN NOT (bad_value = 'NULL' OR ends_with(bad_value, 'Z'))
    WHEN 'braces' THEN NOT (bad_value = 'NULL' OR bad_value LIKE '{%}')
    WHEN 'constant' THEN lower(bad_value) <> 'cohort#'
    WHEN 'characters' THEN regexp_matches(bad_value, '[^A-Za-z0-9_-]')
    WHEN 'epoch' THEN {{epoch_date(bad_value)}} IS NULL
        OR try_cast(bad_value AS DOUBLE) <> abs(trunc(try_cast(bad_value AS DOUBLE)))
    WHEN 'future' THEN {{epoch_date(bad_value)}} > DATE '2025-07-01'
    WHEN 'before_1970' THEN {{epoch_date(bad_value)}} < DATE '1970-01-01'
    WHEN 'negative' THEN try_cast(bad_value AS DOUBLE) < 0
END
