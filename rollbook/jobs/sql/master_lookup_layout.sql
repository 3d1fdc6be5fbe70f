WITH searchable AS (
    SELECT unnest(['user_id', 'opportunity_code', 'cohort_code', 'email', 'gender', 'category',
                   'degree']) AS lookup_column,
           unnest([user_id, opportunity_code, cohort_code, email, gender, category, degree])
               AS lookup_value,
           user_id, opportunity_code, cohort_code, apply_date, status
    FROM {{etl_master_refresh}}
)
SELECT * FROM searchable
WHERE lookup_value <> ''
QUALIFY lookup_value = min(lookup_value) OVER (PARTITION BY lookup_column)
