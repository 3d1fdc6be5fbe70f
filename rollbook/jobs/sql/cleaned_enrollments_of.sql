SELECT * REPLACE (
    nullif(nullif(assigned_cohort, 'NULL'), '') AS assigned_cohort,
    nullif(nullif(apply_date, 'NULL'), '') AS apply_date,
    nullif(nullif(status, 'NULL'), '') AS status)
FROM $arg
