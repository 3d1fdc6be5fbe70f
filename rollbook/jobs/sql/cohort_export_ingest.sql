SELECT file_name, fields[1] AS cohort_id, fields[2] AS cohort_code,
       {{epoch_date(fields[3])}} AS start_date, {{epoch_date(fields[4])}} AS end_date,
       try_cast(fields[5] AS INT) AS size
FROM {{csv_fields(cohort_exports)}}
WHERE len(fields) = 5
  AND (fields[5] IS NULL OR regexp_full_match(fields[5], '[+-]?\d+') AND size IS NOT NULL)
