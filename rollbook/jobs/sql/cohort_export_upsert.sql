WITH agreed AS (
    SELECT * FROM (SELECT DISTINCT * FROM {{cohort_export_ingest}})
    WHERE cohort_code IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY file_name, cohort_code) = 1
), winners AS (
    SELECT cohort_id, cohort_code, start_date, end_date, size, file_name
    FROM agreed JOIN cohort_exports USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY cohort_code ORDER BY landed_at DESC, file_name DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM {{clean_cohorts}} ANTI JOIN winners USING (cohort_code)
