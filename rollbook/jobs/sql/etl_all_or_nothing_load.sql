WITH extracted AS {{master_extract}},
gates AS (
    SELECT 'account_key' AS gate, count(*) AS violations
    FROM (FROM accounts QUALIFY user_id IS NULL OR count(*) OVER (PARTITION BY user_id) > 1)
    UNION ALL
    SELECT 'opportunity_key', count(*)
    FROM (FROM opportunities
          QUALIFY opportunity_id IS NULL OR count(*) OVER (PARTITION BY opportunity_id) > 1)
    UNION ALL
    SELECT 'master_key', count(*)
    FROM (FROM extracted
          QUALIFY user_id IS NULL OR opportunity_code IS NULL OR cohort_code IS NULL
               OR count(*) OVER (PARTITION BY user_id, opportunity_code, cohort_code) > 1)
    UNION ALL
    SELECT 'birth_date', count(*) FROM accounts
    WHERE regexp_full_match(birth_date, '\d{2}/\d{2}/\d{4}')
      AND {{day_first_date(birth_date)}} IS NULL
    UNION ALL
    SELECT 'account_times', count(*) FROM accounts
    WHERE user_create_date IS NOT NULL AND {{instant(user_create_date)}} IS NULL
       OR user_modified_last_date IS NOT NULL AND {{instant(user_modified_last_date)}} IS NULL
    UNION ALL
    SELECT 'apply_date', count(*) FROM {{clean_enrollments}}
    WHERE apply_date IS NOT NULL AND {{instant(apply_date)}} IS NULL
    UNION ALL
    SELECT 'cohort_dates', count(*) FROM cohorts
    WHERE start_date IS NOT NULL AND {{epoch_date(start_date)}} IS NULL
       OR end_date IS NOT NULL AND {{epoch_date(end_date)}} IS NULL
)
SELECT gate, violations, violations = 0 AS passed, max(violations) OVER () = 0 AS published,
       CASE WHEN published THEN (SELECT count(*) FROM extracted)
            ELSE (SELECT count(*) FROM {{etl_master_refresh}}) END AS master_rows
FROM gates
