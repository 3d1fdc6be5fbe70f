WITH staged_accounts AS {{clean_accounts}},
staged_learners AS (SELECT * EXCLUDE (user_id) FROM {{clean_learners}}),
staged_enrollments AS {{clean_enrollments}},
staged_opportunities AS {{clean_opportunities}},
staged_cohorts AS {{clean_cohorts}},
staged_campaigns AS {{clean_campaigns}},
cells AS (
    SELECT 'raw' AS stage, * FROM {{raw_cells}}
    UNION ALL
    SELECT 'staged', * REPLACE (replace(table_name, 'staged_', '') AS table_name)
    FROM ({{cells(staged_accounts)}}
          UNION ALL {{cells(staged_learners)}}
          UNION ALL {{cells(staged_enrollments)}}
          UNION ALL {{cells(staged_opportunities)}}
          UNION ALL {{cells(staged_cohorts)}}
          UNION ALL {{cells(staged_campaigns)}})
    UNION ALL BY NAME {{raw_columns}}
)
SELECT table_name,
       CASE column_name WHEN 'user_modified_last_date' THEN 'user_last_modified_date'
                        WHEN 'empty' THEN 'unnamed' ELSE column_name END AS column_name,
       count(*) FILTER (stage = 'raw') AS raw_rows,
       count(*) FILTER (stage = 'staged') AS staged_rows,
       count(*) FILTER (stage = 'raw' AND column_value IS NULL) AS raw_nulls,
       count(*) FILTER (stage = 'staged' AND column_value IS NULL) AS staged_nulls,
       count(DISTINCT column_value) FILTER (stage = 'raw') AS raw_distinct,
       count(DISTINCT column_value) FILTER (stage = 'staged') AS staged_distinct
FROM cells
GROUP BY 1, 2
