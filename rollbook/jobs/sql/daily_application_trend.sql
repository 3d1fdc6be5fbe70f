WITH dated AS (
    SELECT category, apply_date::DATE AS apply_day,
           row_number() OVER (PARTITION BY category, user_id ORDER BY apply_date NULLS LAST) = 1
               AS is_first
    FROM {{etl_master_refresh}}
)
SELECT category, apply_day, count(*) AS applications,
       CASE WHEN apply_day IS NOT NULL THEN count(*) FILTER (is_first) END AS new_learners,
       CASE WHEN apply_day IS NOT NULL THEN sum(count(*)) OVER (
           PARTITION BY category ORDER BY apply_day RANGE INTERVAL 6 DAY PRECEDING) / 7
       END AS average_7d
FROM dated
GROUP BY category, apply_day
