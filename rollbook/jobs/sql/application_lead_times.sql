WITH leads AS (
    SELECT category, (start_date - apply_date::DATE)::INT AS lead_days,
           count(*) OVER (PARTITION BY category ORDER BY lead_days) * 100
               // count(*) OVER (PARTITION BY category) AS reached
    FROM {{etl_master_refresh}}
    WHERE apply_date IS NOT NULL AND start_date IS NOT NULL
)
SELECT category, count(*) AS applications, count(*) FILTER (lead_days < 0) AS after_start,
       min(lead_days) FILTER (reached >= 10) AS p10_days,
       min(lead_days) FILTER (reached >= 50) AS p50_days,
       min(lead_days) FILTER (reached >= 90) AS p90_days
FROM leads
GROUP BY category
