WITH counts AS (
    SELECT country, date_trunc('month', apply_date)::DATE AS apply_month, count(*) AS applications
    FROM {{etl_master_refresh}}
    WHERE apply_date IS NOT NULL
    GROUP BY ALL
)
SELECT counts.*,
       coalesce(earlier.applications, 0) AS previous_month,
       counts.applications / earlier.applications AS growth,
       (sum(counts.applications) OVER (PARTITION BY counts.country ORDER BY counts.apply_month))
           ::BIGINT AS running_total,
       (rank() OVER (PARTITION BY counts.apply_month ORDER BY counts.applications DESC))::INT
           AS month_rank
FROM counts LEFT JOIN counts AS earlier
  ON earlier.country IS NOT DISTINCT FROM counts.country
 AND earlier.apply_month + INTERVAL 1 MONTH = counts.apply_month
