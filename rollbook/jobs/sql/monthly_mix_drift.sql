WITH shares AS (
    SELECT column_name, date_trunc('month', apply_date)::DATE AS apply_month, label,
           count(*) AS applications,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, apply_month) AS share
    FROM {{etl_master_refresh}}
    UNPIVOT INCLUDE NULLS (label FOR column_name IN (gender, country, degree, category))
    WHERE apply_date IS NOT NULL
    GROUP BY column_name, apply_month, label
), earlier AS (
    SELECT * REPLACE ((apply_month + INTERVAL 1 MONTH)::DATE AS apply_month) FROM shares
)
SELECT coalesce(shares.column_name, earlier.column_name) AS column_name,
       coalesce(shares.apply_month, earlier.apply_month) AS apply_month,
       sum(shares.applications)::BIGINT AS applications,
       count(*) FILTER (earlier.share IS NULL) AS new_values,
       sum(abs(coalesce(shares.share, 0) - coalesce(earlier.share, 0))) / 2 AS drift
FROM shares FULL JOIN earlier
  ON shares.column_name = earlier.column_name AND shares.apply_month = earlier.apply_month
 AND shares.label IS NOT DISTINCT FROM earlier.label
GROUP BY 1, 2
HAVING count(shares.share) > 0 AND count(earlier.share) > 0
