WITH banded AS (
    SELECT degree, user_id,
           (strftime(apply_date, '%Y%m%d')::INT - strftime(birth_date, '%Y%m%d')::INT)
               / 10000 AS age,
           CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 18 THEN 'under 18'
                WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' ELSE '35+' END AS age_band
    FROM {{etl_master_refresh}}
)
SELECT degree, age_band, count(*) AS applications, count(DISTINCT user_id) AS learners,
       count(*) / sum(count(*)) OVER (PARTITION BY degree) AS share_of_degree
FROM banded
GROUP BY degree, age_band
