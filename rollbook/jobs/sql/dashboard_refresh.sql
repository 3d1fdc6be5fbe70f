WITH master AS (
    SELECT user_id, gender, country, degree, category, strftime(apply_date, '%Y-%m') AS "month"
    FROM {{etl_master_refresh}}
)
SELECT view_name, label, count(*) AS applications, count(DISTINCT user_id) AS learners,
       count(*) / (SELECT count(*) FROM master) AS share
FROM master UNPIVOT INCLUDE NULLS (label FOR view_name IN (COLUMNS(* EXCLUDE (user_id))))
GROUP BY view_name, label
