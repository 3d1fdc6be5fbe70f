SELECT apply_month,
       if(apply_month < '2024-01', 1, 2) AS loaded_by_run,
       count(*) AS row_count, count(DISTINCT user_id) AS learners,
       min(apply_date) AS first_apply, max(apply_date) AS last_apply
FROM (SELECT *, coalesce(strftime(apply_date, '%Y-%m'), 'unknown') AS apply_month
      FROM {{etl_master_refresh}})
GROUP BY apply_month
