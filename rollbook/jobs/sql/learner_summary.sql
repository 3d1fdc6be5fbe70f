SELECT user_id, count(*) AS applications, count(DISTINCT opportunity_code) AS opportunities,
       count(*) FILTER (status = 'Completed') AS completed,
       count(*) FILTER (status = 'Dropped Out') AS dropped,
       min(apply_date) AS first_apply, max(apply_date) AS last_apply,
       first(status ORDER BY apply_date DESC NULLS LAST, opportunity_code, cohort_code)
           AS latest_status,
       any_value(category ORDER BY category_rows DESC, category) AS favourite_category
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, category) AS category_rows
      FROM {{etl_master_refresh}})
GROUP BY user_id
