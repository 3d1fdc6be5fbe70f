WITH master AS {{etl_master_refresh}}
SELECT supply.category, offered, count(user_id) AS applications,
       count(DISTINCT user_id) AS learners, count(DISTINCT cohort_code) AS cohorts_used,
       count(user_id) / offered AS applications_per_opportunity,
       count(user_id) / (SELECT nullif(count(*), 0) FROM master) AS share
FROM (SELECT category, count(*) AS offered FROM opportunities GROUP BY category) AS supply
LEFT JOIN master ON master.category IS NOT DISTINCT FROM supply.category
GROUP BY supply.category, offered
