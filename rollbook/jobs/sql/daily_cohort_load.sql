SELECT calendar_day, count(*) AS placements, count(DISTINCT cohort_code) AS running_cohorts,
       count(DISTINCT user_id) AS learners
FROM {{attended_days}}
GROUP BY calendar_day
