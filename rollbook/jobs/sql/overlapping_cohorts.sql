SELECT user_id, max(attended) AS peak_cohorts,
       first(calendar_day ORDER BY attended DESC, calendar_day) AS peak_day,
       count(*) AS overlap_days
FROM (SELECT user_id, calendar_day, count(DISTINCT cohort_code) AS attended
      FROM {{attended_days}} GROUP BY user_id, calendar_day)
WHERE attended > 1
GROUP BY user_id
