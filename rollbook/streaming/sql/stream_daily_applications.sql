SELECT changed_at::DATE AS apply_day, category,
       count(*) FILTER (received_at <= changed_at + INTERVAL 168 HOUR) AS applications,
       count(*) FILTER (received_at > changed_at + INTERVAL 168 HOUR) AS late_applications
FROM {{enrollment_changes}} LEFT JOIN opportunities ON opportunity_id = learner_id
WHERE change_type = 'insert'
GROUP BY apply_day, category
