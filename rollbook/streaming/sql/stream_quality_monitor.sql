SELECT {{utc(received_at)}}::DATE AS received_day,
       count(*) AS deliveries,
       count(DISTINCT update_id) AS changes,
       count(DISTINCT update_id) FILTER (
           received_at > changed_at + INTERVAL 24 HOUR) AS late_changes,
       count(DISTINCT update_id) FILTER (
           (enrollment_id <> '' AND learner_id <> '') IS NOT TRUE) AS missing_keys,
       count(DISTINCT update_id) FILTER (
           ends_with(enrollment_id, ' ')
           OR NOT starts_with(enrollment_id, 'Learner#')
           OR NOT starts_with(learner_id, 'Opportunity#')
           OR length(nullif(assigned_cohort, 'NULL')) <> 7
           OR NOT ends_with(nullif(apply_date, 'NULL'), 'Z')) AS malformed,
       malformed * 50 > changes AS alert
FROM enrollment_updates
GROUP BY received_day
