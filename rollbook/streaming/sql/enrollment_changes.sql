-- Each change of the enrollment feed once, with UTC timestamps and the user key.
SELECT DISTINCT * REPLACE ({{utc(changed_at)}} AS changed_at, {{utc(received_at)}} AS received_at),
       replace(enrollment_id, 'Learner#', '') AS user_id
FROM enrollment_updates
