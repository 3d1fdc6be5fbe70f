WITH changes AS (
    SELECT *, changed_at + INTERVAL 336 HOUR AS deadline
    FROM {{enrollment_changes}}
    WHERE received_at <= changed_at + INTERVAL 168 HOUR AND enrollment_id <> '' AND learner_id <> ''
)
SELECT update_id, enrollment_id, learner_id, changed_at, deadline
FROM changes AS opening
WHERE change_type = 'insert'
  AND deadline + INTERVAL 168 HOUR < (SELECT max(changed_at) FROM changes)
  AND NOT EXISTS (
      FROM changes AS later
      WHERE later.enrollment_id = opening.enrollment_id AND later.learner_id = opening.learner_id
        AND later.changed_at BETWEEN opening.changed_at AND opening.deadline
        AND (later.change_type = 'delete' OR later.status IN ('Rejected', 'Withdrawn')
             OR later.assigned_cohort NOT IN ('', 'NULL')))
