WITH applications AS (
    SELECT DISTINCT update_id, replace(enrollment_id, 'Learner#', '') AS user_id,
           {{utc(changed_at)}} AS applied_at
    FROM enrollment_updates WHERE change_type = 'insert'
), history AS {{account_history}}
SELECT update_id, a.user_id, applied_at,
       CASE WHEN valid_from IS NOT NULL THEN 'matched'
            WHEN a.user_id IN (SELECT user_id FROM history) THEN 'before_history'
            ELSE 'no_history' END AS outcome,
       valid_from, gender, birth_date, city, state,
       CASE WHEN valid_from IS NOT NULL THEN valid_to IS NOT NULL END AS superseded
FROM applications a LEFT JOIN history h
    ON a.user_id = h.user_id AND valid_from <= applied_at AND coalesce(applied_at < valid_to, true)
