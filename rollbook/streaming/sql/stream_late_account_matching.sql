WITH arrivals AS (
    SELECT user_id, {{utc(min(received_at))}} AS account_received_at
    FROM account_updates GROUP BY user_id
)
SELECT update_id, user_id, received_at, account_received_at,
       CASE WHEN account_received_at <= received_at THEN 'ready'
            WHEN account_received_at > received_at THEN 'released' ELSE 'waiting' END AS outcome
FROM {{enrollment_changes}} ANTI JOIN accounts USING (user_id) LEFT JOIN arrivals USING (user_id)
WHERE user_id <> ''
