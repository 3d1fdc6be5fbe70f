WITH inserts AS (
    SELECT user_id, changed_at,
           changed_at > lag(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at)
                        + INTERVAL 30 MINUTE AS opens
    FROM {{enrollment_changes}}
    WHERE change_type = 'insert' AND user_id <> '' AND received_at <= changed_at + INTERVAL 168 HOUR
)
SELECT user_id, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS applications
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY changed_at) AS visit
      FROM inserts)
GROUP BY user_id, visit
