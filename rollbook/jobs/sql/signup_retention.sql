WITH users AS (
    SELECT user_id, date_trunc('month', {{instant(user_create_date)}})::DATE AS signup_month,
           count(*) OVER (PARTITION BY signup_month) AS signups
    FROM accounts
)
SELECT signup_month, date_diff('month', signup_month, applied_at::DATE)::INT AS months_since,
       count(DISTINCT user_id) AS active_users, signups,
       count(DISTINCT user_id) / signups AS retention
FROM users JOIN {{typed_applications}} USING (user_id)
WHERE applied_at >= signup_month
GROUP BY signup_month, months_since, signups
