SELECT date_trunc('month', {{instant(user_create_date)}})::DATE AS signup_month,
       count(DISTINCT user_id) AS signed_up,
       count(DISTINCT application.user_id) AS applied,
       count(DISTINCT user_id) FILTER (cohort_code IS NOT NULL) AS placed,
       count(DISTINCT user_id) FILTER (
           cohort_code IS NOT NULL
           AND status IN ('Started', 'Completed', 'Dropped Out')) AS started,
       count(DISTINCT user_id) FILTER (
           cohort_code IS NOT NULL AND status = 'Completed') AS completed
FROM accounts LEFT JOIN {{typed_applications}} AS application USING (user_id)
GROUP BY signup_month
