WITH taken AS (
    SELECT user_id, opportunity_id, count(*) OVER (PARTITION BY opportunity_id) AS users
    FROM {{typed_applications}}
    SEMI JOIN accounts USING (user_id)
    SEMI JOIN opportunities USING (opportunity_id)
    GROUP BY user_id, opportunity_id
)
SELECT a.opportunity_id AS opportunity_a, b.opportunity_id AS opportunity_b,
       count(*) AS shared_users, a.users AS users_a, b.users AS users_b,
       count(*) * (SELECT count(DISTINCT user_id) FROM taken) / (a.users * b.users) AS lift
FROM taken AS a JOIN taken AS b ON a.user_id = b.user_id AND a.opportunity_id < b.opportunity_id
GROUP BY opportunity_a, opportunity_b, users_a, users_b
