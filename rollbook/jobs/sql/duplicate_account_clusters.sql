WITH RECURSIVE cleaned AS {{clean_accounts}},
links AS (
    SELECT a.user_id AS source, b.user_id AS target
    FROM cleaned AS a JOIN cleaned AS b ON lower(trim(a.email, ' ')) = lower(trim(b.email, ' '))
    WHERE a.email LIKE '%@%'
    UNION
    SELECT a.user_id, b.user_id
    FROM cleaned AS a JOIN cleaned AS b USING (birth_date, city, zipcode)
    WHERE city <> '' AND zipcode <> ''
), reachable (user_id, other) AS (
    SELECT user_id, user_id FROM cleaned
    UNION
    SELECT user_id, target FROM reachable JOIN links ON source = other
)
SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY user_id
