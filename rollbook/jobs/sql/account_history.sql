WITH versions AS (
    SELECT *, (email, gender, birth_date, city, zipcode, state) AS tracked
    FROM {{account_versions}}
    WHERE modified_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, modified_at ORDER BY update_id DESC NULLS LAST) = 1
), openings AS (
    SELECT * FROM versions
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY user_id ORDER BY modified_at)
)
SELECT user_id, modified_at AS valid_from,
       lead(modified_at) OVER (PARTITION BY user_id ORDER BY modified_at) AS valid_to,
       email, gender, birth_date, city, zipcode, state
FROM openings
