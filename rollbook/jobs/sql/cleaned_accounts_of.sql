SELECT * RENAME (user_modified_last_date AS user_last_modified_date)
FROM (
    SELECT * REPLACE (
        CASE WHEN gender IS NULL OR gender = 'NULL' THEN 'Not Specified'
             WHEN gender = 'Don%27t want to specify' THEN 'Don''t want to specify'
             ELSE gender END AS gender,
        {{day_first_date(birth_date)}} AS birth_date,
        {{title_case(nullif(city, 'NULL'))}} AS city,
        nullif(zipcode, 'NULL') AS zipcode,
        upper(nullif(state, 'NULL')) AS state)
    FROM $arg
)
