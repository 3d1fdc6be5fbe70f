WITH stripped AS (
    SELECT *, lower(replace(if(user_id LIKE '{%}', user_id[2:-2], user_id), '-', '')) AS digits
    FROM {{etl_master_refresh}}
), converted AS (
    SELECT user_id, opportunity_code, cohort_code,
           CASE WHEN regexp_full_match(digits, '[0-9a-f]{32}')
                THEN try_cast(digits AS UUID)::VARCHAR END AS user_uuid,
           {{well_formed_uuid(user_id)}} AS well_formed
    FROM stripped
)
SELECT *,
       CASE WHEN user_uuid IS NULL THEN 'not_a_uuid'
            WHEN count(*) OVER (PARTITION BY user_uuid, opportunity_code, cohort_code) > 1
            THEN 'key_collision'
            ELSE 'loaded' END AS outcome
FROM converted
