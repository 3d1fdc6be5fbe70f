WITH sizes AS (
    SELECT cohort_code, max(size) FILTER (size > 0) AS size
    FROM cohorts WHERE cohort_code IS NOT NULL GROUP BY cohort_code
), arrivals AS (
    SELECT cohort_code, user_id, min(applied_at) AS arrival,
           row_number() OVER (PARTITION BY cohort_code ORDER BY min(applied_at) NULLS LAST) AS seat
    FROM {{typed_applications}} WHERE user_id <> '' GROUP BY cohort_code, user_id
)
SELECT cohort_code, size, count(user_id) AS assigned, assigned / size AS fill_rate,
       CASE WHEN size IS NOT NULL THEN greatest(assigned - size, 0) END AS overbooked,
       min(arrival) FILTER (seat = size) AS filled_at
FROM sizes LEFT JOIN arrivals USING (cohort_code)
GROUP BY cohort_code, size
