WITH stays AS (
    SELECT * FROM (SELECT DISTINCT * FROM enrollment_updates)
    WHERE change_type <> 'delete' AND enrollment_id <> '' AND learner_id <> ''
      AND status NOT IN ('', 'NULL')
    QUALIFY status IS DISTINCT FROM lag(status) OVER (
        PARTITION BY enrollment_id, learner_id ORDER BY changed_at, update_id)
), steps AS (
    SELECT status AS from_status, lead(status) OVER application AS to_status,
           (epoch_us(lead(changed_at) OVER application) - epoch_us(changed_at)) / 3.6e9 AS took
    FROM stays
    WINDOW application AS (PARTITION BY enrollment_id, learner_id ORDER BY changed_at, update_id)
)
SELECT from_status, to_status, count(*) AS moves, avg(took) AS mean_hours,
       median(took) AS median_hours
FROM steps
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
