SELECT assigned_cohort, count(*) AS placements,
       count(*) FILTER (status IN ('Allocated', 'Started')) AS active,
       count(*) FILTER (status = 'Completed') AS completed,
       count(*) FILTER (status = 'Dropped Out') AS dropped
FROM {{enrollment_upsert}}
WHERE assigned_cohort IS NOT NULL
GROUP BY assigned_cohort
