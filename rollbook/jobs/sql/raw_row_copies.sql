-- One row per different row of each raw table, with its number of copies.
SELECT 'accounts' AS table_name, copies
FROM (SELECT *, count(*) AS copies FROM accounts GROUP BY ALL)
UNION ALL
SELECT 'learners', copies FROM (SELECT *, count(*) AS copies FROM learners GROUP BY ALL)
UNION ALL
SELECT 'enrollments', copies FROM (SELECT *, count(*) AS copies FROM enrollments GROUP BY ALL)
UNION ALL
SELECT 'opportunities', copies FROM (SELECT *, count(*) AS copies FROM opportunities GROUP BY ALL)
UNION ALL
SELECT 'cohorts', copies FROM (SELECT *, count(*) AS copies FROM cohorts GROUP BY ALL)
UNION ALL
SELECT 'campaigns', copies FROM (SELECT *, count(*) AS copies FROM campaigns GROUP BY ALL)
