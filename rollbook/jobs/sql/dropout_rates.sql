WITH counts AS (
    SELECT column_name, column_value, count(*) AS finished,
           count(*) FILTER (status = 'Dropped Out') AS dropped
    FROM {{etl_master_refresh}}
    UNPIVOT INCLUDE NULLS (
        column_value FOR column_name IN (category, opportunity_code, degree, country, gender))
    WHERE status IN ('Completed', 'Dropped Out')
    GROUP BY column_name, column_value
)
SELECT *, dropped / finished AS dropout_rate,
       dropout_rate / nullif(sum(dropped) OVER () / sum(finished) OVER (), 0) AS relative_rate
FROM counts
