WITH old_master AS {{etl_master_refresh}}, new_master AS {{master_incremental_refresh}}
SELECT user_id, opportunity_code, cohort_code,
       CASE WHEN count(earlier.place) = 0 THEN 'added'
            WHEN count(later.place) = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
       string_agg(column_name, ',' ORDER BY later.place) FILTER (earlier.place = later.place)
           AS changed_columns,
       min(earlier.status) AS old_status, min(later.status) AS new_status
FROM {{master_cells_of(old_master)}} AS earlier
FULL JOIN {{master_cells_of(new_master)}} AS later
    USING (user_id, opportunity_code, cohort_code, column_name)
WHERE earlier.place IS NULL OR later.place IS NULL OR earlier.cell IS DISTINCT FROM later.cell
GROUP BY 1, 2, 3
