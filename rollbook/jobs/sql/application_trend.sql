SELECT date_trunc('month', apply_date)::DATE AS period, count(*) AS applications
FROM {{etl_master_refresh}}
GROUP BY period
