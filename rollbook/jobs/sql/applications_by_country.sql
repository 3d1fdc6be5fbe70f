SELECT country, count(*) AS applications FROM {{etl_master_refresh}} GROUP BY country
