SELECT country,
       (row_number() OVER (
           PARTITION BY country ORDER BY learners DESC, applications DESC, opportunity_code))::INT
           AS place,
       * EXCLUDE (country)
FROM (SELECT country, opportunity_code, min(opportunity_name) AS opportunity_name,
             count(DISTINCT user_id) AS learners, count(*) AS applications
      FROM {{etl_master_refresh}}
      GROUP BY country, opportunity_code)
QUALIFY place <= 5
