SELECT concat_ws(',', if(grouping(gender) = 0, 'gender', NULL),
                      if(grouping(country) = 0, 'country', NULL),
                      if(grouping(degree) = 0, 'degree', NULL),
                      if(grouping(category) = 0, 'category', NULL)) AS grouped_by,
       gender, country, degree, category,
       count(*) AS applications, count(DISTINCT user_id) AS learners
FROM {{etl_master_refresh}}
GROUP BY CUBE (gender, country, degree, category)
HAVING count(*) > 0
