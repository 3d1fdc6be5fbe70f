SELECT learner_id,
       replace(learner_id, 'Learner#', '') AS user_id,
       CASE country WHEN 'Cote d%27ivoire' THEN 'Côte d''Ivoire'
                    ELSE nullif(country, 'NULL') END AS country,
       nullif(degree, 'NULL') AS degree,
       {{title_case(nullif(institution, 'NULL'))}} AS institution,
       nullif(major, 'NULL') AS major
FROM learners
