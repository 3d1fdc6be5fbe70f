SELECT 'gender_do' AS search_name, user_id AS row_id, gender AS matched_value
FROM accounts WHERE starts_with(gender, 'Do')
UNION ALL
SELECT 'state_nul', user_id, state FROM accounts WHERE starts_with(state, 'NUL')
UNION ALL
SELECT 'slash_birth_date', user_id, birth_date
FROM accounts WHERE regexp_full_match(birth_date, '\d{2}/\d{2}/\d{4}')
UNION ALL
SELECT 'country_co', learner_id, country FROM learners WHERE starts_with(country, 'Co')
UNION ALL
SELECT 'null_major', learner_id, major FROM learners WHERE major IS NULL
UNION ALL
SELECT 'empty_questions', opportunity_id, tracking_questions
FROM opportunities WHERE tracking_questions = ''
UNION ALL
SELECT 'one_cohort', enrollment_id, assigned_cohort
FROM enrollments WHERE assigned_cohort = 'BOPEN01'
