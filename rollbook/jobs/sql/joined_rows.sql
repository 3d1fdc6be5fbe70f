-- The five-way join over staged_accounts and staged_enrollments, which the including query names.
SELECT account.user_id, email, gender, birth_date, city, state,
       country, degree, institution, major,
       opportunity_code, opportunity_name, category, tracking_questions,
       {{instant(enrollment.apply_date)}} AS apply_date, status,
       cohort_code, start_date, end_date, size,
       {{instant(user_create_date)}} AS user_created_date,
       {{instant(account.user_last_modified_date)}} AS user_last_modified_date
FROM staged_enrollments AS enrollment
JOIN staged_accounts AS account ON account.user_id = replace(enrollment_id, 'Learner#', '')
JOIN {{clean_learners}} AS learner ON learner.user_id = account.user_id
JOIN {{clean_opportunities}} ON opportunity_id = enrollment.learner_id
JOIN {{clean_cohorts}} ON cohort_code = assigned_cohort
