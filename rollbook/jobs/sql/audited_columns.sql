-- Which rule applies to which raw columns.
SELECT table_name, rule, unnest(column_names) AS column_name
FROM (VALUES
    ('accounts', 'outer_space', ['user_id', 'email', 'gender', 'city', 'zipcode', 'state']),
    ('accounts', 'email_shape', ['email']),
    ('accounts', 'date_shape', ['birth_date']),
    ('accounts', 'letters', ['birth_date']),
    ('accounts', 'repeated', ['user_id']),
    ('learners', 'outer_space', ['country', 'degree', 'institution', 'major']),
    ('learners', 'prefix', ['learner_id']),
    ('learners', 'repeated', ['learner_id']),
    ('enrollments', 'outer_space', ['enrollment_id']),
    ('enrollments', 'prefix', ['enrollment_id', 'learner_id']),
    ('enrollments', 'length', ['assigned_cohort']),
    ('enrollments', 'suffix', ['apply_date']),
    ('opportunities', 'outer_space', ['opportunity_name', 'category', 'opportunity_code']),
    ('opportunities', 'prefix', ['opportunity_id']),
    ('opportunities', 'length', ['opportunity_code']),
    ('opportunities', 'braces', ['tracking_questions']),
    ('opportunities', 'repeated', ['opportunity_id', 'opportunity_code']),
    ('cohorts', 'outer_space', ['cohort_id', 'cohort_code']),
    ('cohorts', 'constant', ['cohort_id']),
    ('cohorts', 'characters', ['cohort_code']),
    ('cohorts', 'repeated', ['cohort_code']),
    ('cohorts', 'epoch', ['start_date', 'end_date']),
    ('cohorts', 'future', ['start_date', 'end_date']),
    ('cohorts', 'before_1970', ['start_date', 'end_date']),
    ('cohorts', 'negative', ['size']),
    ('campaigns', 'outer_space', ['ad_account_name', 'campaign_name', 'delivery_status',
                                  'delivery_level', 'result_type', 'reporting_starts']),
    ('campaigns', 'negative', ['reach', 'outbound', 'empty', 'result', 'cost_per_result',
                               'amount_spent_aed', 'cost_per_link_click']),
    ('campaigns', 'repeated', ['campaign_name'])
) AS audited (table_name, rule, column_names)
