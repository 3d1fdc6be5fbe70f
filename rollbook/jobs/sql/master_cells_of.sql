-- Each non-key cell of a master as text, with the column's place.
SELECT user_id, opportunity_code, cohort_code, status,
       unnest(range(19)) AS place,
       unnest(['email', 'gender', 'birth_date', 'city', 'state', 'country', 'degree', 'institution',
               'major', 'opportunity_name', 'category', 'tracking_questions', 'apply_date',
               'status', 'start_date', 'end_date', 'size', 'user_created_date',
               'user_last_modified_date']) AS column_name,
       unnest([*COLUMNS(* EXCLUDE (user_id, opportunity_code, cohort_code))]) AS cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM $arg)
