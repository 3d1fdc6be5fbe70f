SELECT * REPLACE (
    trim(opportunity_name, ' ') AS opportunity_name,
    nullif(tracking_questions, 'NULL') AS tracking_questions)
FROM opportunities
