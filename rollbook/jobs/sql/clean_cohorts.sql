SELECT * REPLACE ({{epoch_date(start_date)}} AS start_date, {{epoch_date(end_date)}} AS end_date)
FROM cohorts
