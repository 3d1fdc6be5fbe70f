SELECT user_id, email, gender, user_create_date,
       user_modified_last_date AS user_last_modified_date, city, zipcode, state,
       {{day_first_date(birth_date)}} AS birth_date
FROM accounts
