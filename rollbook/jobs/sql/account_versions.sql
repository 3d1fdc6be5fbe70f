-- Every cleaned version of every account, with its modification time as an instant.
SELECT *, {{instant(user_last_modified_date)}} AS modified_at
FROM ({{clean_accounts}}
      UNION ALL BY NAME
      SELECT * EXCLUDE (received_at) FROM {{cleaned_accounts_of(account_updates)}})
