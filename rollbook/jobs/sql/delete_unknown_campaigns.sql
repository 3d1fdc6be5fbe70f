SELECT * FROM campaigns WHERE ad_account_name IS DISTINCT FROM '  unknown'
