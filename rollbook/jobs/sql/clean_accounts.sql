SELECT * FROM {{cleaned_accounts_of(accounts)}}
