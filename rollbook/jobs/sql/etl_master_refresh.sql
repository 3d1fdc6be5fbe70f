WITH staged_accounts AS {{clean_accounts}}, staged_enrollments AS {{clean_enrollments}}
SELECT * FROM {{undisputed_rows}}
