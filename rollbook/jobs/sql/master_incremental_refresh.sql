WITH staged_accounts AS {{account_upsert}}, staged_enrollments AS {{enrollment_upsert}}
SELECT * FROM {{undisputed_rows}}
