SELECT * EXCLUDE (modified_at)
FROM {{account_versions}}
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY modified_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1
