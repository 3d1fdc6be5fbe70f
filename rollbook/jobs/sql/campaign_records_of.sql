-- The records of a table of ad-report files, typed, with the flag malformed.
SELECT file_name,
       fields[1] AS ad_account_name, fields[2] AS campaign_name,
       fields[3] AS delivery_status, fields[4] AS delivery_level,
       try_cast(fields[5] AS BIGINT) AS reach,
       try_cast(fields[6] AS BIGINT) AS outbound,
       try_cast(fields[7] AS BIGINT) AS "empty",
       fields[8] AS result_type,
       try_cast(fields[9] AS BIGINT) AS result,
       try_cast(fields[10] AS DECIMAL(18, 6)) AS cost_per_result,
       try_cast(fields[11] AS DECIMAL(18, 6)) AS amount_spent_aed,
       try_cast(fields[12] AS DECIMAL(18, 6)) AS cost_per_link_click,
       fields[13] AS reporting_starts,
       fields IS NULL OR len(fields) <> 13
       OR list_contains(
           [NOT regexp_full_match(n, '[+-]?\d+') OR n <> '' AND try_cast(n AS BIGINT) IS NULL
            FOR n IN list_select(fields, [5, 6, 7, 9])], true)
       OR list_contains(
           [NOT regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR n <> ''
            AND (try_cast(n AS DECIMAL(18, 6)) = try_cast(n AS DECIMAL(38, 26))) IS NOT TRUE
            FOR n IN fields[10:12]], true) AS malformed
FROM {{csv_fields($arg)}}
