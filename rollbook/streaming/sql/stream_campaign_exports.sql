WITH different_files AS (SELECT DISTINCT ON (file_text) * FROM campaign_exports),
sound AS (SELECT * FROM {{campaign_records_of(different_files)}} WHERE NOT malformed)
SELECT ad_account_name, result_type, date_trunc('month', reporting_starts)::DATE AS report_month,
       count(*) AS campaign_rows, sum(amount_spent_aed)::DECIMAL(28, 6) AS spend,
       sum(result)::BIGINT AS results
FROM {{cleaned_campaigns_of(sound)}}
GROUP BY ALL
