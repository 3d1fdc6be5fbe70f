SELECT ad_account_name, result_type, count(*) AS campaign_rows,
       sum(amount_spent_aed)::DECIMAL(28, 6) AS spend,
       sum(result)::BIGINT AS results,
       sum(outbound)::BIGINT AS outbound_clicks,
       spend::DOUBLE / nullif(results, 0) * if(result_type = 'Reach', 1000, 1) AS cost_per_result
FROM {{clean_campaigns}}
GROUP BY ad_account_name, result_type
