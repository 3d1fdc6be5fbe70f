SELECT coalesce(ad_account_name, 'Unknown') AS ad_account_name,
       coalesce(campaign_name, 'Unknown') AS campaign_name,
       coalesce(delivery_status, 'Unknown') AS delivery_status,
       delivery_level, reach,
       coalesce(outbound, 0) AS outbound,
       coalesce("empty", 0) AS unnamed,
       result_type, result, cost_per_result, amount_spent_aed,
       coalesce(cost_per_link_click, 0) AS cost_per_link_click,
       CASE WHEN regexp_full_match(reporting_starts, '\d{4}-\d{2}-\d{2}')
             AND reporting_starts NOT LIKE '0000%'
            THEN try_cast(reporting_starts AS DATE)
            ELSE {{day_first_date(reporting_starts)}} END AS reporting_starts
FROM $arg AS raw
WHERE coalesce(raw.ad_account_name, raw.campaign_name, raw.delivery_status, raw.delivery_level,
               raw.result_type) IS NOT NULL
