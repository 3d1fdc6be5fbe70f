WITH priced AS (
    SELECT ad_account_name, campaign_name, result_type, cost_per_result,
           amount_spent_aed::DOUBLE / result * if(result_type = 'Reach', 1000, 1) AS unit_cost,
           median(unit_cost) OVER (PARTITION BY result_type) AS median_cost,
           amount_spent_aed::DECIMAL(38, 6) * if(result_type = 'Reach', 1000, 1) AS spend,
           cost_per_result::DECIMAL(38, 6) * result AS stated_spend
    FROM {{clean_campaigns}}
    WHERE amount_spent_aed > 0 AND result > 0
)
SELECT * EXCLUDE (spend, stated_spend), unit_cost > 3 * median_cost AS expensive,
       (100 * abs(stated_spend - spend) > spend) IS TRUE AS misstated
FROM priced
WHERE expensive OR misstated
