WITH records AS (
    SELECT *, CASE
        WHEN malformed THEN 'malformed'
        WHEN coalesce(ad_account_name, campaign_name, delivery_status, delivery_level, result_type)
             IS NOT NULL THEN 'campaign'
        WHEN result IS NOT NULL OR amount_spent_aed IS NOT NULL THEN 'footer'
        ELSE 'blank' END AS kind
    FROM {{campaign_records_of(campaign_exports)}}
), totals AS (
    SELECT file_name,
           count(*) FILTER (kind = 'campaign') AS campaign_rows,
           count(*) FILTER (kind = 'footer') AS footer_rows,
           count(*) FILTER (kind = 'blank') AS blank_rows,
           count(*) FILTER (kind = 'malformed') AS malformed_rows,
           coalesce(sum(result) FILTER (kind = 'campaign'), 0)::BIGINT AS row_results,
           (sum(result) FILTER (kind = 'footer'))::BIGINT AS footer_results,
           coalesce(sum(amount_spent_aed) FILTER (kind = 'campaign'), 0)::DECIMAL(28, 6)
               AS row_spend,
           (sum(amount_spent_aed) FILTER (kind = 'footer'))::DECIMAL(28, 6) AS footer_spend
    FROM campaign_exports LEFT JOIN records USING (file_name)
    GROUP BY file_name
)
SELECT *, CASE WHEN footer_rows > 0
               THEN (row_results = footer_results AND row_spend = footer_spend) IS TRUE
          END AS agrees
FROM totals
