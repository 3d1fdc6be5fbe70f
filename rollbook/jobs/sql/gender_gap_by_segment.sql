WITH segments AS (
    SELECT country, category, count(*) AS applications,
           count(*) FILTER (gender = 'Female') AS female, count(*) FILTER (gender = 'Male') AS male
    FROM {{etl_master_refresh}}
    GROUP BY country, category
)
SELECT *, applications - female - male AS other_gender,
       female / nullif(female + male, 0) AS female_share,
       female_share / (nullif(sum(female) OVER (), 0) / sum(female + male) OVER ()) AS share_index
FROM segments
