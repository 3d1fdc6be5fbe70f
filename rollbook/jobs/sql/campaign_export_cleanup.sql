WITH sound AS (SELECT * FROM {{campaign_records_of(campaign_exports)}} WHERE NOT malformed)
SELECT * FROM {{cleaned_campaigns_of(sound)}}
