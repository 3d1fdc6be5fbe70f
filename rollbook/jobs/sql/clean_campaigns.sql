SELECT * FROM {{cleaned_campaigns_of(campaigns)}}
