SELECT * FROM {{etl_master_refresh}}
