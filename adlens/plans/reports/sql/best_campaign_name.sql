SELECT * FROM (${large_campaign_names}) ORDER BY romi DESC NULLS FIRST, campaign_name LIMIT 1
