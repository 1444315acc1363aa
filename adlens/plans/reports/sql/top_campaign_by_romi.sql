SELECT * FROM (${large_campaign_ids}) ORDER BY romi DESC NULLS FIRST, campaign_id LIMIT 1
