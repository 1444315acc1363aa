SELECT *, row_number() OVER (ORDER BY romi DESC NULLS FIRST, campaign_name) AS place
FROM (${large_campaign_names})
