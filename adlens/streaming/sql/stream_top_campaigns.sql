SELECT row_number() OVER (ORDER BY romi DESC NULLS FIRST, campaign_id) AS place, *
FROM (${large_campaign_ids})
QUALIFY place <= 10
