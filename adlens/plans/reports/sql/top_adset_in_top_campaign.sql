SELECT *
FROM (${adset_returns}) SEMI JOIN (${best_campaign_name}) USING (campaign_name)
ORDER BY adset_romi DESC NULLS FIRST, adset_name
LIMIT 1
