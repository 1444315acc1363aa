SELECT campaign_name, * EXCLUDE (campaign_name)
FROM (${shared_stage}) SEMI JOIN (${best_campaign_name}) USING (campaign_name)
