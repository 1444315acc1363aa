${large_campaign_names}
