${best_campaign_name}
