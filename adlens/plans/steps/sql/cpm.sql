SELECT ad_date, campaign_id, total_spend, total_impressions, cpm
FROM (${unrounded_day_metrics})
