SELECT ad_date, campaign_id, total_value, total_spend, romi
FROM (${unrounded_day_metrics})
