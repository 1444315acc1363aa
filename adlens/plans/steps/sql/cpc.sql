SELECT ad_date, campaign_id, total_spend, total_clicks, cpc
FROM (${unrounded_day_metrics})
