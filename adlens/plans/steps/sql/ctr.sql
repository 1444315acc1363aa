SELECT ad_date, campaign_id, total_clicks, total_impressions, ctr
FROM (${unrounded_day_metrics})
