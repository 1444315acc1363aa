SELECT ad_date, campaign_name, adset_name, spend, impressions, clicks, value, media_source
FROM (${named_feed})
