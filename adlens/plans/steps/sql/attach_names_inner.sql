SELECT ad_date, campaign_name, adset_name,
       spend, impressions, reach, clicks, leads, value, url_parameters
FROM (${named_feed})
WHERE media_source = 'fb'
