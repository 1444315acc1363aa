SELECT * FROM facebook_ads_basic_daily
ORDER BY ad_date DESC NULLS FIRST, spend, clicks,
         campaign_id, adset_id, impressions, reach, leads, value, url_parameters
LIMIT 20
